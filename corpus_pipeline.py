"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept, and all but the
last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.llm.language_id import UNKNOWN, fit_languages, identify_languages
from chatkeep.llm.packing import pack_pieces, token_pieces
from chatkeep.llm.queries import vocabulary
from chatkeep.llm.repeated_spans import remove_repeated_spans
from chatkeep.llm.shingle_join import shingle_components
from chatkeep.llm.tables import materialize, small_side, with_row_ids

def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; NULL, empty and letterless texts go.

    If no text with letters has a language to learn from, all texts with letters stay.
    """
    model = fit_languages(docs)
    if model.families is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles, also of rows with equal doc_id."""
    names, docs = docs.columns, with_row_ids(docs, "_row_id")
    groups = shingle_components(docs.select(F.col("_row_id").alias("doc_id"), "text"), size=5, percent=80)
    copies = materialize(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")), "copies")
    return docs.join(small_side(copies), F.col("_row_id") == F.col("_copy"), "left_anti").select(names)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stood before; every document stays."""
    return remove_repeated_spans(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, vocabulary("word_bpe_49k.json"), 2048), 2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
