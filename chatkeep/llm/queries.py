"""The operators of this package applied to the whole tables of a folder.

Each function takes a session and the folder with the Parquet tables
``documents``, ``embeddings`` and ``pages``. Vocabulary files are looked up in
the folder that the environment variable TOKENIZER_DIR names, which every
executor must see.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.llm.bpe import decode, encode
from chatkeep.llm.filter_audit import filter_audit
from chatkeep.llm.language_id import fit_languages, identify_languages
from chatkeep.llm.licenses import scan_licenses
from chatkeep.llm.packing import pack_pieces, token_pieces
from chatkeep.llm.page_text import extract_pages
from chatkeep.llm.repeated_spans import remove_repeated_spans
from chatkeep.llm.sharding import shard_documents
from chatkeep.llm.shingle_join import shingle_components
from chatkeep.llm.tables import materialize
from chatkeep.llm.token_counts import count_tokens
from chatkeep.llm.vector_codes import codebooks_digest, encode_vectors
from chatkeep.llm.vector_duplicates import near_duplicate_vectors
from chatkeep.llm.vector_search import nearest_vectors


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    The third with ``held_out`` is never learned from, so its accuracy is honest.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by inner product."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.93 or more, as links and components."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.93)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as components."""
    return shingle_components(_table(spark, folder, "documents"), size=3, percent=90)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the text decoded from them."""
    path = vocabulary("byte_bpe_50k.json")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = decode(encode(docs, path), path, text="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    return extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stood before, in it or in another."""
    return remove_repeated_spans(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pack_pieces(token_pieces(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), 2048), 2048)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts in the same shard."""
    sharded = shard_documents(_table(spark, folder, "documents"), 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(docs, vocabulary("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > 512)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, the squared error that this costs, and the error of all with its label."""
    codes, books = encode_vectors(_table(spark, folder, "embeddings"), parts=4, entries=256, rounds=4)
    codes = materialize(codes, "codes")
    labels = materialize(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "labels")
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    found = codes.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return found.select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return filter_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
