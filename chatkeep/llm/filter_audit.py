"""What each of several text filters removes, alone and in every order of applying them.

A document either fails a filter or not, whatever came before, so the set of
filters that it fails, as a bit mask, says all about it. Documents are counted
by mask, and every order is worked out from these few counts.

Repeated texts need a comparison over the whole table. To spare most texts the
shuffle, a counting Bloom filter goes first: each text adds one to the cells
that its hash names, and the cells of all partitions are added up. A text with
a cell that no other has counted in is unique. Only the rest are grouped by
their full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatkeep.llm.tables import materialize

#: The filters. A document fails A with under 100 words, B if under 80 % of its words are
#: different, C if over 10 % of its characters are capitals A to Z, D if it holds one of
#: # $ % & * |, and E if a smaller doc_id has the same text.
FILTERS = "ABCDE"

#: Cells of the Bloom filter for each document, and at most. A bit for each cell is sent to all executors,
#: so 64 MB at most; in larger tables more cells are shared and more texts are compared in full.
CELLS_PER_ROW = 16
MOST_CELLS = 1 << 29
#: Cells in one bitmap, as Spark's bitmap functions have it. Both cells of a text lie in the same one.
_BITMAP_CELLS = 1 << 15


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that each filter removes, for every part of the corpus, order of the filters and step.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and
    toxic; other columns are ignored. A part is a lang value; NULL counts as
    ''. A NULL text counts as empty. A row without doc_id is no copy, nor does
    it make another row one; rows with the same doc_id and text aren't copies
    of each other. If labels repeat a doc_id, one row with the value 1 is enough.

    Returns part, filter_order, step, and numbers of documents: kept after the
    step, removed by it, redundant (fail its filter, but were removed before),
    unique_fails (fail its filter alone), good_lost and toxic_lost (removed
    here, with quality 1 or toxic 1), and shapley, what its filter removes
    summed over all orders. An empty table gives no rows.
    """
    marks = materialize(_marks(docs), "marks")
    shared = SharedCells(marks)
    firsts = materialize(_first_copies(docs, shared), "first-copies")
    return _orders(materialize(_mask_counts(marks, firsts, shared, labels), "mask-counts"))


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _marks(docs: DataFrame) -> DataFrame:
    """doc_id, part, hash of the text, and the mask of the filters A to D that it fails."""
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), _text_hash(F.col("text")).alias("hash"), "text")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array([failed_filters(text.as_py() or "") for text in batch["text"]], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], batch["hash"], masks], ["doc_id", "part", "hash", "mask"])

    return docs.mapInArrow(look, docs.select("doc_id", "part", "hash", F.lit(None).cast("int").alias("mask")).schema)


def failed_filters(text: str) -> int:
    """Mask of the filters A to D that a text fails; A is bit 0."""
    data = text.encode()
    words = data.split()  # at space and the characters 9 to 13, as bytes know no other white space
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    signs = len(data) - len(data.translate(None, b"#$%&*|"))
    failed = len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text), signs > 0
    return sum(f << k for k, f in enumerate(failed))


def _cells(text_hash: Column, bitmaps: int) -> tuple[Column, list[Column]]:
    """A text's bitmap and its two cells there."""
    return F.pmod(text_hash, F.lit(bitmaps)), [F.pmod(F.xxhash64(text_hash, F.lit(k)), F.lit(_BITMAP_CELLS)) for k in (0, 1)]


class SharedCells:
    """The cells of a counting Bloom filter that more than one row has counted in, as bitmaps."""

    def __init__(self, marks: DataFrame):
        cells = min(MOST_CELLS, CELLS_PER_ROW * marks.count())
        self.bitmaps = max(1, -(-cells // _BITMAP_CELLS))
        bitmap, places = _cells(F.col("hash"), self.bitmaps)
        counts = marks.select(bitmap.alias("_bitmap"), F.explode(F.array_distinct(F.array(*places))).alias("place")).groupBy("_bitmap", "place").count()
        bits = counts.where("count > 1").groupBy("_bitmap").agg(F.bitmap_construct_agg("place").alias("_bits"))
        self.table = materialize(bits, "shared-cells")

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add ``name``: may another row have the text with this ``hash``? False is certain."""
        bitmap, places = _cells(F.col("hash"), self.bitmaps)
        byte = lambda place: F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        shared = [F.getbit(byte(place), place % 8) == 1 for place in places]
        found = df.withColumn("_of", bitmap).join(F.broadcast(self.table), F.col("_of") == F.col("_bitmap"), "left")
        return found.withColumn(name, F.coalesce(shared[0] & shared[1], F.lit(False))).drop("_of", "_bitmap", "_bits")


def _first_copies(docs: DataFrame, shared: SharedCells) -> DataFrame:
    """doc_id and hash of the first row of every text that may be repeated, found by the texts themselves."""
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = shared.flag(texts.withColumn("hash", _text_hash(F.col("text"))), "repeated").where("repeated")
    return texts.groupBy("text").agg(F.min("doc_id").alias("first")).select("first", _text_hash(F.col("text")).alias("first_hash"))


def _mask_counts(marks: DataFrame, firsts: DataFrame, shared: SharedCells, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and mask of all filters."""
    labels = labels.groupBy(F.col("doc_id").alias("label_id")).agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    found = shared.flag(marks, "repeated")
    found = found.join(firsts, (found["doc_id"] == firsts["first"]) & (found["hash"] == firsts["first_hash"]), "left")
    copy = F.col("repeated") & F.col("doc_id").isNotNull() & F.col("first").isNull()
    found = found.withColumn("mask", F.col("mask") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0))
    sums = (F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic"))
    return found.join(labels, F.col("doc_id") == F.col("label_id"), "left").groupBy("part", "mask").agg(F.count("*").alias("n"), *sums)


def _orders(counts: DataFrame) -> DataFrame:
    """The counts by mask, worked out for every order of the filters and every step."""
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    failed = [F.getbit("mask", F.lit(k)) == 1 for k in range(len(FILTERS))]
    removed_at = F.least(*(F.when(f, F.instr("filter_order", x)).otherwise(len(FILTERS) + 1) for x, f in zip(FILTERS, failed)))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    own_bit = F.instr(F.lit(FILTERS), letter) - 1
    steps = steps.select("*", letter.alias("letter"), removed_at.alias("removed_at"), own_bit.alias("own_bit"))
    fails, here = F.getbit("mask", F.col("own_bit")) == 1, F.col("removed_at") == F.col("step")

    def total(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    found = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total("n", F.col("removed_at") > F.col("step")).alias("kept"),
        total("n", here).alias("removed"),
        total("n", fails & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        total("n", F.col("mask") == F.expr("shiftleft(1, own_bit)")).alias("unique_fails"),
        total("quality", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"),
    )
    orders_of_filter = Window.partitionBy("part", "letter")  # one row for each order
    return found.withColumn("shapley", F.sum("removed").over(orders_of_filter)).drop("letter")
