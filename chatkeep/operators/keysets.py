"""Splitting a wide table by a set of keys without shuffling all of it.

The keys become a bitmap (a Bloom filter with one hash): each sets the bit that
its hash names. Rows whose bit isn't set can't have one of the keys and stay
where they are. Only the rest, which are the rows wanted and a few more, are
joined with the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.session import store

#: Bits for each key, and at most: what is sent to every executor stays below
#: 64 MB. With more keys than that allows for, more rows take part in the join.
BITS_PER_KEY = 16
MOST_BITS = 1 << 29
_BITMAP_BITS = 1 << 15  # as Spark's bitmap functions have it


def flag_keys(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` may be among the first column of ``keys``, a stored table. False is certain."""
    bitmaps = max(1, min(MOST_BITS, BITS_PER_KEY * keys.count()) // _BITMAP_BITS)

    def place(name: str):
        cell = F.pmod(F.xxhash64(name), F.lit(bitmaps * _BITMAP_BITS))
        return F.floor(cell / _BITMAP_BITS), cell % _BITMAP_BITS

    bitmap, bit = place(keys.columns[0])
    table = keys.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    bitmap, bit = place(column)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(table), bitmap == F.col("_bitmap"), "left")
    return found.withColumn(flag, F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))).drop("_bitmap", "_bits")


def rows_with(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, with the other columns of that stored table.

    ``keys`` starts with the key, once for each, under a name that ``df`` lacks.
    """
    may = flag_keys(df, column, keys, "_may").where("_may").drop("_may")
    return may.join(keys, F.col(column) == F.col(keys.columns[0]))


def with_changes(df: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``df`` with ``changes`` applied: one row for each changed ``column``, its first column.

    The second column says whether the row is removed, the third is a struct
    of new values for columns of ``df``.
    """
    key, removed, new = changes.columns
    changes = store(changes.dropDuplicates([key]), "changes")
    flagged = flag_keys(df, column, changes, "_may")
    same = flagged.where("not _may").drop("_may")
    joined = flagged.where("_may").join(changes, F.col(column) == F.col(key), "left").where(~F.coalesce(F.col(removed), F.lit(False)))
    names = changes.schema[new].dataType.fieldNames()
    value = lambda c: F.when(F.col(key).isNotNull(), F.col(new)[c]).otherwise(F.col(c)).alias(c) if c in names else F.col(c)
    return same.unionByName(joined.select(*(value(c) for c in df.columns)))
