"""Intermediate tables, row numbers and worker memory shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatkeep.session import new_work_dir


_held: dict[str, Any] = {}


def held_by_worker(work: str, make: Callable[[], Any] = dict) -> Any:
    """What ``make`` returned when this Python worker took up ``work``, such as a large cache.

    Spark's workers live on from job to job. Taking up other work drops what
    the worker held before, so caches of several operators never add up.
    """
    if work not in _held:
        _held.clear()
        _held[work] = make()
    return _held[work]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage, so that a lost executor costs no more than the tasks
    it was running, and gives the optimizer the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if it has at most ``rows`` rows.

    Joined to texts, it then spares them the shuffle; a larger one is joined
    by shuffling both sides.
    """
    return F.broadcast(df) if df.count() <= rows else df


def with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a number of its own for every row of ``df``, in the order of doc_id.

    That is doc_id where it tells all rows apart. Otherwise the rows are sorted
    by doc_id (NULL last) and text and stored with their numbers, because
    numbers given anew at each read could differ.
    """
    own = F.col("doc_id").cast("long")
    if df.groupBy(own.alias("own")).count().where("count > 1 or own is null").isEmpty():
        return df.withColumn(name, own)
    return materialize(df.orderBy(F.col("doc_id").asc_nulls_last(), "text").withColumn(name, F.monotonically_increasing_id()), "rows")


def spread(column: Column | str, buckets: int) -> Column:
    """A stable bucket, 0 to ``buckets`` - 1, for each value."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")


def number_rows(df: DataFrame, group: str, key: list[str], name: str, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``name``: numbers without gaps from 0 within each ``group``.

    A group may hold most of the rows, so no task numbers a whole group:
    rows are dealt over buckets by ``key``, numbered there in the order of
    ``key``, and shifted by the sizes of the buckets before. ``df`` is read
    twice and should be a stored table; ``key`` should tell its rows apart.
    """
    buckets = max(64, df.count() // rows_per_bucket)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.count("*").alias("_size"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_group", "_of", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*key)) - 1
    numbered = dealt.withColumn("_place", place)
    same = numbered[group].eqNullSafe(shifts["_group"]) & (numbered["_bucket"] == shifts["_of"])
    return numbered.join(shifts, same).withColumn(name, F.col("_shift") + F.col("_place")).drop("_bucket", "_of", "_size", "_group", "_shift", "_place")
