"""Validation report: references between chat tables that point nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.sources.snapshot import Snapshot

# (child table, column, parent table) for every reference checked; the
# parent key is always ``id``.
REFERENCE_EDGES: tuple[tuple[str, str, str], ...] = (
    ("posts", "userid", "users"),
    ("posts", "channelid", "channels"),
    ("posts", "rootid", "posts"),
    ("channels", "teamid", "teams"),
    ("channels", "creatorid", "users"),
    ("channelmembers", "channelid", "channels"),
    ("channelmembers", "userid", "users"),
    ("reactions", "postid", "posts"),
    ("reactions", "userid", "users"),
    ("threads", "postid", "posts"),
    ("userstatus", "userid", "users"),
    ("sessions", "userid", "users"),
    ("fileinfo", "postid", "posts"),
    ("emoji", "creatorid", "users"),
)


def dangling_reference_counts(snap: Snapshot, edges=REFERENCE_EDGES) -> DataFrame:
    """Per edge: child rows whose value is not NULL, not '' and matches no
    parent id (``dangling``), and child rows with NULL (``nulls``).

    Child values of all edges sharing a parent are first reduced to
    (edge, value, rows) with a map-side combine, so a hot value costs one
    row per partition, and are then joined once to that parent's distinct
    ids: one join per parent table, not per edge.
    """
    spark = snap.spark
    present = [e for e in edges if e[0] in snap and e[2] in snap]
    results = []
    for parent in sorted({p for _, _, p in present}):
        values = None
        for child, column, p in present:
            if p != parent:
                continue
            part = snap[child].select(
                F.lit(child).alias("child"), F.lit(column).alias("column"), F.col(column).alias("value")
            )
            values = part if values is None else values.unionByName(part)
        per_value = values.groupBy("child", "column", "value").agg(F.count(F.lit(1)).alias("n"))
        ids = snap[parent].select(F.col("id").alias("value")).where(F.col("value").isNotNull()).distinct()
        ids = ids.withColumn("_found", F.lit(True))
        joined = per_value.join(ids, "value", "left")
        dangling = F.col("value").isNotNull() & (F.col("value") != "") & F.col("_found").isNull()
        results.append(
            joined.groupBy("child", "column").agg(
                F.lit(parent).alias("parent"),
                F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("long").alias("dangling"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
            )
        )
    if not results:
        return spark.createDataFrame([], "child string, column string, parent string, dangling long, nulls long")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    frame = spark.createDataFrame(
        [(c, col, p) for c, col, p in present], "child string, column string, parent string"
    )
    return (
        F.broadcast(frame)
        .join(out.drop("parent"), ["child", "column"], "left")
        .select(
            "child",
            "column",
            "parent",
            F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        )
        .orderBy("child", "column")
    )
