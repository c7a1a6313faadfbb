"""Reading snapshot tables from the chat server's database over JDBC.

Large tables are read in parallel, split on a numeric column (by default
the creation time) into ``num_partitions`` ranges; small tables in one
read. Parallel JDBC reads are separate transactions, so they are not one
consistent snapshot of a live database: read from a replica paused for the
export, or export once to Parquet and run the jobs on that.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chatkeep.schema import CHAT_TABLES
from chatkeep.sources.snapshot import Snapshot, conform

# Tables worth splitting, with the column to split on.
SPLIT_COLUMNS: dict[str, str] = {
    "posts": "createat",
    "reactions": "createat",
    "fileinfo": "createat",
    "threads": "lastreplyat",
    "sessions": "createat",
}


# Tables whose name in the database differs from the snapshot's.
DATABASE_NAMES: dict[str, str] = {"userstatus": "status"}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    *,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
):
    """One table, split on :data:`SPLIT_COLUMNS` when ``num_partitions > 1``.

    Without ``bounds`` the range of the split column is read first with a
    single aggregate query.
    """
    column = SPLIT_COLUMNS.get(table)
    source = DATABASE_NAMES.get(table, table)
    if num_partitions > 1 and column:
        if bounds is None:
            row = (
                spark.read.jdbc(url, source, properties=dict(properties))
                .agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
                .first()
            )
            bounds = (row["lo"] or 0, (row["hi"] or 0) + 1)
        df = spark.read.jdbc(
            url,
            source,
            column=column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=num_partitions,
            properties=dict(properties),
        )
    else:
        df = spark.read.jdbc(url, source, properties=dict(properties))
    return conform(df.toDF(*[c.lower() for c in df.columns]), table)


def read_snapshot_jdbc(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    tables: Iterable[str] = CHAT_TABLES,
    *,
    num_partitions: int = 64,
) -> Snapshot:
    """The chat tables from a database, large ones read in parallel."""
    return Snapshot(
        {t: read_jdbc_table(spark, url, t, properties, num_partitions=num_partitions) for t in tables}
    )
