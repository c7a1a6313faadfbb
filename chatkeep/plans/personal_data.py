"""Exporting what the server holds about each account, to answer requests for access to personal data.

An export has every row of every table that belongs to an account, in full.
Rows are filed by account: a folder for each bucket of accounts, and files
sorted by account within it. So reading one account's data opens one folder of
each table and skips most of what is in there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.sources.publish import publish, published_folder
from chatkeep.sources.snapshot import Snapshot, table_path

#: A table gets a folder for so many of its rows, but no more than MOST_BUCKETS.
BUCKET_ROWS = 5_000_000
MOST_BUCKETS = 4096
CONTENTS = "contents"


def owner_column(table: str, df: DataFrame) -> str | None:
    """The column that names the account a row belongs to; None if the table has none."""
    if table == "users":
        return "id"
    return next((c for c in ("userid", "creatorid") if c in df.columns), None)


def export_personal_data(s: Snapshot, root: str) -> DataFrame:
    """Write the rows of all accounts below ``root`` and return the table of contents.

    That has userid, table and rows, the number of rows in ``table`` that
    belong to the account, if there are any. Tombstoned and repeated rows
    count. Rows of vanished accounts, and of none (NULL), are left out. A run
    replaces the export before it as a whole: readers see the earlier one until
    all tables are written.
    """
    accounts = s["users"].select(F.col("id").alias("_account")).distinct()
    owners = {name: column for name, df in s.items() if (column := owner_column(name, df))}

    def write(folder: str) -> None:
        for name, column in owners.items():
            buckets = min(MOST_BUCKETS, 1 + s[name].count() // BUCKET_ROWS)
            rows = s[name].join(accounts, F.col(column) == F.col("_account"), "left_semi")
            filed = rows.withColumn("account_bucket", _bucket(F.col(column), F.lit(buckets)))
            # rebalancing splits the bucket of a very busy account among several tasks
            filed = filed.hint("rebalance", "account_bucket").sortWithinPartitions("account_bucket", column)
            filed.write.partitionBy("account_bucket").parquet(f"{table_path(folder, name)}/account_buckets={buckets}")
        counts = [
            s.spark.read.schema(f"{column} string").parquet(f"{table_path(folder, name)}/account_buckets=*").groupBy(F.col(column).alias("userid")).agg(F.count("*").alias("rows")).select("userid", F.lit(name).alias("table"), "rows")
            for name, column in owners.items()
        ]
        contents = counts[0]
        for more in counts[1:]:
            contents = contents.union(more)
        contents.write.parquet(table_path(folder, CONTENTS))

    return s.spark.read.parquet(table_path(publish(s.spark, root, write), CONTENTS))


def account_data(spark: SparkSession, root: str, userid: str) -> dict[str, DataFrame]:
    """All rows that the export last published in ``root`` holds about one account, by table."""
    folder = published_folder(spark, root)
    contents = spark.read.parquet(table_path(folder, CONTENTS)).where(F.col("userid") == userid)
    found = {}
    for name in sorted(row["table"] for row in contents.collect()):
        df = spark.read.parquet(table_path(folder, name))
        here = F.col("account_bucket") == _bucket(F.lit(userid), F.col("account_buckets"))
        found[name] = df.where(here & (F.col(owner_column(name, df)) == userid)).drop("account_buckets", "account_bucket")
    return found


def _bucket(account: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(account), buckets).cast("int")
