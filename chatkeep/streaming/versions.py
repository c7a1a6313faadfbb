"""Versioned result tables written by streaming micro-batches.

Each micro-batch writes a complete table version to a fresh folder
``<root>/v<batch>-<attempt>`` and then appends ``(batch, path)`` to
``<root>/_versions``. A batch replayed after a failure writes a new folder
and a new log entry for the same batch number, so the table is
exactly-once even though the sink runs at least once. Readers take the
last recorded version of the highest batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the version of ``batch_id`` and record it in the log."""
    path = f"{root.rstrip('/')}/v{batch_id:09d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    entry = (batch_id, time.time_ns(), path)
    df.sparkSession.createDataFrame([entry], "batch long, written long, path string").write.mode("append").json(
        f"{root.rstrip('/')}/_versions"
    )


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest recorded version, or None before the first batch."""
    try:
        log = spark.read.schema("batch long, written long, path string").json(f"{root.rstrip('/')}/_versions")
    except AnalysisException:
        return None
    row = log.orderBy(F.desc("batch"), F.desc("written")).select("path").first()
    return row["path"] if row else None


def read_changes(spark: SparkSession, root: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest row of each key, where every version holds only the keys that changed."""
    try:
        log = spark.read.schema("batch long, written long, path string").json(f"{root.rstrip('/')}/_versions")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    paths = [r["path"] for r in log.groupBy("batch").agg(F.max_by("path", "written").alias("path")).collect()]
    rows = spark.read.schema(schema).parquet(*paths).withColumn("_file", F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d+)-[0-9a-f]+/", 1))
    values = [c for c in rows.columns if c not in (*keys, "_file")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_file").alias("_row"))
    return newest.select(*keys, "_row.*")


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest version, or an empty table before the first batch."""
    path = latest_path(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
