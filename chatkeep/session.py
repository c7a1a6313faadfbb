"""Spark session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chatkeep.functions.jsonprops import DUPLICATE_KEYS_CONF

# Settings every job assumes. AQE re-plans joins from measured sizes
# (broadcasting only sides under the threshold), coalesces small shuffle
# partitions and splits skewed ones; times are UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    DUPLICATE_KEYS_CONF: "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chatkeep", **conf: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    Keyword names use ``_`` for ``.``: ``spark_sql_shuffle_partitions="8"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key in ("spark.sql.session.timeZone", DUPLICATE_KEYS_CONF):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut long lineages by writing tables below it. It must be on storage
    every executor can reach; it is taken from ``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir`` and never invented here.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/chatkeep/{job}-{uuid.uuid4().hex}"


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back, for tables that a job reads several times."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
