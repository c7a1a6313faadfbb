"""Channel window counts kept current while posts arrive as a stream.

The posts stream (files in any order, late rows included) is reduced to
exact per (channel, author) window counts in Spark's checkpointed state
store. Each micro-batch stores the per-author counts that changed and
publishes the channel report over the newest ones (see
:mod:`chatkeep.streaming.versions`). Windows are fixed by ``as_of``, so no
watermark is involved and late rows still count. A restart with the same
checkpoint resumes after the last committed batch: no file is counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatkeep.plans.activity import window_starts
from chatkeep.plans.channels import CHANNEL_WINDOWS, COUNT_COLUMNS, _public_team_channels
from chatkeep.schema import schema_of
from chatkeep.streaming.versions import read_changes, read_latest, write_version

PER_AUTHOR_SCHEMA = "channelid string, userid string, " + ", ".join(f"{w} long" for w in CHANNEL_WINDOWS)
RESULT_SCHEMA = "channelid string, team string, channel string, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS)


def per_author_counts(posts: DataFrame, as_of: int, cutoff: int) -> DataFrame:
    """Live posts per (channel, author) in each window."""
    starts = window_starts(as_of, cutoff)
    earliest = min(starts[w] for w in CHANNEL_WINDOWS)
    considered = posts.where((F.col("deleteat") == 0) & (F.col("createat") > F.lit(earliest)))
    return considered.groupBy("channelid", "userid").agg(
        *[F.count_if(F.col("createat") > F.lit(starts[w])).alias(w) for w in CHANNEL_WINDOWS]
    )


def report_from_counts(per_author: DataFrame, channels: DataFrame, teams: DataFrame) -> DataFrame:
    """The channel report from per (channel, author) counts."""
    aggs = []
    for w in CHANNEL_WINDOWS:
        aggs.append(F.sum(w).cast("long").alias(f"{w}_posts"))
        aggs.append(F.count_if((F.col(w) > 0) & F.col("userid").isNotNull()).alias(f"{w}_users"))
    per_channel = per_author.groupBy("channelid").agg(*aggs).where(F.col("cutoff_posts") > 0)
    named = per_channel.join(_public_team_channels(channels, teams), "channelid")
    return named.select("channelid", "team", "channel", *COUNT_COLUMNS)


def start(
    spark: SparkSession,
    posts_path: str,
    channels: DataFrame,
    teams: DataFrame,
    as_of: int,
    cutoff: int,
    *,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; results go to ``<output>/result`` and ``<output>/per_author``."""
    reader = spark.readStream.schema(schema_of("posts"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = per_author_counts(reader.parquet(posts_path), as_of, cutoff)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{output}/per_author", batch_id)
        state = read_changes(batch.sparkSession, f"{output}/per_author", PER_AUTHOR_SCHEMA, ["channelid", "userid"])
        write_version(report_from_counts(state, channels, teams), f"{output}/result", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, output: str) -> DataFrame:
    """The latest published channel report, ordered like the batch report."""
    return read_latest(spark, f"{output}/result", RESULT_SCHEMA).orderBy(F.desc("cutoff_posts"), "channelid")
