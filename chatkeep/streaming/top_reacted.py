"""Most-reacted recent public posts kept current while reactions stream in.

Reactions (any order, repeated rows counted) are counted per post in the
checkpointed state store, combined map-side so a post holding a large
share of all reactions costs one row per partition. Each micro-batch then
stores the counts that changed and joins the newest count of each post to
the recent public posts, takes the top k and publishes it as a new version, so
the list always equals the batch report over everything received so far.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatkeep.plans.channels import label_top_posts, recent_public_posts
from chatkeep.schema import schema_of
from chatkeep.streaming.versions import read_changes, read_latest, write_version

RESULT_SCHEMA = "url string, channelname string, cnt long, postid string"


def start(
    spark: SparkSession,
    reactions_path: str,
    posts: DataFrame,
    channels: DataFrame,
    teams: DataFrame,
    as_of: int,
    base_url: str,
    k: int,
    *,
    checkpoint: str,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; the top list is published to ``<output>/result``."""
    reader = spark.readStream.schema(schema_of("reactions"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reactions = reader.parquet(reactions_path).select("postid")
    counts = reactions.where(F.col("postid").isNotNull()).groupBy("postid").agg(F.count(F.lit(1)).alias("cnt"))
    path = f"{output}/targets-{uuid.uuid4().hex}"  # stored once, as every micro-batch reads them
    recent_public_posts(posts, channels, as_of).write.parquet(path)
    stored = spark.read.parquet(path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{output}/per_post", batch_id)
        state = read_changes(batch.sparkSession, f"{output}/per_post", "postid string, cnt long", ["postid"])
        top = state.join(stored, "postid").orderBy(F.desc("cnt"), "postid").limit(k)
        write_version(label_top_posts(top, teams, base_url), f"{output}/result", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current(spark: SparkSession, output: str) -> DataFrame:
    """The latest published top list."""
    return read_latest(spark, f"{output}/result", RESULT_SCHEMA).orderBy(F.desc("cnt"), "postid")
