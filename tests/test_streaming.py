"""The streaming jobs equal the batch jobs, also across a restart."""

import tempfile

from chatkeep.config import SAMPLE_SITE as S
from chatkeep.plans import channels as batch
from chatkeep.session import prepare
from chatkeep.sources.snapshot import read_snapshot
from chatkeep.streaming import channel_counts, top_reacted

from .compare import spark_rows
from .conftest import data_dir


def _split(df, folder, parts):
    df.repartition(parts).write.parquet(folder)


def test_channel_counts_stream_restart(spark):
    prepare(spark)
    snap = read_snapshot(spark, data_dir("sf0.01"), ["posts", "channels", "teams"])
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    posts = snap["posts"]
    first, second = posts.randomSplit([0.5, 0.5], seed=7)
    src = f"{work}/src"
    _split(first, f"{src}/a", 2)

    def run():
        q = channel_counts.start(
            spark, f"{src}/*", snap["channels"], snap["teams"], S.as_of, S.cutoff,
            checkpoint=f"{work}/ckpt", output=f"{work}/out", files_per_batch=1,
        )
        q.awaitTermination()

    run()
    partial = channel_counts.current(spark, f"{work}/out")
    want_partial = batch.channel_window_counts(first, snap["channels"], snap["teams"], S.as_of, S.cutoff)
    assert spark_rows(partial)[1] == spark_rows(want_partial)[1]
    _split(second, f"{src}/b", 2)
    run()
    run()  # nothing new: must not count anything twice
    got = channel_counts.current(spark, f"{work}/out")
    want = batch.channel_window_counts(posts, snap["channels"], snap["teams"], S.as_of, S.cutoff)
    assert spark_rows(got)[1] == spark_rows(want)[1]


def test_top_reacted_stream(spark):
    prepare(spark)
    snap = read_snapshot(spark, data_dir("sf0.01"), ["reactions", "posts", "channels", "teams"])
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(snap["reactions"], f"{work}/src", 3)
    q = top_reacted.start(
        spark, f"{work}/src", snap["posts"], snap["channels"], snap["teams"], S.as_of, S.base_url, S.top_k,
        checkpoint=f"{work}/ckpt", output=f"{work}/out", files_per_batch=1,
    )
    q.awaitTermination()
    got = top_reacted.current(spark, f"{work}/out")
    want = batch.top_reacted_posts(
        snap["reactions"], snap["posts"], snap["channels"], snap["teams"], S.as_of, S.base_url, S.top_k
    )
    assert spark_rows(got)[1] == spark_rows(want)[1]
