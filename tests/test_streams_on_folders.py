"""Registered stream jobs on tables stored as folders of part files, and their restart."""

import os
import tempfile

from chatkeep import entrypoints as q

from .compare import spark_rows
from .conftest import data_dir


def test_streams_equal_batch_on_folders_and_resume(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("posts", "reactions", "channels", "teams"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet")).repartition(3).write.parquet(f"{root}/{table}.parquet")
    for stream, batch in ((q.stream_channel_window_counts, q.channel_window_counts), (q.stream_top_reacted_posts, q.top_reacted_posts)):
        want = spark_rows(batch(spark, root))[1]
        state = f"{root}/state-{batch.__name__}"
        assert want and spark_rows(stream(spark, root, state_dir=state))[1] == want
        assert spark_rows(stream(spark, root, state_dir=state))[1] == want  # nothing new
        assert spark_rows(stream(spark, data_dir("sf0.001")))[1] == want  # single files
