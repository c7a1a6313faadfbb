"""Publishing a snapshot as a whole.

A snapshot has many tables, and a job that writes them can stop between two.
So each attempt writes to a folder of its own below the published root, and
only when all tables are there does one more line in the root's log name that
folder. Readers follow the latest line; until then they see the snapshot
before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

LOG = "_published"
_SCHEMA = "number long, folder string"


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        rows = spark.read.schema(_SCHEMA).json(f"{root}/{LOG}").orderBy("number", ascending=False).head(1)
    except AnalysisException:  # nothing was published here
        return None
    return tuple(rows[0]) if rows else None


def published_folder(spark: SparkSession, root: str) -> str:
    """The folder of the snapshot last published in ``root``; ``root`` itself if it is a plain snapshot folder."""
    root = root.rstrip("/")
    latest = _latest(spark, root)
    return f"{root}/{latest[1]}" if latest else root


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``root``, then make that the published snapshot; returns the folder.

    If ``write`` fails or the job stops, what was published before stays; call
    again to repeat. Earlier snapshots are kept.
    """
    root = root.rstrip("/")
    latest = _latest(spark, root)
    folder = f"snapshot-{uuid.uuid4().hex[:12]}"
    write(f"{root}/{folder}")
    row = ((latest[0] if latest else 0) + 1, folder)
    spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{LOG}")
    return f"{root}/{folder}"
