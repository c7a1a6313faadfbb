"""The storage inventory: every path under the file store root.

The reconciliation jobs compare this listing with the paths the tables
refer to. The listing is a table ``(path, is_dir, size, modtime)`` with
paths relative to the store root, as produced by an object-store inventory
export. :func:`list_storage` makes such a listing from the store itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from chatkeep.session import store
from chatkeep.sources.snapshot import read_table

_NAMES = ["path", "is_dir", "size", "modtime", "inside"]
_TYPES = [pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.bool_()]


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Read the ``storagefiles`` inventory table of a snapshot."""
    return read_table(spark, root, "storagefiles")


def list_storage(spark: SparkSession, store_root: str) -> DataFrame:
    """List everything below the folder ``store_root`` as an inventory table.

    Empty files, empty folders and names that start with ``.`` or ``_`` are
    there, too; the root itself is not. Every round lists the folders that the
    one before has found, spread over all executors, so there are as many
    rounds as levels. Executors must reach ``store_root``, a path or an address
    that pyarrow knows. Links to folders are listed but not followed. A folder
    that goes away while the store is listed counts as empty; a missing root is
    an error.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(store_root)
        base = base.rstrip("/") + "/"
        for folder in (f for batch in batches for f in batch["path"].to_pylist()):
            entries = files.get_file_info(fs.FileSelector(base + folder, allow_not_found=folder != ""))
            rows = [
                (
                    e.path.removeprefix(base),
                    e.type == fs.FileType.Directory,
                    e.size or 0,
                    (e.mtime_ns or 0) // 1_000_000,
                    e.type == fs.FileType.Directory and not os.path.islink(e.path),
                )
                for e in entries
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, _TYPES)], _NAMES)

    schema = "path string, is_dir boolean, size long, modtime long, inside boolean"
    level, levels = spark.createDataFrame([("",)], "path string"), []
    while True:
        found = store(level.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(look, schema), "listing")
        levels.append(found.drop("inside"))
        level = found.where("inside").select("path")
        if level.isEmpty():
            return reduce(DataFrame.unionByName, levels)
