"""Reading a chat snapshot (one Parquet table per name) with fixed schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.schema import CHAT_TABLES, TABLE_DDL, schema_of
from chatkeep.sources.publish import published_folder


class Snapshot(dict):
    """Mapping of table name to DataFrame, all taken at one point in time.

    Jobs never modify a snapshot; rules return new DataFrames instead.
    """

    def __init__(self, tables: Mapping[str, DataFrame] | None = None):
        super().__init__(tables or {})

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.values())).sparkSession

    def has(self, *names: str) -> bool:
        return all(n in self for n in names)

    def replace(self, **tables: DataFrame) -> "Snapshot":
        out = Snapshot(self)
        out.update(tables)
        return out


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the known columns of ``table`` to their fixed types, in fixed order.

    Unknown columns are kept after the known ones. A missing known column is
    an error: the export does not match the schema the jobs rely on.
    """
    schema = schema_of(table)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks columns {missing}")
    known = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in set(schema.fieldNames())]
    return df.select(*known, *extra)


def table_path(root: str, table: str) -> str:
    """Location of ``table`` in a snapshot folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one snapshot table stored as ``<root>/<table>.parquet``, or in the snapshot last published in ``root``."""
    return _read(spark, published_folder(spark, root), table)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, table)), table)


def read_snapshot(
    spark: SparkSession,
    root: str,
    tables: Iterable[str] | None = None,
    *,
    optional: Iterable[str] = (),
) -> Snapshot:
    """Read the named tables (default: the chat tables) from ``root``.

    ``optional`` tables are read when present and skipped when absent; the
    others must exist. If snapshots are published in ``root``, all tables come
    from the latest.
    """
    snap, root = Snapshot(), published_folder(spark, root)
    for name in CHAT_TABLES if tables is None else tables:
        snap[name] = _read(spark, root, name)
    for name in optional:
        if name in snap or name not in TABLE_DDL:
            continue
        try:
            snap[name] = _read(spark, root, name)
        except AnalysisException:
            continue
    return snap
