"""Small hand-made tables with the snapshot schemas."""

from __future__ import annotations

from chatkeep.schema import schema_of
from chatkeep.sources.snapshot import Snapshot

DAY = 86_400_000
AS_OF = 1_751_328_000_000  # 2025-07-01 00:00 UTC


def table(spark, name: str, rows: list[dict]):
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def snapshot(spark, **tables: list[dict]) -> Snapshot:
    return Snapshot({name: table(spark, name, rows) for name, rows in tables.items()})


def post(pid: str, **kw) -> dict:
    base = dict(
        id=pid, userid="u1", channelid="c1", rootid="", originalid="", type="", message="hello",
        props="{}", fileids="[]", ispinned=False, createat=AS_OF - DAY, updateat=AS_OF - DAY,
        deleteat=0, editat=0, hashtags="",
    )
    base.update(kw)
    return base
