"""Helpers to compare Spark results with DuckDB results as row multisets."""

from __future__ import annotations

import json
import math
import os

import duckdb

from chatkeep.schema import TABLE_DDL

JSON_COLUMNS = {"row_json", "props"}


def _norm(value, column: str):
    if value is None:
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return int(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c], c) for c in columns) for r in records]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duckdb_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLE_DDL:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    missing = set(columns) - set(names)
    assert not missing, f"oracle lacks columns {missing}"
    return rows_of(records, columns)
