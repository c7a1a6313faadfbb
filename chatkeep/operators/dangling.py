"""Dangling references with the semantics of SQL ``NOT IN``.

``child.c NOT IN (SELECT p.k FROM parent)`` differs from an anti join:

* a NULL child value is never dangling,
* one NULL parent key makes nothing dangle,
* an empty parent makes every row dangle, NULL child values included.

Spark plans a literal ``NOT IN`` as a broadcast null-aware anti join, and
under OR as a nested loop join; neither scales when the parent is large.
Here only keys are compared: the distinct child values without a parent are
stored, and the child rows that have one of them are looked up
(:func:`lookup_few`). Few references dangle, so the child's rows stay where
they are instead of being shuffled as a whole for every reference. The two
whole-parent facts are two booleans, computed by one small aggregation per
distinct parent plan and cached by the plan's semantic hash; they settle the
flag without a join when the parent is empty or has a NULL key.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatkeep.operators.keysets import flag_keys
from chatkeep.session import store

_ids = itertools.count()
_facts: dict[tuple[int, str], list[tuple[DataFrame, tuple[bool, bool]]]] = {}


def clear_facts() -> None:
    """Forget cached parent facts; every job starts with an empty cache so
    that tables rewritten between jobs are measured again."""
    _facts.clear()


def parent_facts(parent: DataFrame, key: Column) -> tuple[bool, bool]:
    """(parent is empty, parent has a NULL key), one aggregation per distinct plan.

    Entries are found by semantic hash and confirmed with ``sameSemantics``.
    """
    bucket = _facts.setdefault((parent.semanticHash(), str(key)), [])
    for seen, facts in bucket:
        if seen.sameSemantics(parent):
            return facts
    row = parent.agg(
        (F.count(F.lit(1)) == 0).alias("empty"),
        F.coalesce(F.max(key.isNull()), F.lit(False)).alias("has_null"),
    ).first()
    facts = (bool(row["empty"]), bool(row["has_null"]))
    bucket.append((parent, facts))
    return facts


# A child key with at least this many rows is treated as hot: its rows are
# spread over SALT_BUCKETS join partitions instead of landing in one. The set
# of hot keys holds at most (child rows / HOT_KEY_ROWS) keys.
HOT_KEY_ROWS = 1_000_000
SALT_BUCKETS = 32


def hot_keys(source: DataFrame, key: Column, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Values of ``key`` with at least ``hot_rows`` rows in ``source``, as
    column ``_hot_key``. Counted with a map-side combine; the result has at
    most rows/``hot_rows`` entries, so it may be broadcast."""
    counts = source.groupBy(key.alias("_hot_key")).agg(F.count(F.lit(1)).alias("_hot_n"))
    return counts.where(F.col("_hot_key").isNotNull() & (F.col("_hot_n") >= hot_rows)).select("_hot_key")


def lookup(
    child: DataFrame,
    ck: str,
    keys: DataFrame,
    pk: str,
    hot: DataFrame | None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Left join of ``child`` to ``keys`` (unique on ``pk``) on ``ck == pk``.

    Skew-safe in one join: rows whose key is hot (listed in ``hot``) or NULL
    get a salt in ``[0, salt_buckets)`` that is a hash of the row itself, so a
    task that runs again deals its rows out alike. The parent rows of hot keys
    are repeated once per salt, and the join runs on (key, salt), so no key
    sends all its rows to one partition. Other rows use salt 0. ``hot`` is
    None for keys that are unique in ``child``.
    """
    if hot is None:
        return child.join(keys, F.col(ck) == F.col(pk), "left")
    n = next(_ids)
    flag, salt, psalt = f"_ih{n}", f"_cs{n}", f"_ps{n}"
    marked = F.broadcast(hot.select(F.col("_hot_key").alias(f"_hk{n}"), F.lit(True).alias(flag)))
    c = child.join(marked, F.col(ck) == F.col(f"_hk{n}"), "left").drop(f"_hk{n}")
    spread = F.col(flag).isNotNull() | F.col(ck).isNull()
    c = c.withColumn(salt, F.when(spread, F.pmod(F.xxhash64(*child.columns), F.lit(salt_buckets)).cast("int")).otherwise(F.lit(0)))
    k = keys.join(marked, F.col(pk) == F.col(f"_hk{n}"), "left").drop(f"_hk{n}")
    k = k.withColumn(
        psalt,
        F.explode(F.when(F.col(flag).isNotNull(), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))),
    ).drop(flag)
    joined = c.join(k, (F.col(ck) == F.col(pk)) & (F.col(salt) == F.col(psalt)), "left")
    return joined.drop(flag, salt, psalt)


# About what a key and a value or two take in a broadcast, as Spark estimates it.
KEY_BYTES = 64


def _broadcast_rows(spark: SparkSession) -> int:
    """Keys that the session's broadcast threshold allows for."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()).groups()
    return int(number) * 1024 ** " kmgt".index(unit or " ") // KEY_BYTES


def lookup_few(child: DataFrame, ck: str, keys: DataFrame, pk: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """:func:`lookup` for a stored table ``keys``, starting with ``pk``, that few rows of ``child`` refer to.

    A few keys are broadcast. With more, only the rows that a bitmap of the
    keys lets through are shuffled; the others stay where they are.
    """
    found = keys.count()
    if not found:
        return child.withColumns({f.name: F.lit(None).cast(f.dataType) for f in keys.schema})
    if found <= _broadcast_rows(child.sparkSession):
        return child.join(F.broadcast(keys), F.col(ck) == F.col(pk), "left")
    may = f"_may{next(_ids)}"
    flagged = flag_keys(child, ck, keys, may)
    near = flagged.where(may).drop(may)
    near = lookup(near, ck, keys, pk, hot_keys(near, F.col(ck), hot_rows))
    return flagged.where(~F.col(may)).drop(may).unionByName(near, allowMissingColumns=True)


def with_dangling(
    child: DataFrame,
    child_key: str | Column,
    parent: DataFrame,
    parent_key: str | Column,
    flag: str,
    hot_rows: int = HOT_KEY_ROWS,
    hot_source: DataFrame | None = None,
) -> DataFrame:
    """``child`` plus boolean column ``flag``: the reference dangles.

    The output has exactly the child's rows; ``flag`` is never NULL. The
    child's values are taken from ``hot_source`` (default ``child``); pass the
    base table when chaining several flags on one table, so that each flag
    reads the base once.
    """
    pcol = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    ccol = F.col(child_key) if isinstance(child_key, str) else child_key
    empty, has_null = parent_facts(parent, pcol)
    if empty or has_null:
        return child.withColumn(flag, F.lit(empty))
    n = next(_ids)
    value, pk = f"_dv{n}", f"_pk{n}"
    values = (child if hot_source is None else hot_source).select(ccol.alias(value)).where(F.col(value).isNotNull()).distinct()
    lost = store(values.join(parent.select(pcol.alias(pk)), F.col(value) == F.col(pk), "left_anti"), "dangling")
    return _flag(child, ccol, lost, flag, hot_rows)


def with_member(
    child: DataFrame,
    child_key: str | Column,
    keys: DataFrame,
    key: str,
    flag: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """``child`` plus boolean ``flag``: the value is among ``keys[key]`` (IN semantics,
    NULL never matches). Exactly the child's rows come out."""
    ccol = F.col(child_key) if isinstance(child_key, str) else child_key
    listed = keys.select(F.col(key).alias(f"_mv{next(_ids)}")).dropna().distinct()
    return _flag(child, ccol, store(listed, "members"), flag, hot_rows)


def _flag(child: DataFrame, ccol: Column, listed: DataFrame, flag: str, hot_rows: int) -> DataFrame:
    """``child`` plus boolean ``flag``: ``ccol`` is in ``listed``, a stored column of distinct values."""
    ck, (pk,) = f"_ck{next(_ids)}", listed.columns
    joined = lookup_few(child.withColumn(ck, ccol), ck, listed, pk, hot_rows)
    return joined.withColumn(flag, F.col(pk).isNotNull()).drop(ck, pk)


def sweep_orphans(
    child: DataFrame,
    edges: list[tuple[str, DataFrame, str]],
    guard: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into kept rows and rows with a dangling reference.

    ``edges`` lists (child column, parent table, parent key); a row is
    removed when any edge dangles (``NOT IN`` semantics) and ``guard``, if
    given, is true.
    """
    flagged = child
    hit = F.lit(False)
    names = []
    for i, (column, parent, key) in enumerate(edges):
        name = f"_sw{next(_ids)}_{i}"
        flagged = with_dangling(flagged, column, parent, key, name, hot_source=child)
        hit = hit | F.col(name)
        names.append(name)
    if guard is not None:
        hit = F.coalesce(guard, F.lit(False)) & hit
    flagged = flagged.withColumn("_sw_hit", hit)
    cols = child.columns
    return flagged.where(~F.col("_sw_hit")).select(*cols), flagged.where(F.col("_sw_hit")).select(*cols)
