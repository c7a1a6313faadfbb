"""Row-level edits expressed as pure DataFrame transformations.

A snapshot is never changed in place: a delete returns the kept and the
removed rows, an update returns the new table and the rows that changed.
A predicate that evaluates to NULL neither deletes nor updates, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def truth(pred: Column) -> Column:
    """SQL WHERE semantics: NULL counts as false."""
    return F.coalesce(pred, F.lit(False))


def delete_where(df: DataFrame, pred: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into kept rows and rows where ``pred`` is true."""
    hit = truth(pred)
    return df.where(~hit), df.where(hit)


def differs(new: Column, old: Column) -> Column:
    """Null-safe inequality."""
    return ~new.eqNullSafe(old)


def update_where(
    df: DataFrame, pred: Column, assignments: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Assign columns where ``pred`` is true; all right sides see the old row.

    Returns the new table and the rows whose values actually changed, at
    their new values.
    """
    hit = truth(pred)
    changed = F.lit(False)
    for name, expr in assignments.items():
        changed = changed | differs(expr, F.col(name))
    marked = df.withColumn("_chg", hit & changed)
    new_cols = {name: F.when(F.col("_chg"), expr).otherwise(F.col(name)) for name, expr in assignments.items()}
    out = marked.withColumns(new_cols)
    return out.drop("_chg"), out.where(F.col("_chg")).drop("_chg")


def update_from(
    df: DataFrame,
    source: DataFrame,
    on: str | list[str],
    pred: Column,
    assignments: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Update ``df`` from ``source``, which must be unique on ``on``.

    Rows without a match keep their values. ``pred`` and ``assignments``
    may refer to the source's columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    matched = source.withColumn("_src", F.lit(True))
    joined = df.join(matched, keys, "left")
    new, changed = update_where(joined, F.col("_src") & pred, assignments)
    cols = df.columns
    return new.select(*cols), changed.select(*cols)
