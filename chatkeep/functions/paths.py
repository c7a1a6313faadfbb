"""Storage path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize(path: Column) -> Column:
    """Drop a leading ``./`` and any trailing ``/``; nothing else changes."""
    return F.regexp_replace(F.regexp_replace(path, r"^\./", ""), r"/+$", "")


def depth(path: Column) -> Column:
    """Number of ``/``-separated parts of a normalized path."""
    return F.size(F.split(path, "/")).cast("int")


def proper_ancestors(path: Column) -> Column:
    """Array of the proper ancestor directories of a normalized path.

    ``a/b/c`` gives ``[a, a/b]``; a root-level name gives an empty array.
    """
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(n <= 1, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    )
