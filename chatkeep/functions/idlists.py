"""Id lists stored as text, such as ``posts.fileids``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def listed_ids(text: Column) -> Column:
    """The ids of a JSON-ish id list as an array of strings.

    Brackets, quotes and spaces are removed, the rest is split on commas
    and empty tokens are dropped, so ``["a", "b"]`` and ``[]`` both parse.
    NULL text gives an empty array.
    """
    bare = F.translate(F.coalesce(text, F.lit("")), '[]" ', "")
    return F.filter(F.split(bare, ","), lambda t: t != F.lit(""))
