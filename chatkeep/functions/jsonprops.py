"""Typed access to the schemaless JSON ``props`` column of posts.

Props are parsed into a VARIANT so that value types survive: the text
``"true"`` and the boolean ``true`` are different values, and a key with a
JSON null value is present. Invalid JSON parses to NULL. A key repeated in
one object keeps its last value, which needs
``spark.sql.variant.allowDuplicateKeys`` (set by :func:`enable_last_key_wins`).
"""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def enable_last_key_wins(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a repeated key."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def parse(text: Column | str) -> Column:
    """The JSON text as a VARIANT; NULL for NULL or invalid text."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def _path(key: str) -> str:
    return "$[" + json.dumps(key) + "]" if not key.isidentifier() else f"$.{key}"


def may_have(text: Column, key: str) -> Column:
    """Whether JSON ``text`` can name ``key``: a cheap test before parsing.

    A key may be written with escapes, so any text with one passes.
    """
    return text.contains(key) | text.contains("\\u")


def member(doc: Column, key: str) -> Column:
    """Top-level member ``key`` of an object as a VARIANT.

    NULL when ``doc`` is not an object or lacks the key; a JSON null value
    gives a variant null, which is not a SQL NULL.
    """
    return F.try_variant_get(doc, _path(key), "variant")


def has_key(doc: Column, key: str) -> Column:
    """True when ``doc`` is an object with top-level ``key``, any value."""
    return member(doc, key).isNotNull()


def is_string(doc: Column, key: str, value: str) -> Column:
    """True when top-level ``key`` holds the JSON string ``value``.

    False for other types (boolean ``true`` is not the string ``"true"``),
    for a missing key and for non-objects; NULL only when ``doc`` is NULL.
    """
    m = member(doc, key)
    hit = (F.schema_of_variant(m) == F.lit("STRING")) & (
        F.try_variant_get(m, "$", "string") == F.lit(value)
    )
    return F.when(doc.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(hit, F.lit(False)))


def _quoted(text: Column) -> Column:
    """``text`` as a JSON string."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def without_key(text: Column | str, key: str) -> Column:
    """The JSON object ``text`` without top-level ``key``, as JSON text.

    Other members keep their values and types: numbers are carried as they are
    written, so integers of any length and ``1.0`` stay what they are. A
    repeated key keeps its last value. NULL when ``text`` is not an object.
    """
    text = F.col(text) if isinstance(text, str) else text
    members = F.map_entries(F.from_json(text, "map<string,string>"))  # strings without their quotes, the rest as written
    typed = parse(text).try_cast("map<string,variant>")
    names = F.reverse(F.transform(members, lambda m: m["key"]))
    kept = F.filter(members, lambda m, i: (m["key"] != key) & (i == F.size(names) - F.array_position(names, m["key"])))

    def written(m: Column) -> Column:
        is_text = F.schema_of_variant(F.element_at(typed, m["key"])) == "STRING"
        value = F.when(is_text, _quoted(m["value"])).otherwise(F.coalesce(m["value"], F.lit("null")))
        return F.concat(_quoted(m["key"]), F.lit(":"), value)

    return F.when(typed.isNotNull(), F.concat(F.lit("{"), F.array_join(F.transform(kept, written), ","), F.lit("}")))
