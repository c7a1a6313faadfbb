"""Near-duplicate embeddings, found by random-hyperplane sign hashing.

The signs of a vector's products with a few random hyperplanes are its key in
a hash table. Two vectors with a small angle between them agree on each sign
with high probability, so with enough tables they share a key in at least one.
Vectors that share a key are compared exactly, in blocks, and each linked pair
counts in the first table that brings it together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from chatkeep.llm.components import connected_components, spanning_links
from chatkeep.llm.tables import materialize
from chatkeep.llm.vectors import matrix, usable_vectors

#: Rows on either side of a block of comparisons.
BLOCK_ROWS = 2048


def table_shape(rows: int, cosine: float, miss: float) -> tuple[int, int]:
    """Signs in a key and number of tables.

    Keys grow with the table, so that their buckets don't. There are enough
    tables for a pair at exactly ``cosine`` to be missed with probability ``miss``.
    """
    signs = max(4, round(math.log2(max(rows, 1) / 1600)))
    agree = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, math.ceil(math.log(miss) / math.log(1 - agree))


def near_duplicate_vectors(df: DataFrame, cosine: float = 0.93, miss: float = 1e-6, seed: int = 7) -> DataFrame:
    """Links and component of every vector.

    ``df`` has vec_id, embedding and label. Two vectors link when their labels
    are equal and their cosine is at least ``cosine``. Returns vec_id, n_links
    (other vectors linked directly), component_id (the smallest vec_id
    reachable by links) and kept (vec_id = component_id). Vectors without a
    label or a direction, or of another length, link with nothing. Rows that
    share a vec_id count as vectors of their own, and each has a result: the
    most links and the smallest component of them. An empty table gives an
    empty one.
    """
    number = "<f4" if df.schema["embedding"].dataType.elementType == FloatType() else "<f8"
    df = df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    rows = usable_vectors(df, "vec_id", "label").where("label is not null")
    same = ["label", "vector"]
    firsts = materialize(rows.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    signs, tables = table_shape(firsts.count(), cosine, miss)
    hashed = materialize(firsts.mapInPandas(_sign_keys(signs, tables, seed, number), "first long, copies long, label string, size int, vector binary, keys binary"), "signs")
    found = materialize(_compare(hashed, tables, cosine, number), "pairs")
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    component = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    firsts = firsts.join(counts, "first", "left").join(component, "first", "left")
    firsts = firsts.select(*same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "first").alias("component"))
    known = rows.join(firsts, same).groupBy(F.col("vec_id").alias("known")).agg(F.max("links").alias("links"), F.min("component").alias("component"))
    component_id = F.coalesce("component", "vec_id")
    return df.select("vec_id").join(known, F.col("vec_id") == F.col("known"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"), (F.col("vec_id") == component_id).alias("kept")
    )


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sign_keys(signs: int, tables: int, seed: int, number: str):
    """Add the keys of all tables, and pass vectors on as bytes of the numbers that they were given in."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].str.len()):
                planes = np.random.default_rng([seed, size]).standard_normal((size, tables * signs))
                vectors = matrix(part["vector"])
                positive = (_unit(vectors) @ planes > 0).reshape(len(part), tables, signs)
                keys = (positive * (1 << np.arange(signs))).sum(axis=2).astype(np.int32)
                yield pd.DataFrame({"first": part["first"], "copies": part["copies"], "label": part["label"].astype(str), "size": size, "vector": [v.tobytes() for v in vectors.astype(number)], "keys": [k.tobytes() for k in keys]})

    return add


def _compare(hashed: DataFrame, tables: int, cosine: float, number: str) -> DataFrame:
    """Rows (a, b) for links that join components, and (a, NULL, n) for a's number of links."""
    found = pa.schema([(c, pa.int64()) for c in "abn"])
    table = F.posexplode(F.sequence(F.lit(1), F.lit(tables))).alias("t", "_")
    key = F.substring("keys", F.col("t") * 4 + 1, F.lit(4))
    bucket = ["t", "label", "size", "key"]
    spots = hashed.select("*", table).withColumn("key", key)
    blocks = materialize(spots.groupBy(*bucket).count().where("count > 1").select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "buckets")
    spots = spots.join(blocks, bucket).withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    spots = spots.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spots = spots.select("first", "copies", "vector", F.substring("keys", F.lit(1), F.col("t") * 4 + 4).alias("keys"), "own", *bucket, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def multiply(group: pa.Table) -> pa.Table:
        table, within = group["t"][0].as_py(), group["i"][0] == group["j"][0]
        ids, copies, own = (group[c].to_numpy() for c in ("first", "copies", "own"))
        vectors = _unit(np.frombuffer(b"".join(group["vector"].to_pylist()), dtype=number).reshape(len(ids), -1).astype(np.float64))
        left = np.flatnonzero(own == group["i"][0].as_py())
        right = left if within else np.flatnonzero(own != group["i"][0].as_py())
        linked = vectors[left] @ vectors[right].T >= cosine
        if within:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return found.empty_table()
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), dtype=np.int32).reshape(len(ids), -1)
        for t in range(table):  # an earlier table has counted these
            linked &= keys[left, t][:, None] != keys[right, t][None, :]
        rows = [(a, b, 0) for a, b in spanning_links(ids[left], ids[right], linked)]
        rows += [(a, None, n) for a, n in zip(ids[left].tolist(), (linked @ copies[right]).tolist()) if n]
        if not within:
            rows += [(a, None, n) for a, n in zip(ids[right].tolist(), (copies[left] @ linked).tolist()) if n]
        return pa.table([pa.array(x, pa.int64()) for x in zip(*rows)], schema=found) if rows else found.empty_table()

    return spots.groupBy(*bucket, "i", "j").applyInArrow(multiply, "a long, b long, n long")
