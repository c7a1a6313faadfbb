"""Vector operators against brute force, on made-up vectors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from chatkeep.llm.vector_duplicates import near_duplicate_vectors
from chatkeep.llm.vector_search import _Index, nearest_vectors

from .test_documents import components

SCHEMA = "vec_id long, embedding array<float>, label int, size int"
ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]


def table(spark, vectors, labels):
    rows = [(i, v, l, 0) for i, (v, l) in enumerate(zip([*vectors.tolist(), *ODD], [*labels, *[0] * len(ODD)]))]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    vectors = np.concatenate((base, base[:20], base[:30] + 0.3 * rng.standard_normal((30, 16)), base[:1] + 0.1 * rng.standard_normal((40, 16)))).astype(np.float32)
    labels = [None if i % 17 == 5 else i % 2 for i in range(len(vectors))]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    close = unit @ unit.T >= 0.93
    n = len(vectors)
    linked = lambda a, b: a < n and b < n and labels[a] is not None and labels[a] == labels[b] and close[a, b]
    root = components(range(n + len(ODD)), linked)
    for r in near_duplicate_vectors(table(spark, vectors, labels)).collect():
        assert (r.n_links, r.component_id) == (sum(linked(r.vec_id, b) for b in range(n) if b != r.vec_id), root[r.vec_id])
        assert r.kept == (r.vec_id == r.component_id)


def test_near_duplicates_with_repeated_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0), (3, None, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(tuple(r) for r in near_duplicate_vectors(df).collect())
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True)]
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:200] = vectors[0]  # ties
    found = nearest_vectors(table(spark, vectors, [0] * 3000), F.col("vec_id") % 20 == 0, k=20).collect()
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 3000, 20):
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != q][:20]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(order))
    assert hits >= 0.9 * 150 * 20
    assert nearest_vectors(table(spark, vectors[:0], []).limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("lengths", ["equal", "one twice as long", "one ten times as long", "mixed"])
def test_recall_of_the_forest(spark, lengths):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((12000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "mixed":
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
    elif lengths != "equal":
        vectors[5] *= 2 if "twice" in lengths else 10
    vectors = vectors.astype(np.float32)
    ids = range(0, 12000, 100)
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table(spark, vectors, [0] * 12000), F.col("vec_id") % 100 == 0).collect()}
    exact = vectors.astype(float)
    scores = exact[::100] @ exact.T
    scores[np.arange(len(ids)), ids] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert len(found) == len(ids) * 20
    assert sum((q, v) in found for q, row in zip(ids, best.tolist()) for v in row) >= 0.9 * len(found)


def test_clustered_vectors_need_few_leaves():
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.standard_normal((80, 32)), 100, axis=0) + 0.05 * rng.standard_normal((8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sample = pd.DataFrame({"vec_id": range(8000), "vector": list(vectors), "band": 0})
    index = _Index.grow(sample, [Row(band=0, rows=8000, longest=1.0)], 4, 11)
    assert index.share_for(0.95, 20) <= 0.2
