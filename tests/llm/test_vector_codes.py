"""Vector codes against plain Lloyd's rounds, on vectors made up for the test."""

import hashlib

import numpy as np
import pytest

from chatkeep.llm import vector_codes
from chatkeep.llm.queries import embedding_codes
from chatkeep.llm.vector_codes import EntryTree, Tree, encode_vectors, nearest, tree_order

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n int"
ODD = [None, [], [float("nan")] * 16, [1.0] * 15 + [None], [float("-inf")] + [0.0] * 15, [1.0, 2.0]]


def plain(vectors, entries, rounds, parts=4):
    """vectors: by ascending id."""
    points = [[[int(np.floor(1024 * float(x))) for x in cut] for cut in np.split(v, parts)] for v in vectors]
    books = [[p[part] for p in points[:entries]] for part in range(parts)]

    def assign():
        squares = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        return [[min((squares(p[part], e), k) for k, e in enumerate(books[part])) for part in range(parts)] for p in points]

    for _ in range(rounds):
        found = assign()
        for part in range(parts):
            for k in range(len(books[part])):
                own = [p[part] for p, f in zip(points, found) if f[part][1] == k]
                if own:
                    books[part][k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    return [[k for _, k in f] for f in found], [sum(d for d, _ in f) for f in found], books


def vectors(n, seed=2):
    rng = np.random.default_rng(seed)
    centres = 0.5 * rng.standard_normal((9, 16))
    found = centres[rng.integers(0, 9, n)] + 0.02 * rng.standard_normal((n, 16))
    found[n // 2 : n // 2 + n // 3] = found[0]  # a third are copies of one vector
    found[5] = 0
    return found.astype(np.float32)


def table(spark, found):
    rows = [(3 * i, v, i % 3 if i % 7 else None, "x", 0) for i, v in enumerate(found)]
    rows += [(3 * i + 1, v, 0, "x", 0) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("tree_rows", [10_000, 40])
def test_plain_rounds(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(vector_codes, "TREE_ROWS", tree_rows)
    found = vectors(420)
    codes, errors, books = plain(found, 32, 3)
    got, got_books = encode_vectors(table(spark, found.tolist()), entries=32, rounds=3)
    assert got_books.tolist() == books
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == {3 * i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_whole_leaves_are_assigned():
    points = np.floor(1024 * vectors(4000)[:, :4]).astype(np.int32)
    tree = Tree(points[tree_order(points, vector_codes._depth(len(points), 100))], 100)
    book = points[[*range(40), 0, 1]].astype(np.int64)
    found, whole = nearest(tree, EntryTree(book))
    distances = ((tree.points[:, None].astype(np.int64) - book) ** 2).sum(axis=2)
    assert (found == distances.argmin(axis=1)).all()
    assert whole.any() and not whole.all()


def test_large_components_stay_exact():
    rng = np.random.default_rng(8)
    points = rng.integers(-(2**26), 2**26, (300, 16)).astype(np.int32)
    book = points[:20].astype(np.int64) + 1
    tree = Tree(points[tree_order(points, 2)], 100)
    distances = ((tree.points[:, None].astype(np.int64) - book) ** 2).sum(axis=2)
    assert (nearest(tree, EntryTree(book))[0] == distances.argmin(axis=1)).all()


def test_repeated_rows_and_ids(spark):
    found = table(spark, vectors(30).tolist())
    got, _ = encode_vectors(found.union(found), entries=4, rounds=1)
    assert got.count() == 60
    assert got.distinct().count() == 30


def test_lengths_and_sizes_that_do_not_fit(spark):
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(table(spark, [[1.0] * 7] * 5))
    with pytest.raises(ValueError, match="131072"):
        encode_vectors(table(spark, [[1e9] * 16] * 5))


def test_query(spark, tmp_path):
    found = vectors(300)
    table(spark, found.tolist()).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, books = plain(found, 256, 4)
    labels = [i % 3 if i % 7 else None for i in range(len(found))]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = {(3 * i, "".join(f"{k:02x}" for k in c), e, sum(x for x, l in zip(errors, labels) if l == labels[i]), digest) for i, (c, e) in enumerate(zip(codes, errors))}
    assert {tuple(r) for r in embedding_codes(spark, str(tmp_path)).collect()} == want


def test_empty_table(spark, tmp_path):
    table(spark, []).where("vec_id < 0").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert embedding_codes(spark, str(tmp_path)).count() == 0
