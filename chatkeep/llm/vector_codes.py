"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are found by Lloyd's rounds over integers, so every run and every
way of dealing out the rows gives the same result. Both sides have a tree of
boxes: the parts of a few thousand vectors, stored once in the order of their
tree, and the entries of the codebook. In a round, the two trees are descended
together. A pair of nodes is dropped if another entry node is nearer to every
part in the node. Where one entry is left, the leaf goes to it as a whole with
its stored sum; elsewhere the distances of its parts to the entries that are
left decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.llm.tables import materialize

#: Vectors in a tree, and parts in one of its leaves at most.
TREE_ROWS = 10_000
LEAF_ROWS = 160
#: Components from this size on would overflow the sums of squares.
TOO_LARGE = 2.0**17


def encode_vectors(df: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, place) they refer to.

    ``df`` has vec_id, embedding and label; other columns are ignored. Each
    component x counts as floor(``scale`` * x). A codebook starts as the parts
    of the ``entries`` smallest vec_ids (all, if there are fewer; NULL comes last). In each
    round every part goes to its nearest entry, the first of equals, and each
    entry moves to the floor of its parts' mean; one without parts stays.

    Returns vec_id, label, code (array<int>, an entry for each part) and error
    (long, the squared distance to the entries). Rows without a vector, or with
    a NULL, NaN or infinite component, are left out, and so are vectors of
    another length than the most common one. Rows that share a vec_id each have
    their own code. An empty table gives an empty one and no entries. A length
    that ``parts`` doesn't divide, or a component of 131,072 or more, is an error.
    """
    df = df.select("vec_id", "label", "embedding")
    lengths = df.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    length = common.n if common else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    df = df.where((F.size("embedding") == length) & finite)
    first = df.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    books = _integers(np.array([r.embedding for r in first], dtype=np.float64).reshape(len(first), length), scale)
    books = books.reshape(len(first), parts, length // parts).transpose(1, 0, 2).astype(np.int64)
    trees = materialize(_trees(df, parts, scale), "trees")
    for _ in range(rounds if len(first) else 0):
        books = _moved(trees, books)
    return _codes(trees, books, df), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def _integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    if vectors.size and np.abs(vectors).max() >= TOO_LARGE:
        raise ValueError(f"a vector has a component of {TOO_LARGE:.0f} or more")
    return np.floor(vectors * scale).astype(np.int32)


def _trees(df: DataFrame, parts: int, scale: int) -> DataFrame:
    """One row for every TREE_ROWS vectors: vec_id and label as arrays, and by part the tree's order and the parts in it."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TREE_ROWS):
                batch = whole.slice(start, TREE_ROWS)
                n = batch.num_rows
                points = _integers(batch["embedding"].flatten().to_numpy().astype(np.float64).reshape(n, -1), scale)
                points = points.reshape(n, parts, -1).transpose(1, 0, 2)
                orders = [tree_order(x, _depth(n, LEAF_ROWS)) for x in points]
                stored = [pa.array([np.stack(x).astype(np.int32).tobytes()]) for x in (orders, [x[order] for x, order in zip(points, orders)])]
                lists = [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays([batch[c]])) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*lists, *stored], ["vec_id", "label", "places", "points"])

    types = {c: df.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return df.mapInArrow(build, f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, places binary, points binary")


def _depth(n: int, leaf: int) -> int:
    """Levels below the root, so that leaves hold at most ``leaf`` of ``n`` points, but at least one."""
    depth = 0
    while n > leaf << depth and n >= 2 << depth:
        depth += 1
    return depth


def _starts(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level start among ``n`` points in tree order; node k has the nodes 2k and 2k + 1 below it."""
    return np.arange(1 << level) * n >> level


def tree_order(points: np.ndarray, depth: int) -> np.ndarray:
    """Order of points in which each node's are neighbours: every node is halved along its widest side."""
    order, n = np.arange(len(points)), len(points)
    for level in range(depth):
        starts, held = _starts(n, level), points[order]
        sides = np.maximum.reduceat(held, starts) - np.minimum.reduceat(held, starts)
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
        order = order[np.lexsort((held[np.arange(n), sides.argmax(axis=1)[node]], node))]
    return order


class Tree:
    """Boxes of all nodes over points that stand in tree order, and the sums of the leaves."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.points, self.depth = points, _depth(len(points), leaf)
        self.starts = _starts(len(points), self.depth)
        self.sizes = np.diff(np.append(self.starts, len(points)))
        self.sums = np.add.reduceat(points, self.starts, dtype=np.int64)
        boxes = [(np.minimum.reduceat(points, self.starts).astype(np.int64), np.maximum.reduceat(points, self.starts).astype(np.int64))]
        for _ in range(self.depth):
            low, high = boxes[0]
            boxes.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
        self.boxes = boxes


class EntryTree(Tree):
    """Tree over the different entries of a codebook; of equal ones, only the first can be nearest."""

    def __init__(self, book: np.ndarray):
        _, first = np.unique(book, axis=0, return_index=True)
        order = tree_order(book[first], _depth(len(first), 1))
        self.numbers = first[order]
        super().__init__(book[self.numbers], leaf=1)


def candidates(tree: Tree, entries: EntryTree) -> np.ndarray:
    """Which leaves of entries may hold the nearest entry of some point, for each leaf of ``tree``."""
    alive = np.ones((1, 1), dtype=bool)
    for level in range(max(tree.depth, entries.depth) + 1):
        if level:
            alive = alive.repeat(1 + (level <= tree.depth), axis=0).repeat(1 + (level <= entries.depth), axis=1)
        low, high = tree.boxes[min(level, tree.depth)]
        entry_low, entry_high = entries.boxes[min(level, entries.depth)]
        node, entry = np.nonzero(alive)
        below, above = low[node] - entry_high[entry], entry_low[entry] - high[node]
        gap = np.maximum(np.maximum(below, above), 0)
        reach = np.maximum(-below, -above)
        least, most = np.einsum("ij,ij->i", gap, gap), np.einsum("ij,ij->i", reach, reach)
        bound = np.minimum.reduceat(most, np.searchsorted(node, np.arange(len(alive))))
        alive[node, entry] = least <= bound[node]
    return alive


def nearest(tree: Tree, entries: EntryTree) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, and which leaves were assigned as a whole."""
    alive = candidates(tree, entries).repeat(entries.sizes, axis=1)
    whole = alive.sum(axis=1) == 1
    found = entries.numbers[alive.argmax(axis=1)].repeat(tree.sizes)
    largest = max(np.abs(tree.boxes[0]).max(), np.abs(entries.boxes[0]).max())
    kind = np.float64 if 4 * tree.points.shape[1] * int(largest) ** 2 < 2**53 else np.int64  # doubles hold such integers exactly
    points, book = tree.points.astype(kind), entries.points.astype(kind)
    squares = (book * book).sum(axis=1)
    for leaf in np.flatnonzero(~whole).tolist():
        a = tree.starts[leaf]
        b = a + tree.sizes[leaf]
        left = np.flatnonzero(alive[leaf])
        left = left[np.argsort(entries.numbers[left])]
        found[a:b] = entries.numbers[left[(squares[left] - 2 * (points[a:b] @ book[left].T)).argmin(axis=1)]]
    return found, whole


def _points(batch: pa.RecordBatch, column: str, parts: int) -> Iterator[np.ndarray]:
    """The stored integers of each row: (part, vector) or (part, vector, place)."""
    for ids, data in zip(batch["vec_id"], batch[column]):
        yield np.frombuffer(data.as_buffer(), dtype=np.int32).reshape(parts, len(ids), -1)


def _moved(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, _, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [EntryTree(book) for book in books]
        sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            for block in _points(batch, "points", parts):
                for part, points in enumerate(block):
                    tree = Tree(points, LEAF_ROWS)
                    found, whole = nearest(tree, entries[part])
                    np.add.at(sums[part], found[tree.starts[whole]], tree.sums[whole])
                    single = ~whole.repeat(tree.sizes)
                    np.add.at(sums[part], found[single], points[single])
                    counts[part] += np.bincount(found, minlength=len(counts[part]))
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", "n", *(f"sum{k}" for k in range(width))]
    found = trees.select("vec_id", "points").mapInArrow(add_up, ", ".join(f"{c} long" for c in names))
    moved = books.copy()
    for part, entry, n, *sums in found.groupBy("part", "entry").agg(*(F.sum(c) for c in names[2:])).collect():  # at most one row an entry
        moved[part, entry] = np.array(sums) // n
    return moved


def _codes(trees: DataFrame, books: np.ndarray, df: DataFrame) -> DataFrame:
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = [EntryTree(book) for book in books if len(book)]
        for batch in batches:
            for row, (block, places) in enumerate(zip(_points(batch, "points", parts), _points(batch, "places", parts))):
                codes, errors = np.zeros((block.shape[1], parts), dtype=np.int32), np.zeros(block.shape[1], dtype=np.int64)
                for part, points in enumerate(block):
                    found, _ = nearest(Tree(points, LEAF_ROWS), entries[part])
                    place = places[part, :, 0]
                    codes[place, part] = found
                    errors[place] += ((points - books[part, found]) ** 2).sum(axis=1)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([batch["vec_id"][row].values, batch["label"][row].values, lists, pa.array(errors)], ["vec_id", "label", "code", "error"])

    schema = df.select("vec_id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error")).schema
    return trees.mapInArrow(assign, schema)
