"""Approximate nearest neighbours through a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random
projection. A query looks at the trees' leaves in the order of one priority
queue, the leaf first whose splits leave the query the widest margin, until
the leaves hold a certain share of all rows. Rows of those leaves are ranked by their
exact inner product.

Vectors of similar length form a band with trees of its own, so that a few
long vectors can't shift the splits of all others. A query goes from the
longest band to the shortest, and leaves out bands too short to matter.
"""

from __future__ import annotations

import bisect
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from chatkeep.llm.tables import materialize
from chatkeep.llm.vectors import matrix, usable_vectors

#: The trees are grown on so many rows at most; a leaf gets LEAF_ROWS of them at least.
SAMPLE_ROWS = 8192
LEAF_ROWS = 256
#: Vectors of a band differ in length by this factor at most.
BAND = 1.25
#: Shares of the rows to try, and queries of the sample to measure their recall with.
SHARES = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0)
TRIED_QUERIES = 200
#: Rows of a leaf, and queries, that are compared at a time.
BLOCK_ROWS = 8192


@dataclass
class Forest:
    """Splits by tree, level and node; ``held`` has the sample's rows in each leaf."""

    planes: list[list[np.ndarray]]
    medians: list[list[np.ndarray]]
    held: np.ndarray

    @staticmethod
    def grow(sample: np.ndarray, trees: int, seed: int) -> Forest:
        depth = max(0, int(math.log2(max(1, len(sample)) / LEAF_ROWS)))
        trees = trees if depth else 1
        rng = np.random.default_rng(seed)
        forest = Forest([], [], np.zeros((trees, 2**depth), dtype=np.int64))
        for tree in range(trees):
            forest.planes.append([])
            forest.medians.append([])
            node = np.zeros(len(sample), dtype=np.int64)
            for level in range(depth):
                planes = rng.standard_normal((2**level, sample.shape[1]))
                planes /= np.linalg.norm(planes, axis=1, keepdims=True)
                values = np.einsum("ij,ij->i", sample, planes[node])
                medians = np.array([np.median(values[node == k]) if (node == k).any() else 0.0 for k in range(2**level)])
                forest.planes[-1].append(planes)
                forest.medians[-1].append(medians)
                node = 2 * node + (values > medians[node])
            forest.held[tree] = np.bincount(node, minlength=2**depth)
        return forest

    def leaves(self, tree: int, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), dtype=np.int64)
        for planes, medians in zip(self.planes[tree], self.medians[tree]):
            node = 2 * node + (np.einsum("ij,ij->i", vectors, planes[node]) > medians[node])
        return node

    def search(self, query: np.ndarray, rows: float) -> list[tuple[int, int]]:
        """Leaves (tree, leaf) that hold ``rows`` of the sample's rows, the most promising first."""
        margins = [[p @ query - m for p, m in zip(*tree)] for tree in zip(self.planes, self.medians)]
        queue = [(-math.inf, tree, 0, 0) for tree in range(len(margins))]
        found: list[tuple[int, int]] = []
        while queue and rows > 0:
            cost, tree, level, node = heapq.heappop(queue)
            if level == len(margins[tree]):
                found.append((tree, node))
                rows -= self.held[tree, node]
                continue
            margin = margins[tree][level][node]
            heapq.heappush(queue, (max(cost, margin), tree, level + 1, 2 * node))
            heapq.heappush(queue, (max(cost, -margin), tree, level + 1, 2 * node + 1))
        return found


@dataclass
class _Band:
    """Vectors of similar length: their forest, and which of the sample's rows it was grown on."""

    number: int
    longest: float
    blocks: int
    forest: Forest
    rows: np.ndarray
    leaves: list[np.ndarray]


@dataclass
class _Index:
    """All bands, the longest first, with the sample of rows that they were grown on."""

    ids: np.ndarray
    vectors: np.ndarray
    bands: list[_Band]

    @staticmethod
    def grow(sample: pd.DataFrame, bands: list[Row], trees: int, seed: int) -> _Index:
        index = _Index(sample["vec_id"].to_numpy(), matrix(sample["vector"]), [])
        for band in sorted(bands, key=lambda band: -band.band):
            rows = np.flatnonzero(sample["band"].to_numpy() == band.band)
            lifted = _lifted(index.vectors[rows], band.longest)
            forest = Forest.grow(lifted, trees, seed)
            leaves = [forest.leaves(tree, lifted) for tree in range(len(forest.held))]
            index.bands.append(_Band(band.band, band.longest, math.ceil(band.rows / forest.held.shape[1] / BLOCK_ROWS), forest, rows, leaves))
        return index

    def search(self, vector: np.ndarray, own: int, share: float, k: int) -> tuple[list[tuple[int, int, int, int]], float, np.ndarray]:
        """Leaves to look at (band, its blocks, tree, leaf), a score that ``k`` rows in them reach, and scores of the sample's rows in them."""
        scores, length = np.where(self.ids == own, -np.inf, self.vectors @ vector), np.linalg.norm(vector)
        seen, floor, found = np.full(len(scores), -np.inf), -np.inf, []
        for band in self.bands:
            if band.longest * length * (1 + 1e-9) < floor:
                break
            looked = np.zeros(band.forest.held.shape, dtype=bool)
            for tree, leaf in band.forest.search(np.append(vector, 0.0), max(1.0, share * len(band.rows))):
                looked[tree, leaf] = True
                found.append((band.number, band.blocks, tree, leaf))
            inside = band.rows[np.any([looked[tree][leaves] for tree, leaves in enumerate(band.leaves)], axis=0)]
            seen[inside] = scores[inside]
            floor = np.partition(seen, -k)[-k] if len(seen) >= k else -np.inf
        return found, floor, seen

    def share_for(self, recall: float, k: int) -> float:
        """The least of SHARES that finds ``recall`` of the neighbours that queries from the sample have in it."""
        tried = np.random.default_rng(0).permutation(len(self.ids))[:TRIED_QUERIES]
        best = [np.sort(np.where(self.ids == self.ids[q], -np.inf, self.vectors @ self.vectors[q]))[-k:] for q in tried]

        def enough(share: float) -> bool:
            found = sum(int((self.search(self.vectors[q], self.ids[q], share, k)[2] >= scores[0]).sum()) for q, scores in zip(tried, best))
            return found >= recall * sum(map(len, best))

        least = bisect.bisect_left(SHARES, True, key=enough)
        return SHARES[least] if least < len(SHARES) else math.inf


def nearest_vectors(df: DataFrame, is_query: Column, k: int = 20, trees: int = 4, recall: float = 0.95, seed: int = 11) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``df`` has vec_id and embedding; ``is_query`` is a condition on vec_id. How
    many leaves a query looks at is measured: as many as find ``recall`` of the
    neighbours within a sample of SAMPLE_ROWS rows. In vectors with structure
    these are few; in random ones, most.
    Returns query_id, rank (from 1, ties to the smaller vec_id), vec_id and
    score. A query isn't its own neighbour. Vectors that are NULL or zero,
    hold NULL or non-finite numbers, or aren't of the commonest length take no
    part. An empty table gives an empty result.
    """
    vectors = usable_vectors(df, F.col("vec_id").cast("long").alias("vec_id"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    band = F.floor(F.log(F.greatest(F.least(norm, F.lit(1e300)), F.lit(1e-300))) / math.log(BAND) + 0.5).cast("int")
    vectors = materialize(vectors.select("*", F.size("vector").alias("size"), norm.alias("norm"), band.alias("band")), "vectors")
    common = vectors.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.where(F.col("size") == (common["size"] if common else 0))
    bands = vectors.groupBy("band").agg(F.count("*").alias("rows"), F.max("norm").alias("longest")).collect()
    copies = Window.partitionBy("vector").orderBy("vec_id")  # of equal vectors, no query can return more than these
    rows = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    sample = rows.select("vec_id", "vector", "band").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas().sort_values("vec_id")
    index = _Index.grow(sample, bands, trees, seed)
    share, longest = index.share_for(recall, k), max((band.longest for band in bands), default=0.0)
    query_blocks = math.ceil(max(1, vectors.where(is_query).count()) / BLOCK_ROWS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for band in index.bands:
                part = batch[batch["band"] == band.number]
                if len(part):
                    values = matrix(part["vector"])
                    lifted, raw = _lifted(values, band.longest), [v.tobytes() for v in values]
                    for tree in range(len(band.forest.held)):
                        yield pd.DataFrame({"band": band.number, "blocks": band.blocks, "tree": tree, "leaf": band.forest.leaves(tree, lifted), "vec_id": part["vec_id"], "vector": raw})

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values, ids = matrix(batch["vector"]), batch["vec_id"].to_numpy()
                found, floor, _ = zip(*(index.search(v, i, share, k) for v, i in zip(values, ids)))
                at = np.repeat(np.arange(len(ids)), [len(x) for x in found])
                band, blocks, tree, leaf = np.array([x for y in found for x in y]).T
                raw = np.array([v.tobytes() for v in values], dtype=object)
                yield pd.DataFrame({"band": band, "blocks": blocks, "tree": tree, "leaf": leaf, "query_id": ids[at], "query": raw[at], "floor": np.array(floor)[at]})

    def rank(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        queries, values, ids = matrix(asked["query"]), matrix(found["vector"]), found["vec_id"].to_numpy()
        scores = queries @ values.T
        scores[asked["query_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.finfo(float).max)
        least = np.maximum(least, asked["floor"].to_numpy())
        slack = 1e-12 * longest * longest  # products of equal vectors may differ in the last bits here
        q, v = np.nonzero(scores >= np.maximum(least - slack, -np.finfo(float).max)[:, None])
        return pd.DataFrame({"query_id": asked["query_id"].to_numpy()[q], "vec_id": ids[v], "score": (queries[q] * values[v]).sum(axis=1)})

    queries = vectors.where(is_query).select("vec_id", "vector")
    spots = rows.select("vec_id", "vector", "band").mapInPandas(place, "band int, blocks int, tree int, leaf int, vec_id long, vector binary")
    spots = spots.withColumn("i", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    asked = queries.mapInPandas(route, "band int, blocks int, tree int, leaf int, query_id long, query binary, floor double")
    asked = asked.withColumn("j", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks))).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["band", "tree", "leaf", "i", "j"]
    spots, asked = (x.withColumns({c: F.col(c).cast("int") for c in keys}).drop("blocks") for x in (spots, asked))
    ranked = spots.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = ranked.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more number that makes them equally long.

    Among those, the nearest to a query are the ones with the largest product.
    """
    if not len(vectors):
        return np.zeros((0, 1))
    rest = np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1))
    return np.column_stack((vectors, np.sqrt(rest)))
