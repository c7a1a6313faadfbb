"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two columns of node ids; direction, repeats, self-links
    and rows with a NULL don't matter. Returns ``node`` and ``component``,
    the smallest id that links lead to. An empty table gives an empty one.

    Each round ties the neighbours of a node to its smallest neighbour, first
    the larger and then the smaller ones, until only stars around the
    smallest ids are left. That takes a few rounds even for long chains, and
    every step is a join and an aggregation of single links.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    links = materialize(links, "links")
    state = _fingerprint(links)
    while True:
        links = materialize(_small_star(_large_star(links)), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    ways = links.union(links.select("low", "high")).toDF("node", "other")
    least = ways.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return ways.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.toDF("high", "low").union(moved).distinct()


def spanning_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links enough to join all that ``linked`` joins, at most one for each row and column."""
    links = []
    free_rows, free_columns = linked.any(axis=1), linked.any(axis=0)
    while free_rows.any():
        frontier = [int(np.argmax(free_rows))]
        free_rows[frontier[0]] = False
        while frontier:
            row = frontier.pop()
            for c in np.flatnonzero(linked[row] & free_columns).tolist():
                free_columns[c] = False
                links.append((left[row], right[c]))
                more = np.flatnonzero(linked[:, c] & free_rows)
                free_rows[more] = False
                links += [(left[r], right[c]) for r in more]
                frontier += more.tolist()
    return links
