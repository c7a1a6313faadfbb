"""Dealing documents over shards of near-equal size without splitting groups.

Groups enter shards of a fixed capacity by best-fit decreasing: sorted by
size, each goes to the shard with the least room that still takes it, found in
a balanced tree of the shards' rooms. The smallest capacity is sought that
needs no more shards than asked for.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.llm.tables import materialize, number_rows, spread

#: Bundles of small groups for each shard.
BUNDLES = 512


class Rooms:
    """A balanced tree (treap) of (room, shard), ordered by room."""

    def __init__(self) -> None:
        self._root, self._random = None, random.Random(0)

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self._root, (room, shard))
        self._root = self._join(self._join(low, [(room, shard), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least room of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node, above = high, None
        while node[2]:
            node, above = node[2], node
        if above:
            above[2] = node[3]
        self._root = self._join(low, high if above else node[3])
        return node[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] < high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each group; a group above ``capacity`` gets one of its own."""
    rooms, shards, shard_of = Rooms(), 0, [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        room, shard = rooms.take_tightest(sizes[k]) or (capacity, shards)
        shards = max(shards, shard + 1)
        shard_of[k] = shard
        if room > sizes[k]:
            rooms.add(room - sizes[k], shard)
    return shard_of


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group, with ``shards`` shards of near-equal size.

    Groups larger than an equal part of what is left get a shard each; the
    rest go to the others at the smallest capacity that takes them.
    """
    order = sorted(range(len(sizes)), key=lambda k: (-sizes[k], k))
    left, alone = sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) >= left:
        left -= sizes[order[alone]]
        alone += 1
    rest = [sizes[k] for k in order[alone:]]
    low, high = left // (shards - alone), left
    found = [0] * len(rest)
    while low <= high:
        capacity = (low + high) // 2
        tried = best_fit_decreasing(rest, capacity)
        if max(tried, default=0) < shards - alone:
            found, high = tried, capacity - 1
        else:
            low = capacity + 1
    shard_of = [0] * len(sizes)
    for shard, k in enumerate(order[:alone]):
        shard_of[k] = shard
    for k, shard in zip(order[alone:], found):
        shard_of[k] = alone + shard
    return shard_of


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard and a slot in it, equal texts together.

    A document's size is its text in UTF-8 bytes plus 1. Groups of more than a
    1/BUNDLES of a shard are placed one by one; smaller ones are first bundled
    by a hash of the text, so the plan has at most 2 * BUNDLES * ``shards``
    entries however many documents there are. Returns doc_id, size, text_crc32
    (of no bytes for NULL), shard (from 0) and slot (without gaps from 0 in
    each shard). An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    rows = materialize(rows, "sizes")
    groups = materialize(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") > total // (shards * BUNDLES)
    bundle = spread("group", shards * BUNDLES).cast("long")
    entries = groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle).alias("entry")).agg(F.sum("bytes").alias("bytes")).collect()
    entries = sorted(entries, key=lambda e: (e["large"], e["entry"]))
    plan = list(zip(entries, even_shards([e["bytes"] for e in entries], shards)))
    spark = docs.sparkSession
    single = spark.createDataFrame([(e["entry"], s) for e, s in plan if e["large"]], "group long, single int")
    bundled = spark.createDataFrame([(e["entry"], s) for e, s in plan if not e["large"]], "bundle long, bundled int")
    rows = rows.withColumn("bundle", bundle).join(F.broadcast(single), "group", "left").join(F.broadcast(bundled), "bundle", "left")
    rows = materialize(rows.select("doc_id", "size", "text_crc32", F.coalesce("single", "bundled").alias("shard")), "shards")
    return number_rows(rows, "shard", ["doc_id"], "slot")
