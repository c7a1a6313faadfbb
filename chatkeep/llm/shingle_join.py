"""Documents that share nearly all of their word shingles.

The similarity of two documents is the Jaccard index of their shingle sets:
a product of two rows of the document-by-shingle incidence matrix. Only
blocks of that product that can hold a link are computed:

1. Documents with equal sets count as one, the one with their smallest doc_id.
   Others are left out of the search already in the batch where they are read.
2. The shingles are cut into so many column blocks that two rows as similar
   as asked for must be equal in at least one of them, because they differ in
   fewer shingles than there are blocks. Rows with an equal block are looked at
   together, but two rows may share a common phrase and nothing else. So each
   row has a sketch, the smallest shingle in each of 128 ranges of hashes, and
   only rows that agree in enough ranges are tied together into clusters.
3. Within a cluster and a band of similar sizes, the product is taken block by block of rows and of
   columns. Overlaps add up over the column blocks, and rows drop out once no
   pair of theirs can reach the overlap that their sizes call for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.llm.components import connected_components, spanning_links
from chatkeep.llm.tables import held_by_worker, materialize, small_side
from chatkeep.llm.wordhash import mix, shingle_sets, utf8_batches
from chatkeep.operators.keysets import rows_with

#: Shingles and rows in a block of rows of the product at most, and columns taken at a time.
BLOCK_SHINGLES = 1 << 18
BLOCK_ROWS = 512
BLOCK_COLUMNS = 2048
#: For rows of many shingles, some of the blocks are enough. A hash deals the
#: shingles out, so with ``ratio`` differing shingles to a block, each block is
#: equal with a chance of exp(-ratio), and none of so many with one below 1e-12.
#: Larger blocks tie fewer unlike rows together. As (ratio, blocks looked at):
SAMPLED_BLOCKS = ((2.0, 192), (1.5, 112), (1.0, 64))
#: Ranges of a sketch. Rows are unlike if they agree in less than half the share asked for; a
#: pair that links falls below that with a chance under 1e-12.
RANGES = 128
#: Rows with an equal block that one task compares at a time.
TIED_ROWS = 2048


def shingle_components(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Number of shingles and component of every document.

    Two documents link when the intersection of their shingle sets is at
    least ``percent`` % of the union. ``docs`` has an integer doc_id and text;
    other columns are ignored. Returns doc_id, n_shingles and component_id,
    the smallest doc_id reachable by links. A NULL or blank text has no
    shingles and links with nothing; a row without doc_id has no component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialize(docs.mapInArrow(_summaries(size, percent), "doc_id long, n_shingles long, sum long, parity long, keys array<long>, sketch binary"), "shingles")
    kind = ["n_shingles", "sum", "parity"]
    firsts = materialize(rows.where("n_shingles > 0").groupBy(*kind).agg(F.min("doc_id").alias("first")).where("first is not null"), "sets")
    clusters = materialize(_clusters(rows, percent), "clusters")
    links = _product(docs, clusters, size, percent)
    found = connected_components(links)
    firsts = firsts.join(found, F.col("first") == F.col("node"), "left").select(*kind, F.coalesce("component", "first").alias("_component"))
    return rows.drop("keys", "sketch").join(firsts, kind, "left").select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"))


def _clusters(rows: DataFrame, percent: int) -> DataFrame:
    """doc_id, cluster and n_shingles of the rows that others resemble."""
    keys = rows.select("doc_id", F.explode("keys").alias("key"))
    who = [F.bit_xor(F.xxhash64("doc_id", F.lit(k))).alias(f"who{k}") for k in (0, 1)]
    groups = keys.groupBy("key").agg(F.count("*").alias("rows"), *who).where("rows > 1")
    groups = groups.groupBy("rows", "who0", "who1").agg(F.min("key").alias("shared"))  # near copies share many blocks; one will do
    groups = materialize(groups.select("shared", F.ceil(F.col("rows") / TIED_ROWS).cast("int").alias("parts")), "shared-blocks")
    tied = rows_with(keys, "key", groups).select("doc_id", "key", "parts")
    tied = tied.join(rows.where("size(keys) > 0").select("doc_id", "sketch"), "doc_id")
    # Small groups are bundled; of a large one, each task compares two parts.
    bundle = F.when(F.col("parts") == 1, F.pmod("key", F.lit(max(64, groups.count() // 2000)))).otherwise(F.col("key"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    ties = _in_pairs(tied.select("doc_id", "key", "sketch", bundle.alias("bundle"), own.alias("own"), "parts"), "parts")

    def compare(group: pa.Table) -> pa.Table:
        order = np.argsort(group["key"].to_numpy(), kind="stable")
        ids, keys, own = (group[c].to_numpy()[order] for c in ("doc_id", "key", "own"))
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, RANGES)[order]
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        first = own == group["i"][0].as_py()
        within = group["i"][0].as_py() == group["j"][0].as_py()
        links = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            left = np.flatnonzero(first[a:b]) + a
            right = left if within else np.flatnonzero(~first[a:b]) + a
            links += spanning_links(ids[left], ids[right], alike(sketches[left], sketches[right], percent))
        return _link_table(links)

    links = ties.groupBy("bundle", "i", "j").applyInArrow(compare, "a long, b long")
    nodes = connected_components(links)
    return nodes.join(rows.select("doc_id", "n_shingles"), nodes["node"] == rows["doc_id"]).select("doc_id", F.col("component").alias("cluster"), "n_shingles")


def _in_pairs(rows: DataFrame, parts: str) -> DataFrame:
    """Each row, which lies in part ``own`` of its group, for every pair (i, j) of parts that it belongs to."""
    other = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(parts) - 1)))
    return other.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", parts)


def _link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A byte of the smallest shingle in each range of hashes; 0 for an empty range."""
    found = np.zeros(RANGES, dtype=np.uint8)
    place = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    found[place[first]] = shingles[first] % np.uint64(255) + np.uint64(1)
    return found


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Boolean matrix: which sketches agree well enough for their rows to be compared."""
    out = np.zeros((len(left), len(right)), dtype=bool)
    for k, one in enumerate(left):
        filled = ((right | one) > 0).sum(axis=1)
        equal = ((right == one) & (one > 0)).sum(axis=1)
        out[k] = (200 * equal >= percent * filled) | (filled - equal < 2)
    return out


def _product(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join each component of every cluster."""
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / -math.log(percent / 100) + 1e-9)
    bands = clusters.select("doc_id", "cluster", "n_shingles", F.explode(F.array(level, level + 1)).alias("band"))  # linked rows share one
    blocks = bands.groupBy("cluster", "band").agg(F.count("*").alias("rows"), F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_ROWS)).cast("int").alias("blocks"))
    members = bands.select("doc_id", "cluster", "band").join(blocks.where("rows > 1").drop("rows"), ["cluster", "band"])
    rows = docs.join(small_side(materialize(members, "members")), "doc_id").mapInArrow(_sets(size), "doc_id long, cluster long, band long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rows = _in_pairs(rows.withColumn("own", own), "blocks")

    def multiply(group: pa.Table) -> pa.Table:
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        first = group["own"].to_numpy() == i
        ids, sets = group["doc_id"].to_numpy(), [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"].to_pylist()]
        left = [x for x, own in zip(sets, first) if own]
        right = left if i == j else [x for x, own in zip(sets, first) if not own]
        links = spanning_links(ids[first], ids[first if i == j else ~first], linked_pairs(left, right, percent))
        return _link_table(links)

    return rows.groupBy("cluster", "band", "i", "j").applyInArrow(multiply, "a long, b long")


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix: which rows of ``left`` link with which of ``right`` (which may be ``left`` itself)."""
    n, m = (np.array([len(x) for x in side], dtype=np.int64) for side in (left, right))
    overlap = np.zeros((len(n), len(m)), dtype=np.int64)
    if not len(n) or not len(m):
        return overlap > 0
    need = -(-percent * (n[:, None] + m[None, :]) // (100 + percent))
    within = left is right
    shingles = np.concatenate(left if within else [*left, *right])
    row = np.repeat(np.arange(len(n) + (0 if within else len(m))), n if within else np.concatenate((n, m)))
    order = np.argsort(shingles, kind="stable")
    shingles, row = shingles[order], row[order]
    new = np.append(True, shingles[1:] != shingles[:-1])
    where, count = np.cumsum(new) - 1, np.diff(np.append(np.flatnonzero(new), len(shingles)))
    row, where = row[count[where] > 1], where[count[where] > 1]  # a shingle of one row overlaps with nothing
    column, where = np.unique(where, return_inverse=True)
    rest = np.bincount(row, minlength=len(n) + len(m))
    rest_n, rest_m = (rest[: len(n)], rest[: len(n)].copy()) if within else (rest[: len(n)], rest[len(n) :])
    for start in range(0, len(column), BLOCK_COLUMNS):
        alive = overlap + np.minimum(rest_n[:, None], rest_m[None, :]) >= need
        rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(rows):
            break
        a, b = np.searchsorted(where, (start, start + BLOCK_COLUMNS))
        incidence = np.zeros((len(n) + (0 if within else len(m)), BLOCK_COLUMNS), dtype=np.float32)
        incidence[row[a:b], where[a:b] - start] = 1
        x, y = incidence[: len(n)], incidence[0 if within else len(n) :]
        overlap[np.ix_(rows, columns)] += (x[rows] @ y[columns].T).astype(np.int64)
        rest_n -= x.sum(axis=1).astype(np.int64)
        rest_m -= y.sum(axis=1).astype(np.int64)
    return 100 * overlap >= percent * (n[:, None] + m[None, :] - overlap)


def _level(n: int, percent: int) -> int:
    return int(math.log(n) / -math.log(percent / 100) + 1e-9)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a row's column blocks; similar rows have at least one in common.

    Sizes fall into levels such that linked rows are at most one level apart,
    so a row has keys for its own level and the next. The number of blocks at
    a level exceeds the shingles in which two linked rows of that size differ;
    of very many blocks, SAMPLED_BLOCKS says how many are looked at.
    """
    level = _level(len(shingles), percent)
    return np.concatenate([_keys_at(shingles, k, percent) for k in (level, level + 1)])


def _keys_at(shingles: np.ndarray, level: int, percent: int, tries: int = 3) -> np.ndarray:
    share = percent / 100
    largest = int(share ** -(level + 1) + 1e-6)
    differ = 2 * largest * (100 - percent) // (100 + percent)
    spare = int(1.5 * (differ + 1) * math.exp(-(share**2) * (1 + share) / (2 - 2 * share)))
    blocks = differ + 1 + spare
    for ratio, keys in SAMPLED_BLOCKS:
        if differ >= ratio * keys:
            return _sampled_keys(shingles, int(differ / ratio), keys, level)
    limits = (np.arange(1, blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(shingles, limits), [len(shingles)]))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(7)))))
    place = np.arange(blocks, dtype=np.uint64) + np.uint64(blocks << 32)
    keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(place + np.uint64(tries << 60)))
    # Linked rows have more than ``spare`` equal blocks, so one with shingles in it
    # unless both have more empty blocks than that: such rows are cut in another way too.
    filled = np.diff(cuts) > 0
    if not tries or filled.all():
        return keys
    if len(keys) - filled.sum() <= spare:
        return keys[filled]
    return np.concatenate((keys[filled], _keys_at(np.sort(mix(shingles)), level, percent, tries - 1)))


def _sampled_keys(shingles: np.ndarray, blocks: int, keys: int, level: int) -> np.ndarray:
    """Keys of the first ``keys`` of ``blocks`` column blocks, for rows of many shingles."""
    limits = (np.arange(keys + 1, dtype=np.float64) * (2.0**64 / (blocks + 1))).astype(np.uint64)
    cuts = np.searchsorted(shingles, limits)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles[: cuts[-1]] + np.uint64(7)))))
    place = np.arange(keys, dtype=np.uint64) + np.uint64(level << 32 | 1 << 62)
    return mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(place))[np.diff(cuts) > 0]


def _summaries(size: int, percent: int):
    none = np.zeros(0, dtype=np.uint64)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by_worker("shingles")
        for batch in batches:
            counts, sums, parities, keys, sketches = [], [], [], [], []
            ids, row_of = batch["doc_id"].to_pylist(), {}
            for _, data, offsets in utf8_batches(batch["text"]):
                for x in shingle_sets(data, offsets, size):
                    marks = mix(x ^ np.uint64(0x5555555555555555))
                    counts.append(len(x))
                    sums.append(marks.sum(dtype=np.uint64))
                    parities.append(np.bitwise_xor.reduce(marks * marks, dtype=np.uint64))
                    keys.append(none)
                    sketches.append(b"")
                    row, kind = len(keys) - 1, (counts[-1], sums[-1], parities[-1])
                    if not len(x) or ids[row] is None:
                        continue
                    if kind not in row_of:
                        row_of[kind], keys[row], sketches[row] = row, block_keys(x, percent), sketch(x).tobytes()
                    elif ids[row] < ids[row_of[kind]]:  # equal sets have equal keys
                        keys[row], keys[row_of[kind]] = keys[row_of[kind]], none
                        sketches[row], sketches[row_of[kind]] = sketches[row_of[kind]], b""
                        row_of[kind] = row
            if keys:
                signed = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (sums, parities)]
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum([len(x) for x in keys]))).astype(np.int32), np.concatenate(keys).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), *signed, lists, pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "sum", "parity", "keys", "sketch"])

    return summarize


def _sets(size: int):
    names = ["doc_id", "cluster", "band", "blocks"]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in utf8_batches(batch["text"]):
                sets = pa.array([x.tobytes() for x in shingle_sets(data, offsets, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(start, len(sets)) for c in names), sets], [*names, "shingles"])

    return make
