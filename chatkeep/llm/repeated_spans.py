"""Removing passages that repeat within and across documents.

A passage is a run of a number of words, wherever it begins. Every run whose
words stood somewhere before is removed, so longer repeats are covered whole.
In scripts without spaces between words, such as Chinese or Thai, every
character counts as a word.

Comparing all runs of the corpus would take a row for each word. So each run is
known by the least hash among the half as long runs in it: equal runs share it,
and it is the same for many neighbours. Only runs whose least hash stands in
several places can be repeats, and only they are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatkeep.llm.tables import materialize, small_side, with_row_ids
from chatkeep.llm.wordhash import mix, unit_starts, utf8_batches, word_hashes

_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
#: The filter of least hashes has up to so many bits, in so many parts. A fuller one lets more runs through to be compared.
FILTER_BITS = 1 << 30
FILTER_PARTS = 64


class _Runs:
    """Hashes of all runs of ``words`` words in a batch of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words: int) -> None:
        hashes, self.bounds = word_hashes(data, offsets, unit_starts)
        self.words, self.half = words, (words + 1) // 2
        self.count = max(0, len(hashes) - words + 1)
        if not self.count:
            return
        powers, self.inverse = np.full(len(hashes), _STEP), np.full(len(hashes), _BACK)
        powers[0] = self.inverse[0] = 1
        powers, self.inverse = np.multiply.accumulate(powers), np.multiply.accumulate(self.inverse)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers)))
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.bounds))
        self.whole = self.text[: self.count] == self.text[words - 1 :]
        self.halves = self._hashes(self.half)
        self.least = _sliding(np.minimum, self.halves, words - self.half + 1)

    def _hashes(self, size: int) -> np.ndarray:
        sums = self.sums[size:] - self.sums[:-size]
        return mix(sums * self.inverse[: len(sums)])

    def marks(self) -> np.ndarray:
        """The least hash of every run, once for each place where it stands."""
        if not self.count:
            return np.zeros(0, np.uint64)
        around = np.zeros(self.words - self.half, np.uint64)
        least = np.concatenate((around, np.where(self.whole, self.least, np.uint64(0)), around))
        return self.halves[self.halves == _sliding(np.maximum, least, len(around) + 1)]

    def passing(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word within it, and hash of the runs whose least hash is in the filter."""
        if not self.count:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.whole)
        for shift in (0, 30):
            place = (self.least[at] >> np.uint64(shift)).astype(np.int64) & (8 * len(bits) - 1)
            at = at[bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0]
        text = self.text[at]
        return text, at - self.bounds[text], mix((self.sums[at + self.words] - self.sums[at]) * self.inverse[at])


def _sliding(pick: Callable, values: np.ndarray, size: int) -> np.ndarray:
    """The least or largest (``pick``) of every ``size`` values in a row."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def _joined(of: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``of`` and span (first << 32 | stop) of ranges, those that touch or overlap made one."""
    if not len(of):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(of << 32 | first, kind="stable")
    begin, reach = (of << 32 | first)[order], np.maximum.accumulate((of << 32 | stop)[order])
    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
    last = np.append(new[1:], len(begin)) - 1
    return begin[new] >> 32, (begin[new] & 0xFFFFFFFF) << 32 | reach[last] & 0xFFFFFFFF


def _filter(docs: DataFrame, words: int) -> np.ndarray:
    """Bits of the least hashes that stand in several places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_Runs(data, offsets, words).marks() for _, data, offsets in utf8_batches(batch["text"])]
            marks, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(places)], ["mark", "places"])

    marks = docs.select("text").mapInArrow(count, "mark long, places long").groupBy("mark").agg(F.sum("places").alias("places"))
    marks = materialize(marks.where("places > 1").select("mark"), "marks")
    size = min(FILTER_BITS, 1 << max(16, (32 * marks.count()).bit_length()))
    part = size // FILTER_PARTS

    def pack(group: pa.Table) -> pa.Table:
        places = group["place"].to_numpy()
        bits = np.zeros(part, dtype=bool)
        bits[places % part] = True
        return pa.table({"part": pa.array([places[0] // part], pa.int64()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    places = marks.select(F.explode(F.array("mark", F.shiftright("mark", 30))).alias("place")).select(F.col("place").bitwiseAND(F.lit(size - 1)).alias("place"))
    bits = np.zeros((FILTER_PARTS, part // 8), dtype=np.uint8)
    for row in places.groupBy(F.floor(F.col("place") / part)).applyInArrow(pack, "part long, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.ravel()


def repeated_spans(docs: DataFrame, words: int = 30) -> DataFrame:
    """Words of each document that stood before, in a document of smaller row_id or earlier in their own.

    ``docs`` has text and row_id, a number that no two rows share. Returns
    row_id and spans, each first << 32 | stop in words of the document.
    Repeats within a batch of rows are settled on the spot, so a passage that
    stands in most documents is compared only once for each batch. Of a run
    that overlaps its own repeat, the first ``words`` words stay.
    """
    docs = docs.select("row_id", "text")
    bits = _filter(docs, words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch["row_id"].to_numpy(), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            by_id = np.argsort(ids, kind="stable")
            rank = np.argsort(by_id)
            for start, data, offsets in utf8_batches(batch["text"]):
                text, first, key = _Runs(data, offsets, words).passing(bits)
                parts.append((rank[start + text], first, key))
            doc, first, key = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((doc << 32 | first, key))
            doc, first, key = doc[order], first[order], key[order]
            new = np.append(True, key[1:] != key[:-1])[: len(key)]
            origin = np.flatnonzero(new)[np.cumsum(new) - 1]
            begin = np.where(doc == doc[origin], np.maximum(first, first[origin] + words), first)
            again, span = _joined(doc[~new], begin[~new], first[~new] + words)
            spread = mix((again * 0x1F123BB5 + span).view(np.uint64))
            columns = (
                np.concatenate((key[new], spread)).view(np.int64),
                ids[by_id[np.concatenate((doc[new], again))]],
                np.concatenate((first[new] << 32 | first[new] + words, span)),
                np.repeat([False, True], [new.sum(), len(again)]),
            )
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "row_id", "span", "again"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["spans"]
            row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            flat = spans.flatten().to_numpy()
            row, flat = _joined(row, flat >> 32, flat & 0xFFFFFFFF)
            ends = np.searchsorted(row, np.arange(len(spans) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["row_id"], pa.ListArray.from_arrays(ends, flat)], ["row_id", "spans"])

    spans = docs.mapInArrow(run, "key long, row_id long, span long, again boolean")
    place = F.row_number().over(Window.partitionBy("again", "key").orderBy("row_id", "span"))
    found = spans.withColumn("place", place).where("again or place > 1")
    return found.groupBy("row_id").agg(F.collect_list("span").alias("spans")).mapInArrow(join, "row_id long, spans array<long>")


def remove_repeated_spans(docs: DataFrame, words: int = 30) -> DataFrame:
    """``docs`` with only the first occurrence of every passage of ``words`` or more words.

    ``docs`` has doc_id and text; all columns and rows stay, and n_chars is
    brought up to date if it is there. A passage may begin and end anywhere in
    a sentence. A text without repeats isn't changed at all, one that only
    repeats becomes empty, NULL stays NULL. Rows may share a doc_id or have none.
    """
    names, schema = docs.columns, docs.schema
    docs = with_row_ids(docs, "_row_id")
    spans = repeated_spans(docs.select(F.col("_row_id").alias("row_id"), "text"), words)
    spans = materialize(spans.select(F.col("row_id").alias("_of"), F.col("spans").alias("_spans")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_without(t.as_py(), s.as_py()) if s.is_valid and t.is_valid else t.as_py() for t, s in zip(batch["text"], batch["_spans"])]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names], names)

    out = docs.join(small_side(spans), F.col("_row_id") == F.col("_of"), "left").drop("_row_id", "_of").mapInArrow(cut, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in names else out


def _without(text: str, spans: list[int]) -> str:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts = np.append(unit_starts(data, np.array([0, len(data)])), len(data))
    keep = np.ones(len(data), dtype=bool)
    for span in spans:
        keep[starts[span >> 32] : starts[span & 0xFFFFFFFF]] = False
    return data[keep].tobytes().decode()
