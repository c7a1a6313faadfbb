"""Packing tokenized documents into training sequences of a fixed length.

Sequences are filled by minimum bin slack: the longest piece left, plus the
combination of other lengths that fills the rest best, found by a subset-sum
over bits. What matters is only how many pieces of each length there are, so
the plan is made from that small table, and one combination fills as many
sequences as there are pieces for. Spark then numbers the pieces of each
length and gives each its place in the plan.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.llm.bpe import BytePairCoder, text_runs
from chatkeep.llm.tables import held_by_worker, materialize, number_rows

#: Words whose ids a worker remembers; with more, it keeps those of the latest texts.
REMEMBERED = 250_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


def token_pieces(docs: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``capacity``.

    A document's tokens are its ids in the vocabulary file ``path``, which
    every executor must see, followed by ``end_id``; a NULL text is an empty
    one. Returns doc_id, piece (from 0), start (tokens of the document before
    it), length and ids_crc32, a checksum of the ids as unsigned 32-bit
    little-endian numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, step = np.uint32(end_id).tobytes(), 4 * capacity
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):  # few texts as Python strings at a time
            pa.default_memory_pool().release_unused()  # what earlier batches and other work took
            rows, pieces, lengths, sums = [], [], [], []
            texts = batch["text"].to_pylist()
            coded = (ids + end for run in text_runs(texts) for ids in word_ids(path).encode(texts[run]))
            for row, ids in enumerate(coded):
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append(row)
                    pieces.append(piece)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            starts = capacity * np.array(pieces, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class WordIds:
    """Ids in a vocabulary of lower-case words.

    For BPE vocabulary files of the tokenizers library whose text is composed
    (NFC), lower-cased and cut into runs of letters, single numbers, runs of
    other characters and English endings such as 's, with white space dropped.
    All words of a list of texts are cut, told apart and looked up at once, in
    arrays; only those not met before are encoded.
    """

    def __init__(self, path: str):
        self._coder = BytePairCoder(path)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self._coder.special)) + ")") if self._coder.special else None
        self._words = pa.array([], pa.string())
        self._ids, self._ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)  # of the words, one after the other

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit little-endian numbers; none for NULL."""
        parts = [self._parts(text or "") for text in texts]
        coded = iter(self._encode([part for x in parts for part in x[::2]]))
        special = self._coder.special
        return [b"".join(np.uint32(special[part]).tobytes() if k % 2 else next(coded) for k, part in enumerate(x)) for x in parts]

    def _parts(self, text: str) -> list[str]:
        """The text, cut at special tokens; every other part is one."""
        return self._special.split(text) if any(token in text for token in self._coder.special) else [text]

    def _encode(self, texts: list[str]) -> list[bytes]:
        texts = [_lower(text) for text in texts]
        words, firsts = cut_words(texts)
        words = words.dictionary_encode()
        place = self._find(words.dictionary)[words.indices.to_numpy()]
        ids, ends = _runs(self._ids, self._ends, place)
        if len(self._words) > REMEMBERED:
            place = np.unique(place)
            self._words = self._words.take(pa.array(place))
            self._ids, self._ends = _runs(self._ids, self._ends, place)
        blob, ends = ids.tobytes(), (4 * ends[firsts]).tolist()
        return [blob[a:b] for a, b in zip(ends, ends[1:])]

    def _find(self, words: pa.StringArray) -> np.ndarray:
        """Places of distinct words among the remembered ones, which new words join."""
        place = pc.index_in(words, value_set=self._words)
        new, known = words.filter(place.is_null()), len(self._words)
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = np.arange(known, known + len(new))
        ids, ends = self._coder.merge(new.cast(pa.binary()).to_pylist())
        self._words = pa.concat_arrays([self._words, new])
        self._ids, self._ends = np.append(self._ids, ids.astype(np.uint32)), np.append(self._ends, self._ends[-1] + ends)
        return place


def _runs(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` runs of ``values``, one after the other, and their ends. Run k goes from ends[k] to ends[k + 1]."""
    starts, lengths = ends[chosen], ends[chosen + 1] - ends[chosen]
    new = np.append(0, np.cumsum(lengths))
    return values[np.repeat(starts - new[:-1], lengths) + np.arange(new[-1])], new


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point, whether it is white space, a letter, a number or another character."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[0xD800:0xE000] = 0  # surrogates stand in no text
    text, kinds = points.tobytes().decode("utf-32-le"), np.full(len(points), _OTHER, dtype=np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, text):
            kinds[found.start() : found.end()] = kind
    return kinds


def cut_words(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, and the number of words before each text and after the last."""
    points = np.frombuffer("\n".join([*texts, "  "]).encode("utf-32-le"), dtype=np.uint32)  # white space parts the texts
    kinds = _kinds()[points]
    start = (kinds != _SPACE) & ((kinds == _NUMBER) | (kinds != np.append(_SPACE, kinds[:-1])))
    quote = np.flatnonzero((points == ord("'")) & start)
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        at = quote
        for k, letter in enumerate(ending, 1):
            at = at[points[at + k] == ord(letter)]
        start[at + 1] = False
        after = at + len(ending) + 1
        start[after[kinds[after] == _LETTER]] = True
    firsts = np.searchsorted(np.flatnonzero(start), np.cumsum([0, *(len(text) + 1 for text in texts)]))
    dense = kinds != _SPACE
    points, start = points[dense], np.flatnonzero(start[dense])
    widths = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)  # in UTF-8
    offsets = np.append(0, np.cumsum(widths, dtype=np.int32))[np.append(start, len(points))].astype(np.int32)
    data = points.tobytes().decode("utf-32-le").encode()
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data)), firsts


def _lower(text: str) -> str:
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()  # sigma has one form wherever it stands


def word_ids(path: str) -> WordIds:
    """The encoder of a vocabulary file, kept while a worker packs."""
    return held_by_worker(f"word ids of {path}", lambda: WordIds(path))


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of which lengths fill ``room`` best.

    ``counts`` has the pieces left of each length. Bit s of ``sums`` says that
    some of the pieces looked at so far add up to s.
    """
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    chosen: dict[int, int] = {}
    rest = sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + 1
            rest -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Which pieces of each length go to which sequences.

    Each row is a run of the pieces of one ``length``, from number ``first``
    on: ``each`` of them go to every sequence from ``sequence`` on, from
    ``offset`` on in it.
    """
    left, used, sequence, runs = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({x: n for x, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[x] // n for x, n in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            runs.append((length, used[length], each, sequence, offset))
            offset += each * length
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` so that they fill few sequences of ``capacity`` tokens.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``). Offsets in a
    sequence have no gaps and start from 0. An empty table stays empty.
    """
    pieces = materialize(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # one row for each length
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"])
    lengths, first, each, sequence, offset = (plan[c].to_numpy() for c in ("length", "first", "each", "sequence", "offset"))
    firsts = lengths << 40 | first  # in order, as the plan is
    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "_number")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch.pop("_number").to_numpy()
            at = np.searchsorted(firsts, length << 40 | number, side="right") - 1
            times, place_in = np.divmod(number - first[at], each[at])
            yield batch.assign(sequence_id=sequence[at] + times, offset=offset[at] + place_in * length)

    names = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return numbered.mapInPandas(place, f"{names}, sequence_id long, offset long")
