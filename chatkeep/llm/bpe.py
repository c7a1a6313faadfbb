"""Byte-level BPE encoding and decoding in batched merge rounds.

The symbols of all words that a batch needs lie in one flat array. In each
round, every word merges its adjacent pair of lowest rank wherever it occurs,
and ranks are found by binary search over the sorted pairs of the vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_OPEN = regex.compile(r"[^\S\n ]|\s\s")
_NONE = np.iinfo(np.int64).max

#: Chunks of text whose ids a worker remembers, and bytes of text encoded at a time.
REMEMBERED = 250_000
BATCH_BYTES = 2 << 20


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones are themselves, the rest follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairCoder:
    """Encoder and decoder for one vocabulary file of the tokenizers library (BPE over bytes)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right, merged = (np.array(x, dtype=np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in merges)))
        if len(np.unique(merged)) < len(merged):
            raise ValueError("two merges of this vocabulary make the same token")
        order = np.argsort(left << 32 | right)
        self._pairs, self._ranks, self._merged = (left << 32 | right)[order], order.astype(np.int64), merged
        self._byte_ids = np.array([vocab[x] for x in letters], dtype=np.int64)
        suffix = spec["model"].get("end_of_word_suffix") or ""  # marks the last letter of a word
        self._byte_ids = np.append(self._byte_ids, [vocab[x + suffix] for x in letters])  # from 256 on: of last letters
        self._byte_ranks = self._rank(self._byte_ids[:256, None], self._byte_ids)
        byte_of = {x: b for b, x in enumerate(letters)}
        tokens = {i: bytes(byte_of[x] for x in token) for token, i in vocab.items() if token not in self.special}
        tokens |= {i: token.encode() for token, i in self.special.items()}
        self._token_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for NULL. Special tokens in a text count as such."""
        chunks = [self._chunks(text or "") for text in texts]
        new = list({c for x in chunks for c in x if c not in self._known})
        if len(self._known) + len(new) > REMEMBERED:
            self._known = {}
            new = list({c for x in chunks for c in x})
        self._learn(new)
        known = self._known.__getitem__
        return [np.frombuffer(b"".join(map(known, x)), dtype=np.int32) for x in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self._token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _chunks(self, text: str) -> list[str]:
        """Parts of a text that can be encoded one by one, mostly a word with the space before it."""
        if self._cut and any(token in text for token in self.special):
            parts = self._cut.split(text)
            return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else self._chunks(part))]
        if _OPEN.search(text):  # where white space meets, it is split by what follows
            return _SPLIT.findall(text)
        chunks: list[str] = []
        for k, line in enumerate(text.split("\n")):
            words = line.split(" ")
            chunks += ["\n"] * (k > 0)
            chunks += words[:1] if words[0] else []
            chunks += [" " + w for w in words[1:]]
        return chunks

    def _learn(self, chunks: list[str]) -> None:
        words = [[c] if c in self.special else _SPLIT.findall(c) for c in chunks]
        distinct = list({w for x in words for w in x if w not in self.special})
        ids, ends = self.merge([w.encode("utf-8", "surrogatepass") for w in distinct])
        blob, ends = ids.astype(np.int32).tobytes(), (4 * ends).tolist()
        of = {w: blob[a:b] for w, a, b in zip(distinct, [0, *ends], ends)}
        of |= {t: np.int32(i).tobytes() for t, i in self.special.items()}
        self._known.update((c, b"".join([of[w] for w in x])) for c, x in zip(chunks, words))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; _NONE for those that don't merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words (none of them empty) in one array, and where each word ends in it."""
        if not words:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        last = np.cumsum(lengths) - 1
        rank = np.full(len(letters), _NONE)  # of the pair that starts here
        letters[last] += 256
        rank[:-1] = self._byte_ranks[letters[:-1] & 255, letters[1:]]
        rank[last] = _NONE
        symbols, word = self._byte_ids[letters], np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            finished = lowest == _NONE
            done.append((word[finished], symbols[finished]))
            hits = np.flatnonzero((rank == lowest) & ~finished)
            run = np.flatnonzero(np.append(True, np.diff(hits) != 1)[: len(hits)])  # in a run such as aaa, every other pair merges
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2 == 0]
            symbols[hits] = self._merged[rank[hits]]
            rank[hits] = _NONE
            keep, new = ~finished, np.zeros(len(symbols), dtype=bool)
            keep[hits + 1], new[hits] = False, True
            symbols, word, rank, new = symbols[keep], word[keep], rank[keep], np.flatnonzero(new[keep])
            for at in (new[new > 0] - 1, new[new < len(symbols) - 1]):  # only pairs with a new symbol have another rank
                at = at[word[at] == word[at + 1]]
                rank[at] = self._rank(symbols[at], symbols[at + 1])
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order], np.cumsum(np.bincount(word, minlength=len(words)))


@lru_cache(maxsize=4)
def coder(path: str) -> BytePairCoder:
    """The coder of a vocabulary file, kept for the life of a worker."""
    return BytePairCoder(path)


def text_runs(texts: list[str | None]) -> Iterator[slice]:
    """Cut a list of texts into runs of about BATCH_BYTES."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        held += len(text or "")
        if held > BATCH_BYTES or k == len(texts) - 1:
            yield slice(start, k + 1)
            start, held = k + 1, 0


def encode(df: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids`` (array<int>), its tokens in the vocabulary file ``path``.

    Every executor must see ``path``. A NULL text has no tokens. Other columns
    pass through.
    """
    names = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text].to_pylist()
            for part in text_runs(texts):
                found = coder(path).encode(texts[part])
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(part.start, len(found)) for c in names), lists], [*names, ids])

    return df.mapInArrow(run, df.drop(text).withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(df: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text``, the text of the tokens in ``ids``; NULL for NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[ids]
            ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            texts = [coder(path).decode(values[a:b]) if ok else None for a, b, ok in zip(ends[:-1], ends[1:], column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return df.mapInArrow(run, df.withColumn(text, F.lit(None).cast("string")).schema)
