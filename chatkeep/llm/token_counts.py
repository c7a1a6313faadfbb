"""Number of byte-pair tokens of a text, without producing the tokens.

A word starts as one symbol for each of its bytes. Its symbols form a linked
list, and a heap holds the adjacent pairs that the vocabulary can merge, the
lowest rank first and the leftmost of equals. Each merge leaves one symbol
less, so a word has as many tokens as bytes minus merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.llm.bpe import _SPLIT, _byte_letters

#: After so many new words, a worker forgets those that it hasn't met since the last time; and the longest
#: word that it remembers, in characters.
REMEMBERED = 250_000
LONGEST_REMEMBERED = 40


class TokenCounter:
    """Counts tokens as the tokenizers library does with a byte-level BPE file and no added tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"not a byte-level BPE vocabulary: {path}")
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._rank_of = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._merged = [vocab[a + b] for a, b in pairs]
        self._byte_ids = [vocab[letter] for letter in _byte_letters()]
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(special)) if special else None
        self._known: dict[str, int] = {}
        self._older: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Tokens of a text. A special token's string in it counts as one token."""
        if self._special is None or not self._special.search(text):
            return self._count_plain(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        known, total = self._known, 0
        for word in _SPLIT.findall(text):
            tokens = known.get(word)
            if tokens is None:
                tokens = self._older.get(word)
                if tokens is None:
                    data = word.encode()
                    tokens = len(data) - self.merges(data)
                if len(word) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        self._older, self._known = known, {}
                        known = self._known
                    known[word] = tokens
            total += tokens
        return total

    def merges(self, word: bytes) -> int:
        """How many pairs of a word's symbols merge, one after the other."""
        rank_of, end = self._rank_of, len(word)
        symbols = [self._byte_ids[b] for b in word]
        ranks = [rank_of.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]  # of the pair that starts here
        heap = [rank << 32 | at for at, rank in enumerate(ranks) if rank >= 0]
        if not heap:
            return 0
        heapify(heap)
        ranks.append(-1)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        done = 0
        while heap:
            first = heappop(heap)
            rank, at = first >> 32, first & 0xFFFFFFFF
            if ranks[at] != rank:
                continue  # one of the two has merged with another neighbour since
            done += 1
            merged = symbols[at] = self._merged[rank]
            second = after[at]
            follower = after[at] = after[second]
            ranks[second] = ranks[at] = -1
            if follower < end:
                before[follower] = at
                rank = ranks[at] = rank_of.get(merged << 32 | symbols[follower], -1)
                if rank >= 0:
                    heappush(heap, rank << 32 | at)
            previous = before[at]
            if previous >= 0:
                rank = ranks[previous] = rank_of.get(symbols[previous] << 32 | merged, -1)
                if rank >= 0:
                    heappush(heap, rank << 32 | previous)
        return done


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, kept for the life of a worker."""
    return TokenCounter(path)


def count_tokens(df: DataFrame, path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Replace the column ``text`` by ``count`` (long), its number of tokens in the vocabulary file ``path``.

    Every executor must see ``path``. A NULL or empty text has 0 tokens. Other
    columns pass through, but one that is named ``count`` already is replaced.
    An empty table gives an empty one.
    """
    names = [c for c in df.columns if c not in (text, count)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(path).count
        for batch in batches:
            counts = pa.array([tokens(x.as_py() or "") for x in batch[text]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), counts], [*names, count])

    schema = df.select(*names, F.lit(None).cast("long").alias(count)).schema
    return df.select(*names, text).mapInArrow(run, schema)
