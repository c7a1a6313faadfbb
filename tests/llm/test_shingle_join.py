"""Parts of the near-duplicate search, on rows made up for the test."""

import random
import re

import numpy as np
import pytest

from chatkeep.llm import shingle_join
from chatkeep.llm.shingle_join import alike, shingle_components, sketch

from .test_documents import components, documents, words


@pytest.mark.parametrize("size", [1, 2, 5, 6, 11, 40, 300, 5000])
def test_sketches_of_linked_rows_are_alike(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        shingles = rng.integers(0, 2**64, size + size // 4, dtype=np.uint64)
        left = np.sort(shingles[:size])
        right = np.sort(np.concatenate((shingles[size // 9 : size], shingles[size : size + size // 9])))
        assert alike(sketch(left)[None], sketch(right)[None], 80).all()


def test_sketches_of_unlike_rows():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**64, 60, dtype=np.uint64)  # a passage that all rows hold
    rows = np.stack([sketch(np.sort(np.append(common, rng.integers(0, 2**64, 240, dtype=np.uint64)))) for _ in range(200)])
    assert alike(rows, rows, 80).sum() < 220


@pytest.mark.parametrize("rows", [7, 2048])
def test_common_passages_and_large_groups(spark, monkeypatch, rows):
    """Many documents that share a passage, and many near copies, in groups split over tasks."""
    monkeypatch.setattr(shingle_join, "TIED_ROWS", rows)
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", rows)
    rng = random.Random(6)
    passage, page = words(rng, 60), words(rng, 80)
    texts = [" ".join([*words(rng, 40), *passage, *words(rng, 40)]) for _ in range(60)]
    for _ in range(60):
        copy = list(page)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(80)] = rng.choice("xyz")
        texts.append(" ".join(copy))
    texts += ["a b c d e f", "a b c d e", "a b c d e f g", "q w e r t"]
    sets = []
    for t in texts:
        w = re.findall(r"\S+", t)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)})
    want = components(range(len(texts)), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.doc_id: r.component_id for r in shingle_components(documents(spark, texts), 5, 80).collect()}
    assert got == want
