"""The filter audit against applying the filters one after the other, on texts made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from chatkeep.llm import filter_audit as audit
from chatkeep.llm.filter_audit import filter_audit

LABELS = "doc_id long, quality int, toxic int, text string"


def failed(rows):
    """Letters of the filters that each row fails."""
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        out.append({k for k, v in tests.items() if v})
    return out


def plain(rows, labels):
    """(part, order, step) to the seven numbers, by applying the filters to the rows."""
    fails, out, shapley = failed(rows), {}, Counter()
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    for part in {lang or "" for *_, lang in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [k for k in left if letter in fails[k]]
                left = [k for k in left if letter not in fails[k]]
                redundant = sum(letter in fails[k] for k in own) - len(removed)
                alone = sum(fails[k] == {letter} for k in own)
                lost = [sum(rows[k][0] in ids for k in removed) for ids in (good, toxic)]
                shapley[part, letter] += len(removed)
                out[part, order, step] = [len(left), len(removed), redundant, alone, *lost]
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in out.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    texts = [None, "", "", " \x85 ", "A", "É" * 20, "x" * 9000, "one\x0btwo\x1cthree", "# " * 200]
    for _ in range(60):
        kind = [str(rng.random())[2:7] if rng.random() < 0.9 else "the" for _ in range(rng.choice((90, 99, 100, 150)))]
        kind += ["the"] * rng.choice((0, 0, 40)) + ["LOUD"] * rng.choice((0, 30)) + ["a|b"] * rng.choice((0, 1))
        texts += [" ".join(kind)] * rng.choice((1, 1, 2, 5))
    rng.shuffle(texts)
    found = [(i, t, rng.choice([None, "", "en", "de"])) for i, t in enumerate(texts)]
    return [*found, *found[:3], (None, texts[5], "en"), (None, None, "en")]


@pytest.mark.parametrize("cells", [1, 1 << 29])
def test_every_order(spark, monkeypatch, rows, cells):
    monkeypatch.setattr(audit, "MOST_CELLS", cells)
    monkeypatch.setattr(audit, "_BITMAP_CELLS", min(cells * 8, audit._BITMAP_CELLS))  # 8 cells: all are shared
    docs = spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, lang string, mask int, hash string").repartition(4)
    labels = [(i, i % 3 and 1, None if i % 5 else 1, "") for i in range(0, 60, 2)] + [(4, 0, 1, ""), (999, 1, 1, "")]
    got = filter_audit(docs, spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain(rows, labels)
    assert len(got) == 3 * 600


def test_unique_texts_are_not_compared(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2 if i < 20 else i}", "en") for i in range(2000)], "doc_id long, text string, lang string")
    marks = audit._marks(docs).cache()
    flagged = audit.SharedCells(marks).flag(marks, "repeated").where("repeated")
    assert set(range(20)) <= {r.doc_id for r in flagged.collect()}
    assert flagged.count() < 150
    marks.unpersist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit(docs, labels).count() == 0
    one = filter_audit(spark.createDataFrame([(1, "a", "en")], docs.schema), labels)
    assert one.where("removed = 1").count() == 120
