"""Operators on documents against plain versions, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatkeep.llm import dom
from chatkeep.llm.bpe import decode, encode
from chatkeep.llm.dom import common_sequence, parse, same_texts
from chatkeep.llm.language_id import fit_languages, identify_languages
from chatkeep.llm.licenses import RULES, scan_licenses
from chatkeep.llm.packing import WordIds, pack_pieces, token_pieces
from chatkeep.llm.page_text import extract_pages, induce, main_text
from chatkeep.llm.repeated_spans import remove_repeated_spans
from chatkeep.llm.sharding import best_fit_decreasing, even_shards, shard_documents
from chatkeep.llm.shingle_join import shingle_components
from corpus_pipeline import distinct_documents, known_language

from ..conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, cluster int, first int"


def documents(spark, texts):
    """Rows with columns whose names the operators use inside, too."""
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, short, blank, odd and NULL texts, made up for the test."""
    rng = random.Random(4)
    out = [None, "", " \n\t", "one", "One", "two words", "Two  WORDS", "é ü <|endoftext|> x", "a" * 3000]
    for size in (9, 10, 11, 40, 400, 2500):
        base = words(rng, size)
        for edits in (0, 0, 1, 2, 5, size // 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = "zz"
            out.append(" ".join(copy))
        out.append(" ".join(base[: size - 1]))
    return out


def components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_shingle_components(spark, texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    want = components(range(len(texts)), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_components(documents(spark, texts), size, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def test_bpe_round_trip_equals_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in decode(encode(documents(spark, texts), path), path).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == (texts[r.doc_id] or "")


def test_words_and_their_parts_are_remembered_once(monkeypatch):
    monkeypatch.setattr("chatkeep.llm.packing.REMEMBERED", 1000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = WordIds(path)
    letters = "abcdefghij"
    made_up = ["".join(letters[int(d)] for d in f"{n:04d}") for n in range(2000)]
    for at in range(0, 2000, 100):
        words.encode([" ".join(made_up[at : at + 100])])
    assert sum(len(x) for x in vars(words).values() if isinstance(x, dict)) <= 1100
    assert words.encode([made_up[0] + ", x"]) == WordIds(path).encode([made_up[0] + ", x"])


def test_words_are_remembered_without_punctuation_and_up_to_a_limit(monkeypatch):
    words = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    held = lambda: sum(len(x) for x in vars(words).values() if isinstance(x, (dict, pa.StringArray)))
    words.encode(["one, one. One! two", None, "TWO, one"])
    assert held() == len({"one", "two", ",", ".", "!"})
    monkeypatch.setattr("chatkeep.llm.packing.REMEMBERED", 4)
    first = words.encode(["two three"])
    assert held() == len({"two", "three"})
    assert words.encode(["two three"]) == first


def test_words_are_cut_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made up for the test: what decides where words end, in any order.
    texts = ["".join(x) for x in itertools.product(["'", "'s", "'re", "s", "\u00b2", " ", "\x1c", "E\u0301", ",", "<|endoftext|>"], repeat=4)]
    want = [np.array(x.ids, dtype="<u4").tobytes() for x in library.encode_batch(texts, add_special_tokens=False)]
    assert WordIds(path).encode(texts) == want


def test_packing(spark, texts):
    path, capacity = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 256
    library = Tokenizer.from_file(path)
    rows = pack_pieces(token_pieces(documents(spark, texts), path, capacity), capacity).collect()
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for t in texts]
    assert Counter((r.doc_id, r.piece) for r in rows) == Counter((i, k) for i, x in enumerate(ids) for k in range(-(-len(x) // capacity)))
    places = {}
    for r in rows:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.start, r.length, r.ids_crc32) == (r.piece * capacity, len(part), zlib.crc32(part.tobytes()))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(places) <= -(-sum(map(len, ids)) // capacity) + 1


def test_sharding(spark, texts):
    rows = shard_documents(documents(spark, texts), 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    of = {}
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert of.setdefault(hashlib.sha256(raw).digest(), r.shard) == r.shard


def test_best_fit_decreasing_takes_the_tightest_shard():
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    sizes = [random.Random(1).randint(1, 99) for _ in range(500)]
    loads = np.bincount(even_shards([*sizes, 10**6], 5), [*sizes, 10**6])
    assert sorted(loads)[-1] == 10**6 and np.ptp(sorted(loads)[:-1]) <= 5


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(2)

    def passage(sentences):
        return " ".join(" ".join(words(rng, 9)) + "." for _ in range(sentences))

    shared, own = passage(6), [passage(5) for _ in range(5)]
    texts = [own[0] + "\n" + shared, shared + "\n" + own[1], own[2], shared, None, "", own[3] + "\n" + own[4] + "\n" + own[3]]
    got = {r.doc_id: r for r in remove_repeated_spans(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(7)] == [texts[0], own[1], own[2], "", None, "", own[3] + "\n" + own[4] + "\n"]
    assert got[1].n_chars == len(own[1]) and got[1].cluster == 1


def test_repeated_passages_may_begin_and_end_anywhere(spark):
    """Against a plain scan over all runs of words, on made-up texts."""
    rng = random.Random(6)
    pool = [words(rng, n) for n in (29, 30, 31, 45, 80)]
    split = [words(rng, rng.randint(0, 12)) + rng.choice(pool) + words(rng, rng.randint(0, 12)) + rng.choice(pool) for _ in range(30)] + [["ha"] * 100]
    seen, want = set(), []
    for text in split:
        gone, here = set(), {}
        for i in range(len(text) - 29):
            run = tuple(text[i : i + 30])
            if run in seen:
                gone |= set(range(i, i + 30))
            elif run in here:
                gone |= set(range(max(i, here[run] + 30), i + 30))
            here.setdefault(run, i)
        seen |= set(here)
        want.append([w for i, w in enumerate(text) if i not in gone])
    got = {r.doc_id: r.text.split() for r in remove_repeated_spans(documents(spark, map(" ".join, split))).collect()}
    assert got == dict(enumerate(want)) and got[30] == ["ha"] * 30


def test_repeated_passages_in_scripts_without_spaces(spark):
    rng = random.Random(9)
    chinese, other = ("".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(40)) for _ in range(2))
    thai = "".join(chr(rng.randrange(0x0E01, 0x0E2F)) + rng.choice(["", "\u0e31", "\u0e34\u0e48"]) for _ in range(50))
    texts = [other + "。" + chinese, "abc" + chinese + "def，" + other[:20], "x " + thai, thai + "\u0e01 y"]
    got = {r.doc_id: r.text for r in remove_repeated_spans(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "abcdef，" + other[:20], 2: texts[2], 3: "\u0e01 y"}


def test_rows_that_share_a_doc_id_keep_one_copy(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(words(rng, n)) for n in (60, 50, 70))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, c), (3, b + " " + c)]
    docs = spark.createDataFrame([(i, t, None, "s", len(t), 1, 2) for i, t in rows], SCHEMA).repartition(3)
    got = sorted((r.doc_id or 9, r.text.strip()) for r in remove_repeated_spans(docs).collect())
    assert got == sorted([(1, a), (1, ""), (2, b), (2, c), (3, ""), (9, "")])
    got = sorted((r.doc_id, r.text) for r in distinct_documents(spark, docs, "").collect())
    assert got == sorted([(1, a), (2, b), (2, c), (3, b + " " + c)])


def test_licenses(spark):
    texts = ["Some text\nReleased under the MIT License.", "Licensed under the Apache License,\nVersion 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.", "The license of the car.", None, ""]
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, texts)).collect()}
    assert got == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: []}


def test_standard_licence_notices(spark):
    rules = {name: ". ".join(sentences) + "." for name, sentences in reversed(RULES[:6])}
    gnu = "This program is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version."
    comment = lambda text, end="\n": end.join(["/*", " * Copyright (c) 2020 Example", " *", *(" * " + line for line in textwrap.wrap(text, 60)), " */"])
    cases = [
        (gnu.format(":", "General", ",", 3), "GPL-3.0"), (gnu.format(";", "General", ";", 2), "GPL-2.0"), (gnu.format(":", "Affero General", ",", 3), "AGPL-3.0"), (gnu.format(";", "Lesser General", ";", 2.1), "LGPL-2.1"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", "GPL-2.0"), ("/* SPDX-License-Identifier: (Zlib OR MIT) */", "Zlib"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to\nthis work.", "CC0-1.0"),
        (comment(rules["BSD-3-Clause"].replace("the copyright holder", "Example Inc.")), "BSD-3-Clause"), (comment(rules["BSD-2-Clause"]), "BSD-2-Clause"),
        (comment(rules["MIT"]), "MIT"), (comment(rules["ISC"], "\r\n"), "ISC"), ("Copyright 2020 Example\r\n\r\n" + "\r\n".join(textwrap.wrap(rules["MIT"], 60)), "MIT"),
    ]
    got = {r.doc_id: r.license for r in scan_licenses(documents(spark, [text for text, _ in cases])).collect()}
    assert got == {i: name for i, (_, name) in enumerate(cases)}


def test_page_text(spark):
    page = "<html><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><article><h1>T{0} &amp; x</h1><p>One\n {0}<br>two<p><b>Three</b></article><section id='comments'><p>Nice</p></section><p>Own line</p></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)] + [(6, None, None), (7, "x", ""), (8, "http://b.example", "<p>Cut <i>of"), (9, "http://b.example", "<script>var a='<p>no</p>'</script>")]
    plain = "<div>Welcome to our site</div><div>Story {0}</div>"  # no element marks the article
    rows += [(i, f"http://c.example/{i}", plain.format(i)) for i in range(10, 15)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"T{i} & x\n\nOne {i} two\n\nThree" for i in range(6)} | {6: "", 7: "", 8: "Cut of", 9: ""} | {i: f"Story {i}" for i in range(10, 15)}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><div id='sidebar'>Side</div><article>{}</article></body>",
    "<body><div class='content no-sidebar'><h1>{}</h1></div><div class='sidebar'>Side</div></body>",
    "<body><article class='post category-social'>{}</article><section class='related'><article>Other</article></section></body>",
    "<body><form action='/'><nav>Menu</nav><div>{}</div></form></body>",
    "<body><div class='promo'><main>{}</main></div><div>" + "Long list. " * 90 + "</div></body>",
    "<body><div class='no-sidebar'><article>{}</article></div><div class='sidebar'>" + "Long list. " * 90 + "</div></body>",
    "<body><div>{}</div><div class='related'><article>Other</article></div><div id='comments'>" + "Nice! " * 90 + "</div></body>",
])
def test_marks_of_the_layout_keep_the_article(page):
    text = "The story of the day is told in this line."
    assert main_text(page.format(text)) == text


@pytest.mark.parametrize("page", [
    "<div>" * 1500 + "{}" + "</div>" * 1500,
    "<html><head><title>Site</title><body><p>{}",
    "<head><meta charset='utf-8'><div>{}</div>",
    "<title>Site</title><p>{}",
    "<div hidden>Later</div><div style='display: none'>Never<p>seen</div><p>{}",
    "<p><span class='ad'>Buy <span>now</span></span>{}</p>",
    "<main><section class='search-engines'>{}</section><div class='share-buttons'>Share</div></main>",
    "<main><section id='alert-levels'>{}</section></main>",
    "<![if IE]><p>{}", "<![odd[x]]><p>{}", "<svg>" * 1500 + "x" + "</svg>" * 1500 + "<p>{}",
])
def test_odd_markup_keeps_the_article(page):
    text = "The story of the day is told in this line."
    assert main_text(page.replace("{}", text)) == text


def test_no_markup_raises_an_error():
    rng = random.Random(1)
    bits = ["<", "</", ">", "<!", "<![", "]]>", "<!--", "-->", "&#x110000;", "&amp", "p", "li", "table", "span class=ad", "head", "article", "script", "'", " a=", "x y ", "\x00", "<?", "/>", "<div>", "</div>"]
    for _ in range(5000):
        assert isinstance(main_text("".join(rng.choice(bits) for _ in range(rng.randint(1, 40)))), str)


def test_lines_that_all_articles_share_are_template():
    page = "<article><p>{}</p><p>Read us daily.</p></article>"
    own = [" ".join(words(random.Random(i), 60)) for i in range(5)]
    wrapper = induce([page.format(text) for text in own])
    assert [main_text(page.format(text), wrapper) for text in own] == own
    versions = [page.format(own[0] + f"</p><p>{i}") for i in range(5)]  # of one article
    assert main_text(versions[0], induce(versions)) == own[0] + "\n\n0\n\nRead us daily."


def test_lines_shared_by_large_pages_are_found_as_in_small_ones():
    for size in (10, 3000):
        lines = "".join(f"<p>line {i}</p>" for i in range(size))
        first, second = parse(f"<div>new</div>{lines}<p>end</p>"), parse(f"{lines}{'<p>more</p>' * size}<p>end</p>")
        assert [a.text for a, b in same_texts(first, second) if a.text == b.text] == [f"line {i}" for i in range(size)] + ["end"]


@given(st.lists(st.sampled_from("abc"), max_size=20), st.lists(st.sampled_from("abc"), max_size=20), st.sampled_from([1, 3, 512]))
def test_common_sequence_is_longest(a, b, held):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dom, "ROWS_HELD", held)
        pairs = common_sequence(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert len(pairs) == best[-1][-1]


def test_wrapper_is_learned_from_different_pages(spark):
    plain = "<div>Welcome to our site</div><div>Story {0}</div>"
    rows = [(i, f"http://a.example/{i}", plain.format(max(i, 95))) for i in range(100)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {max(i, 95)}" for i in range(100)}


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = identify_languages(docs.where("doc_id % 3 = 1"), fit_languages(docs.where("doc_id % 3 != 1"))).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = identify_languages(documents(spark, [None, "", "12 %", "the"]), fit_languages(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and odd[3].lang_pred != "und"
    assert identify_languages(documents(spark, ["the"]), fit_languages(docs.limit(0))).first().lang_pred == "und"


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_stay_without_languages_to_learn_from(spark, lang):
    texts = ["A text.", None, "", "12 %", "Слово"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("text") == "12 %", lang))
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [0, 4]


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (shingle_components(none), shard_documents(none), remove_repeated_spans(none), scan_licenses(none), pack_pieces(token_pieces(none, path))):
        assert result.count() == 0
