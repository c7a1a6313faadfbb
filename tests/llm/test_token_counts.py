"""Token counts against the tokenizers library, on texts made up for the test."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatkeep.llm.queries import document_token_counts
from chatkeep.llm.token_counts import TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)


def library_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


def test_odd_texts():
    rng = random.Random(11)
    parts = ["a", "aab", " ", "  ", "\n", "\t", "'s", "é", "漢", "😀", "<|endoftext|>", "<|end", "\x1c", "　", "1", "٣", ".", ",-", "the", " The"]
    counter = TokenCounter(PATH)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert counter.count(text) == library_count(text), repr(text)


def test_one_very_long_word():
    for text in ("a" * 200_000, "ab" * 50_000, "漢字" * 20_000):
        assert TokenCounter(PATH).count(text) == library_count(text)


def test_forgotten_words_are_counted_anew(monkeypatch):
    monkeypatch.setattr("chatkeep.llm.token_counts.REMEMBERED", 3)
    counter = TokenCounter(PATH)
    text = "one two three four five six seven one two three one nine ten one"
    assert [counter.count(text) for _ in range(3)] == [library_count(text)] * 3


def test_table(spark):
    texts = [None, "", " ", "some words", "some words", "x" * 5000, "a <|endoftext|> b"]
    rows = [(i % 6, t, -1, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, size string").repartition(3)
    found = count_tokens(docs, PATH)
    assert found.columns == ["doc_id", "size", "n_tokens"]
    assert sorted((r.doc_id, r.n_tokens) for r in found.collect()) == sorted((i % 6, library_count(t)) for i, t in enumerate(texts))
    assert count_tokens(docs.where("doc_id < 0"), PATH).count() == 0


def test_documents(spark, tmp_path):
    long = "word " * 600
    docs = spark.createDataFrame([(1, None), (2, "é"), (3, long)], "doc_id long, text string")
    docs.withColumn("lang", F.lit("xx")).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in document_token_counts(spark, str(tmp_path)).collect()}
    assert found == {1: (0, 0, False), 2: (2, 1, False), 3: (3000, library_count(long), True)}
