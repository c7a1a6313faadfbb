"""Language identification: the family first, then the language within it.

Both steps are one-versus-one linear support vector machines over letter
trigrams. Machines that tell closely related languages apart see only those
languages, so they can weigh the few trigrams that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatkeep.llm.wordhash import utf8_batches

#: Language codes by family; a code that isn't here is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"],
    "baltic": ["lt", "lv"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "iranian": ["fa", "ku", "tg"],
    "indo-aryan": ["hi", "ur", "bn", "mr", "ne", "pa", "gu"],
    "semitic": ["ar", "he", "mt"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

UNKNOWN = "und"
BUCKETS = 1 << 14
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each trigram, and for each text the range of its own.

    Anything but letters counts as a space, and spaces in a row as one.
    """
    data = np.where(_LETTER[data], data, 32).astype(np.uint8)
    keep = np.append(True, (data[1:] != 32) | (data[:-1] != 32))[: len(data)]
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    bounds = np.concatenate(([0], np.cumsum(keep)))[offsets]
    kept = np.concatenate((data[keep], [32, 32])).astype(np.uint32)
    mixed = kept[:-2] * _FACTORS[0] + kept[1:-1] * _FACTORS[1] + kept[2:] * _FACTORS[2]
    return ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(18), bounds


def _support_vector_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with hinge loss, by dual coordinate descent; ``y`` is 1 or -1."""
    x = np.column_stack((x, np.ones(len(x), dtype=x.dtype)))
    kernel = x @ x.T * np.outer(y, y)
    alpha, slope = np.zeros(len(y)), -np.ones(len(y))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            new = min(cost, max(0.0, alpha[i] - slope[i] / kernel[i, i]))
            if new != alpha[i]:
                slope += (new - alpha[i]) * kernel[i]
                alpha[i] = new
    weights = (alpha * y) @ x
    return weights[:-1], float(weights[-1])


@dataclass
class OneVersusOne:
    """A machine for each pair of classes; ``first`` and ``columns`` say which pair, and where its weights are."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    columns: slice

    def choose(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most support against the others, and that support (0 to 1)."""
        if len(self.classes) == 1:
            return np.zeros(len(margins), dtype=int), np.ones(len(margins))
        support = np.zeros((len(margins), len(self.classes)))
        for (a, b), margin in zip(self.pairs, margins[:, self.columns].T):
            wins = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
            support[:, a] += wins
            support[:, b] += 1 - wins
        return support.argmax(axis=1), support.max(axis=1) / (len(self.classes) - 1)


@dataclass
class LanguageModel:
    """All machines' weights side by side, and which classes they tell apart."""

    weights: np.ndarray
    bias: np.ndarray
    families: OneVersusOne | None
    languages: list[OneVersusOne]

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        grams, bounds = _trigrams(data, offsets)
        margins = np.zeros((len(offsets) - 1, len(self.bias)))
        some = np.flatnonzero(np.diff(bounds))
        if self.families is None or not len(some):
            return np.full(len(margins), UNKNOWN, dtype=object), np.zeros(len(margins))
        if len(self.bias):
            margins[some] = np.add.reduceat(self.weights[grams], bounds[some], axis=0, dtype=np.float64)
        margins = margins / np.maximum(1, np.diff(bounds))[:, None] + self.bias
        family, score = self.families.choose(margins)
        found = np.empty(len(margins), dtype=object)
        for k, group in enumerate(self.languages):
            mine = family == k
            if mine.any():
                chosen, support = group.choose(margins[mine])
                found[mine] = np.array(group.classes, dtype=object)[chosen]
                score[mine] *= support
        found[np.diff(bounds) == 0], score[np.diff(bounds) == 0] = UNKNOWN, 0.0
        return found, score


def fit_languages(docs: DataFrame, sample: int = 1000, seed: int = 5) -> LanguageModel:
    """Learn the languages of ``docs`` (doc_id, text, lang) from about ``sample`` of its texts.

    The sample has about as many texts of each language, chosen by a hash of
    doc_id. Rows without a language or letters are left out. Without any rows,
    the model knows no language.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"), "lang").where("lang is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(np.zeros((BUCKETS, 0)), np.zeros(0), None, [])
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30))
    chosen = reduce(lambda a, b: a | b, ((F.col("lang") == lang) & (place < int((1 << 30) * min(1.0, sample / len(counts) / n))) for lang, n in counts.items()))
    rows = docs.where(chosen & F.col("text").rlike(r"\p{L}")).mapInArrow(_features, "doc_id long, lang string, grams binary, shares binary")
    rows = rows.orderBy("doc_id").collect()
    x = np.zeros((len(rows), BUCKETS), dtype=np.float32)
    for k, row in enumerate(rows):
        x[k, np.frombuffer(row["grams"], np.int32)] = np.frombuffer(row["shares"], np.float32)
    langs = np.array([r["lang"] for r in rows], dtype=object)
    families = np.array([FAMILY_OF.get(lang, lang) for lang in langs], dtype=object)
    scale = 1 / float(np.mean(np.linalg.norm(x, axis=1))) if len(rows) else 1.0
    weights: list[np.ndarray] = []
    bias: list[float] = []

    def fit(labels: np.ndarray, rows: np.ndarray) -> OneVersusOne:
        classes, start = sorted(set(labels[rows])), len(bias)
        pairs = list(combinations(range(len(classes)), 2))
        for a, b in pairs:
            part = rows & ((labels == classes[a]) | (labels == classes[b]))
            w, c = _support_vector_machine(x[part] * scale, np.where(labels[part] == classes[a], 1.0, -1.0))
            weights.append(w * scale)
            bias.append(c)
        return OneVersusOne(classes, pairs, slice(start, len(bias)))

    if not len(rows):
        return LanguageModel(np.zeros((BUCKETS, 0)), np.zeros(0), None, [])
    by_family = fit(families, np.ones(len(rows), dtype=bool))
    by_language = [fit(langs, families == family) for family in by_family.classes]
    table = np.column_stack(weights).astype(np.float32) if weights else np.zeros((BUCKETS, 0), np.float32)
    return LanguageModel(table, np.array(bias), by_family, by_language)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to ``docs``, from the whole of each ``text``.

    A text that is NULL or has no letters gets ``und`` and 0. All other
    columns pass through, but columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.if_else(batch["_letters"], pc.utf8_lower(batch["text"]), None)
            for start, data, offsets in utf8_batches(letters):
                found, score = model.predict(data, offsets)
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(start, len(found)) for c in names), pa.array(found, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    out = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, out)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in utf8_batches(batch["text"]):
            grams, bounds = _trigrams(data, offsets)
            found = [np.unique(grams[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [pa.array([g.astype(np.int32).tobytes() for g, _ in found], pa.binary()), pa.array([(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch[c].slice(start, len(found)) for c in ("doc_id", "lang")), *columns], ["doc_id", "lang", "grams", "shares"])
