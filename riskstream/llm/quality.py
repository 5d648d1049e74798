"""Text quality by a linear classifier on n-grams scaled by how well they tell the classes apart.

A text is the set of its n-grams: words, pairs of words, and runs of up to three word shapes (letter
case, digits and marks; a repeated word has a shape of its own), each with its place in a
fixed table. An n-gram counts as much as the log-ratio of its shares in good and bad
examples, as in naive Bayes. A linear classifier is then fitted to these scaled indicators
with the squared hinge loss, by dual coordinate descent. Part of the sample is kept back to
turn the distance from the boundary into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BITS = 18
PART = 1 << 18
_WORD = re.compile(r"\S+")


_LETTERS, _DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")


def shape_of(word: str) -> str:
    """``word`` with its letters and digits summed up: (Some -> (Aa, ERROR-404 -> A-0."""
    if word.isalpha() and word.islower():
        return "a"
    letters = _LETTERS.sub(lambda m: "a" if m[0].islower() else "A" if len(m[0]) > 1 and m[0].isupper() else "Aa", word)
    return _DIGITS.sub("0", letters)[:16]


class Words(dict):
    """Numbers of words, with the hashes of each word and of its shape."""

    def __init__(self) -> None:
        self.word, self.shape = np.zeros(2 * PART, np.uint64), np.zeros(2 * PART, np.uint64)

    def __missing__(self, word: str) -> int:
        self[word] = at = len(self)
        self.word[at], self.shape[at] = xxhash.xxh64_intdigest(word), xxhash.xxh64_intdigest(shape_of(word), 1)
        return at

    def numbers(self, words: list[str]) -> np.ndarray:
        """Numbers of at most ``PART`` words. Earlier ones are forgotten when they take too much room."""
        if len(self) > PART:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


WORDS = Words()
REPEATED = np.uint64(xxhash.xxh64_intdigest("repeated", 2))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _different(places: np.ndarray) -> np.ndarray:
    places.sort()
    return places[np.append(True, places[1:] != places[:-1])]


def ngrams(text: str) -> np.ndarray:
    """The places of a whole text's different n-grams, in order. Very long texts are cut
    every ``PART`` words."""
    found, words = [], _WORD.findall(text)
    for at in range(0, len(words), PART):
        part = WORDS.numbers(words[at:at + PART])
        word, shape = WORDS.word[part], WORDS.shape[part]
        shape[1:][part[1:] == part[:-1]] = REPEATED
        pairs = _joined(shape[:-1], shape[1:])
        grams = np.concatenate([shape, pairs, _joined(pairs[:-1], shape[2:]), word, _joined(word[:-1], word[1:])])
        found.append(_different((grams >> np.uint64(64 - BITS)).astype(np.int32)))
    return _different(np.concatenate(found)) if len(found) > 1 else found[0] if found else np.zeros(0, np.int32)


@dataclass
class QualityModel:
    """``weight`` holds one number for each place of the table; ``slope`` and ``shift`` turn a
    margin into a probability."""
    weight: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weight[grams].sum() / np.sqrt(max(len(grams), 1)) + self.bias)

    def probability(self, grams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(grams) + self.shift, -30, 30))))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram, the log of its smoothed share in good texts over that in bad ones."""
    shares = []
    for kind in (True, False):
        held = [t for t, g in zip(texts, good, strict=True) if g == kind]
        count = 1.0 + np.bincount(np.concatenate([*held, np.zeros(0, np.int32)]), minlength=1 << BITS)
        shares.append(count / count.sum())
    return np.log(shares[0] / shares[1])


def descend(texts: list[np.ndarray], good: np.ndarray, ratio: np.ndarray, cost: float = 1.0, rounds: int = 30,
            tolerance: float = 0.01, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear support vector machine with squared hinge loss on the
    scaled indicators, by dual coordinate descent. Both classes weigh the same in total."""
    y = np.where(good, 1.0, -1.0)
    share = np.where(good, good.mean(), 1 - good.mean())
    soft = share / cost  # half of the inverse of each text's cost
    rows = [(t, ratio[t] / np.sqrt(max(len(t), 1))) for t in texts]
    square = np.array([x @ x + 1 for _, x in rows]) + soft
    weight, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(y))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        largest = 0.0
        for i in rng.permutation(len(y)):
            at, x = rows[i]
            slope = y[i] * (weight[at] @ x + bias) - 1 + soft[i] * alpha[i]
            new = max(alpha[i] - slope / square[i], 0.0)
            step = (new - alpha[i]) * y[i]
            if step:
                weight[at] += step * x
                bias += step
                largest = max(largest, abs(step) * square[i])
                alpha[i] = new
        if largest < tolerance:
            break
    return weight, bias


def _curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of good texts, by
    Newton's method on slightly drawn-in targets."""
    n = good.sum(), (~good).sum()
    target = np.where(good, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x, at = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (at - [1, 0]))
        at -= step
        if abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Train on texts given as n-grams; every fifth one calibrates. With one class only, or
    no text at all, every score is the smoothed share of good texts."""
    if good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(1 << BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(3).permutation(len(good))
    held = np.zeros(len(good), bool)
    held[order[::5]] = len(good) >= 50
    train = np.flatnonzero(~held)
    if good[train].all() or not good[train].any():
        train, held = np.arange(len(good)), np.ones(len(good), bool)
    known = [texts[i] for i in train]
    ratio = log_count_ratios(known, good[train])
    weight, bias = descend(known, good[train], ratio)
    model = QualityModel(weight * ratio, bias)
    check = np.flatnonzero(held) if held.any() else train
    model.slope, model.shift = _curve(np.array([model.margin(texts[i]) for i in check]), good[check])
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality",
          rows: int = 10_000) -> QualityModel:
    """Fit on at most ``rows`` labelled texts, the ones whose keys have the smallest hashes.
    Labels that are null or have no document are left out, null text counts as empty; of
    contradicting labels, and of several documents with one key, the lowest counts."""
    known = (labels.where(F.col(key).isNotNull() & F.col(quality).isNotNull()).groupBy(F.col(key).alias("id"))
             .agg((F.min(quality) > 0).alias("good")))
    # ``rows`` bounds both what is sent to the tasks and what comes back.
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(rows)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngrams(t or "").tobytes())

    held = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")
    sample = held.select("id", "good", packed("text").alias("grams")).groupBy("id", "good").agg(F.min("grams").alias("grams")).collect()
    sample.sort(key=lambda r: r["id"])
    return fit([np.frombuffer(r["grams"], np.int32) for r in sample], np.array([r["good"] for r in sample], bool))


def score_quality(model: QualityModel, text: Column) -> Column:
    """The probability that each text is a good one. Null text counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: model.probability(ngrams(t or ""))).astype(float)
    return score(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score_quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
