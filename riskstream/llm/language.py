"""Language identification by averaged subword embeddings and a linear softmax.

Words are cut into character n-grams, which are hashed to a small table of embeddings.
A text is the average of its n-grams' embeddings, and a linear layer turns it into
probabilities. Stochastic gradient descent fits both on all labelled texts: each task
fits its part of them, and the parts' models are averaged. A tenth of the texts is held
back to calibrate the probabilities and the least confidence that a text needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS, WIDTH = 1 << 12, 16
PART = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def subwords(text: str) -> np.ndarray:
    """Counts of the hashed n-grams (1 to 4 places, word edges included) of a whole text; all
    zero if it has no letter."""
    counts = np.zeros(BUCKETS, np.float32)
    for at in range(0, len(text), PART):
        codes = np.frombuffer(text[max(0, at - 3):at + PART].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.concatenate([[0], np.where(letter, codes, 0)[letter | np.roll(letter, 1)], [0]]).astype(np.uint64)
        grams, whole = np.zeros(len(codes), np.uint64), np.ones(len(codes), bool)
        for n in range(1, 5):
            m = max(len(codes) - n + 1, 0)
            grams = grams[:m] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(1)
            if n > 2:  # a word's edge may only come first or last
                whole = whole[:m] & (codes[n - 2:n - 2 + m] > 0)
            mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            used = codes > 0 if n == 1 else whole[:m]
            counts += np.bincount((mixed >> np.uint64(52))[used].astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    labels: list[str]
    embedding: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, share: np.ndarray) -> np.ndarray:
        return share @ self.embedding @ self.output + self.bias

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        share = counts / np.maximum(counts.sum(1, keepdims=True), 1)
        return softmax(self.logits(share) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(texts: list[tuple[int, bytes, bytes]], languages: int, weights: np.ndarray, epochs: int = 30, rate: float = 0.5,
        seed: int = 7) -> np.ndarray:
    """Train on texts given as language, n-grams and their counts, from the same start for any texts.

    Returns one row per n-gram and one per language: its parameters times how much of it the
    texts hold, and that amount. Such arrays of several parts of a table add up to the mean of
    their models, in which rare n-grams and languages come from the parts that have them."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.1, (languages, WIDTH)).astype(np.float32)
    own, y = np.unique([t[0] for t in texts], return_inverse=True)
    output, bias, weight = output[own].T, np.zeros(len(own), np.float32), weights[own].astype(np.float32)[y]
    at = [np.frombuffer(t[1], np.int16) for t in texts]
    share = [np.frombuffer(t[2], np.float32) for t in texts]
    share = [n / max(n.sum(), 1) for n in share]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // 16)):
            x = np.zeros((len(rows), BUCKETS), np.float32)
            for i, row in enumerate(rows.tolist()):
                x[i, at[row]] = share[row]
            hidden = x @ embedding
            error = softmax(hidden @ output + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            # An n-gram is a small share of its text, so its embedding takes longer steps.
            slope = x.T @ (100 * step * error @ output.T)
            output -= step * (hidden.T @ error)
            bias -= step * error.sum(0)
            embedding -= slope
    held = np.bincount(np.concatenate(at), np.concatenate(share), BUCKETS)
    out = np.zeros((BUCKETS + languages, WIDTH + 2))
    out[:BUCKETS, :WIDTH], out[:BUCKETS, -1] = embedding * held[:, None], held
    size = np.bincount(y)
    out[BUCKETS + own] = np.column_stack([output.T, bias, np.ones(len(own))]) * size[:, None]
    return out


def added_up(rows: DataFrame, compute: Callable[[Iterator[pd.DataFrame]], np.ndarray | None], pieces: int = 16) -> np.ndarray | None:
    """The sum of the arrays that ``compute`` makes of each task's rows, added by Spark piece by
    piece and laid flat; None if there is none."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (found := compute(batches)) is not None:
            yield pd.DataFrame({"piece": range(pieces), "sums": [p.tobytes() for p in np.array_split(found.ravel(), pieces)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in parts["sums"])
        return pd.DataFrame({"piece": parts["piece"][:1], "sums": [total.tobytes()]})

    schema = "piece int, sums binary"
    sums = rows.mapInPandas(work, schema).groupBy("piece").applyInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(r["sums"]) for r in sorted(sums)]) if sums else None


def calibrate(model: LanguageModel, labelled: DataFrame) -> None:
    """Set the temperature with the least loss on all texts of ``labelled`` (text, label), and the
    confidence that all but 0.2 % of those it gets right reach, one half at most."""
    number, temperatures, bins = {name: i for i, name in enumerate(model.labels)}, np.geomspace(0.25, 8, 41), 1000

    def judge(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        # For each temperature, the loss and how many right texts have which confidence.
        out = np.zeros((len(temperatures), 1 + bins // 2 + 1))
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                counts, y = np.stack([subwords(t) for t in part["text"]]), part["label"].map(number).to_numpy()
                logits = model.logits(counts / np.maximum(counts.sum(1, keepdims=True), 1))
                right = logits.argmax(1) == y
                for i, t in enumerate(temperatures):
                    p = softmax(logits / t)[np.arange(len(y)), y]
                    out[i, 0] -= np.log(p + 1e-12).sum()
                    out[i, 1:] += np.bincount(np.minimum(p[right] * bins, bins // 2).astype(int), minlength=bins // 2 + 1)
        return out

    sums = added_up(labelled, judge)
    if sums is not None:
        sums = sums.reshape(len(temperatures), -1)
        best = int(sums[:, 0].argmin())
        hits = np.cumsum(sums[best, 1:])
        model.temperature = float(temperatures[best])
        model.least = float(np.searchsorted(hits, 0.002 * hits[-1], "right") / bins) if hits[-1] else 0.0


def train(docs: DataFrame, text: str = "text", label: str = "lang", rows: int = 4000) -> LanguageModel | None:
    """Fit on all labelled texts, in parts of about ``rows`` that are dealt evenly to the tasks and
    whose models are averaged. Texts of rarer languages weigh more, five times at most. A tenth
    of the texts, chosen by hash, calibrates instead. None without labelled text."""
    labelled = docs.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    tenth = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    sizes = sorted(labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(tenth).alias("kept_back")).collect())
    if not sizes:
        return None
    # A language whose texts would all calibrate is learned from them.
    kept_back = tenth & F.col("label").isin([r["label"] for r in sizes if r["kept_back"] < r["n"]])
    names, n = [r["label"] for r in sizes], np.array([r["n"] for r in sizes])
    number, weights = {name: i for i, name in enumerate(names)}, np.minimum(n.sum() / len(n) / n, 5)

    def learn(batches: Iterator[pd.DataFrame]) -> np.ndarray | None:
        texts = []
        for batch in batches:
            for t, name in zip(batch["text"], batch["label"], strict=True):
                grams = subwords(t)
                at = np.flatnonzero(grams)
                texts.append((number[name], at.astype(np.int16).tobytes(), grams[at].tobytes()))
        return fit(sorted(texts), len(names), weights) if texts else None

    sums = added_up(labelled.where(~kept_back).repartition(max(1, round(int(n.sum()) / rows))), learn).reshape(-1, WIDTH + 2)
    mean = (sums / np.maximum(sums[:, -1:], 1e-9)).astype(np.float32)
    model = LanguageModel(names, mean[:BUCKETS, :WIDTH], mean[BUCKETS:, :WIDTH].T, mean[BUCKETS:, WIDTH])
    calibrate(model, labelled.where(kept_back) if any(0 < r["kept_back"] < r["n"] for r in sizes) else labelled)
    return model


def identify(model: LanguageModel | None, text: Column) -> Column:
    """A struct (lang, score, accepted) for each text: the likeliest language, its calibrated
    probability, and whether that reaches the model's least confidence. Null text and text
    without a letter, or any text when there is no model, is ``und``, scores 0 and isn't
    accepted."""
    @F.pandas_udf("struct<lang:string,score:double,accepted:boolean>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang = np.full(len(texts), UNKNOWN, object)
            score, accepted = np.zeros(len(texts)), np.zeros(len(texts), bool)
            for at in range(0, len(texts), 256):
                grams = np.stack([subwords(t or "") for t in texts.iloc[at:at + 256]])
                known = np.flatnonzero(grams.any(1)) if model else []
                if len(known):
                    p = model.probabilities(grams[known])
                    lang[at + known] = np.array(model.labels, object)[p.argmax(1)]
                    score[at + known] = np.clip(p.max(1), 0, 1)
                    accepted[at + known] = p.max(1) >= model.least
            yield pd.DataFrame({"lang": lang, "score": score, "accepted": accepted})
    return predict(text)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(model, F.col("text")).alias("is"))
            .select("doc_id", "held_out", F.col("is.lang").alias("lang_pred"), "is.score"))
