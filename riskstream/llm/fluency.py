"""Scoring text with a bigram model by deleted interpolation.

The chance of a word mixes its maximum-likelihood estimate after the previous word, its
estimate alone and an even one. The weights depend on how often the previous word was seen;
expectation-maximisation learns them on counts from which each token in turn is deleted.

Counting every word pair of a large corpus would shuffle a row a token. Instead, texts are
packed into batches of about half a million tokens; each batch sends the distinct words and pairs
it needs, once, to the shards that count them, and gets their totals back in the same order.
Words and pairs go by 64-bit hashes, odd for words and even for pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.words import Hashes
from riskstream.session import scratch_path

TOKENS, SHARD = 600_000, 1_000_000
HASHES = Hashes()
END = np.uint64(1)
_MIX, _ONE = np.uint64(0x9E3779B97F4A7C15), np.uint64(1)
PACKED = "keys array<long>, held array<boolean>, size long, lengths binary, words binary, tokens binary"


def tokens(text: str) -> list[int]:
    """Hashes of the words between ASCII white space, A-Z lower-cased; the end comes last."""
    return [HASHES[w] | 1 for w in text.encode("utf-8", "surrogatepass").lower().split()] + [1]


def shrink(numbers: np.ndarray) -> bytes:
    """Numbers in little space: their first bytes, then their second bytes, and so on, compressed."""
    by_byte = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.compress(by_byte.tobytes(), 1)


def restore(data: bytes, kind: type) -> np.ndarray:
    """The numbers, of the type ``kind``, that ``shrink`` was given."""
    by_byte = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(by_byte.T).view(kind).ravel()


def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents (key, text, held) as rows of about ``TOKENS`` tokens."""
    keys, held, streams, n = [], [], [], 0

    def row() -> pd.DataFrame:
        words, at = np.unique(np.concatenate(streams), return_inverse=True)
        lengths = np.array([len(s) for s in streams], np.int64)
        return pd.DataFrame({"keys": [keys], "held": [held], "size": [len(at)], "lengths": [lengths.tobytes()],
                             "words": [words.tobytes()], "tokens": [shrink(at.astype(np.int32))]})

    for batch in batches:
        for key, text, out in zip(batch["key"], batch["text"], batch["held"], strict=True):
            keys.append(None if pd.isna(key) else int(key))
            held.append(bool(out))
            streams.append(np.array(tokens(text), np.uint64))
            n += len(streams[-1])
            if n >= TOKENS:
                yield row()
                keys, held, streams, n = [], [], [], 0
    if keys:
        yield row()


class Batch:
    """A packed row: the tokens of its documents and the words and pairs that they need."""

    def __init__(self, row: dict) -> None:
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        words = np.frombuffer(row["words"], np.uint64)
        token = words[restore(row["tokens"], np.int32)]
        before = np.concatenate([[END], token[:-1]]).astype(np.uint64)  # a text follows an end
        pair = ((before * _MIX ^ token) * _MIX) & ~_ONE
        self.train = np.repeat(~np.array(row["held"], bool), self.lengths)
        self.needed, at = np.unique(np.concatenate([token, pair, [END]]), return_inverse=True)
        self.word, self.pair = at[:len(token)], at[len(token):-1]
        self.before = np.concatenate([at[-1:], self.word[:-1]])

    def counts(self) -> np.ndarray:
        """How often the training texts of this batch hold each needed word and pair."""
        n = len(self.needed)
        return np.bincount(self.word[self.train], minlength=n) + np.bincount(self.pair[self.train], minlength=n)


def _totals(row: dict) -> np.ndarray:
    """The corpus counts of a batch's needed words and pairs, from all shards."""
    return np.concatenate([restore(x, np.int64) for x in row["totals"]])


def _rows(batch: pd.DataFrame) -> Iterator[dict]:
    return (dict(zip(batch.columns, row, strict=True)) for row in batch.itertuples(index=False, name=None))


def _estimates(batch: Batch, total: np.ndarray, n: int, deleted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token, the level of its context's frequency and its estimates alone and after
    the context, with ``deleted`` occurrences of it taken away."""
    context = np.maximum(total[batch.before] - deleted, 0)
    alone = np.maximum(total[batch.word] - deleted, 0) / max(n - deleted, 1)
    after = np.maximum(total[batch.pair] - deleted, 0) / np.maximum(context, 1)
    return np.log2(context + 1).astype(np.int64), alone, after


def learn_weights(bins: pd.DataFrame, even: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights (even, alone, after) by level of context frequency.

    ``bins`` counts tokens by level and by both estimates in quarter powers of two, with -1 for
    an estimate of zero."""
    weights = np.tile([0.1, 0.4, 0.5], (64, 1))
    for level, rows in bins.groupby("level"):
        p = np.stack([np.full(len(rows), even), *(np.where(rows[c] < 0, 0, 2.0 ** (-rows[c] / 4)) for c in ("alone", "after"))], axis=1)
        for _ in range(rounds):
            part = p * weights[level]
            part *= (rows["n"].to_numpy() / part.sum(1))[:, None]
            weights[level] = np.maximum(part.sum(0) / part.sum(), 1e-6)
        weights[level] /= weights[level].sum()
    return weights


def score_texts(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (key, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per
    row of ``docs``, learning from all rows whose boolean ``held_out`` isn't true.

    ``base_score`` is the log10 probability under single words with one added to each count,
    ``score`` that under the interpolated pairs. Null text counts as empty, which is one token.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(held_out), F.lit(False)).alias("held"))
    path = scratch_path(spark, "packed-texts")
    rows.mapInPandas(pack, PACKED).withColumn("batch", F.monotonically_increasing_id()).write.parquet(path)
    packed = spark.read.parquet(path)
    size = packed.agg(F.sum("size")).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row in _rows(frame):
                batch = Batch(row)
                counts = batch.counts().astype(np.uint32)
                cuts = np.searchsorted(batch.needed, [np.uint64((i << 64) // shards) for i in range(1, shards)])
                yield pd.DataFrame({"batch": row["batch"], "shard": range(shards),
                                    "needed": [shrink(np.diff(x, prepend=np.uint64(0))) for x in np.split(batch.needed, cuts)],
                                    "counts": [shrink(x) for x in np.split(counts, cuts)]})

    def add_up(frame: pd.DataFrame) -> pd.DataFrame:
        needed = [np.cumsum(restore(x, np.uint64), dtype=np.uint64) for x in frame["needed"]]
        distinct, at = np.unique(np.concatenate(needed), return_inverse=True)
        counts = np.concatenate([restore(x, np.uint32) for x in frame["counts"]])
        total = np.bincount(at, counts, len(distinct)).astype(np.int64)
        word = (distinct & _ONE) == 1
        cuts = np.cumsum([len(x) for x in needed])[:-1]
        first = np.arange(len(frame)) == 0  # a shard's own sums go with its first row
        return pd.DataFrame({"batch": frame["batch"], "shard": frame["shard"], "totals": [shrink(x) for x in np.split(total[at], cuts)],
                             "types": first * int((word & (total > 0)).sum()), "seen": first * int(total[word].sum())})

    totals_path = scratch_path(spark, "word-totals")
    (packed.mapInPandas(ask, "batch long, shard int, needed binary, counts binary").groupBy("shard")
     .applyInPandas(add_up, "batch long, shard int, totals binary, types long, seen long").write.parquet(totals_path))
    answers = spark.read.parquet(totals_path)
    types, n = (x or 0 for x in answers.agg(F.sum("types"), F.sum("seen")).first())
    # Written once, as both the weights and the scores are taken from it.
    answered_path = scratch_path(spark, "answered-texts")
    packed.join(answers.groupBy("batch").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("shard", "totals"))), lambda x: x["totals"]).alias("totals")),
        "batch").write.parquet(answered_path)
    answered = spark.read.parquet(answered_path)

    def bin_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row in _rows(frame):
                batch = Batch(row)
                level, *estimates = (x[batch.train] for x in _estimates(batch, _totals(row), n, 1))
                with np.errstate(divide="ignore"):
                    steps = [np.where(p > 0, np.minimum(np.round(-4 * np.log2(p)), 254), -1).astype(np.int64) for p in estimates]
                code, count = np.unique((level << 16) + (steps[0] + 1 << 8) + steps[1] + 1, return_counts=True)
                yield pd.DataFrame({"level": code >> 16, "alone": (code >> 8 & 255) - 1, "after": (code & 255) - 1, "n": count})

    bins = (answered.mapInPandas(bin_up, "level long, alone long, after long, n long")
            .groupBy("level", "alone", "after").agg(F.sum("n").alias("n")).orderBy("level", "alone", "after").toPandas())
    even = 1 / (types + 1)
    weights = learn_weights(bins, even)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row in _rows(frame):
                batch, total = Batch(row), _totals(row)
                level, alone, after = _estimates(batch, total, n, 0)
                w, seen = weights[level], total[batch.word]
                start = np.cumsum(batch.lengths) - batch.lengths
                yield pd.DataFrame({
                    "key": pd.array(row["keys"], "Int64"), "held_out": row["held"], "n_tokens": batch.lengths,
                    "n_known": np.add.reduceat((seen > 0).astype(np.int64), start), "train_tokens": n,
                    "base_score": np.add.reduceat(np.log10((seen + 1) / (n + types + 1)), start),
                    "score": np.add.reduceat(np.log10(w[:, 0] * even + w[:, 1] * alone + w[:, 2] * after), start)})

    return answered.mapInPandas(score, "key long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                       "base_score double, score double").withColumnRenamed("key", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is, learned from six sevenths of the documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2), "held_out")
