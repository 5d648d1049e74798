"""Toxicity from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words of the examples. A
word's weight also grows with how much more often toxic examples hold it than others do, so
that a few telling words count in a long text. An inverted index lists the examples of every
rare word, and keeps the largest weight of every common word in each block of examples. The
sums of these bound a block's similarities: blocks that can't hold a nearest example are
skipped, and the result is still exact. Texts are searched for in batches.

The nearest examples vote with their similarity, the votes are calibrated on the examples
themselves, each left out in turn, and the voters are the evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.words import HASHES

WORD = re.compile(r"[^\W\d_]+")
BLOCK, TOGETHER = 64, 256


def word_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a whole text's different words, in order, and how often each occurs."""
    words = WORD.findall(text.lower())
    hashes = np.sort(np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words)))
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[first], np.diff(np.append(first, len(hashes)))


def _flat(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts]).astype(kind)


class ExampleIndex:
    """Exact nearest neighbours among labelled examples, given by their word counts."""

    def __init__(self, ids: list[int], toxic: np.ndarray, counts: list[tuple[np.ndarray, np.ndarray]],
                 neighbours: int = 15) -> None:
        self.neighbours, self.share = neighbours, float((toxic.sum() + 0.1) / (len(ids) + 1))
        words, size = _flat([w for w, _ in counts], np.uint64), np.array([len(w) for w, _ in counts], int)
        self.words, held = np.unique(words, return_counts=True)
        bad = np.bincount(np.searchsorted(self.words, words), np.repeat(toxic, size), len(self.words))
        self.weight = self._weights(held, bad, len(ids), toxic.sum())
        # Examples that share their weightiest common word lie together, which makes the bounds tight.
        common = held * BLOCK >= len(ids)
        vectors = [self.vector(*c) for c in counts]
        lead = [max(zip(v[common[at]], at[common[at]], strict=True), default=(0, 0))[1] for at, v in vectors]
        order = np.lexsort((ids, lead)) if ids else []
        vectors = [vectors[i] for i in order]
        self.ids, self.toxic = np.array([ids[i] for i in order], np.int64), np.array([toxic[i] for i in order], float)
        # Common words as columns of a table, rare ones as lists of examples.
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.table = np.zeros((-(-len(ids) // BLOCK) * BLOCK, common.sum()), np.float32)
        rows, at, value = self._entries(vectors)
        wide = self.column[at] >= 0
        self.table[rows[wide], self.column[at[wide]]] = value[wide]
        self.most = self.table.reshape(len(self.table) // BLOCK, BLOCK, -1 if self.table.size else 0).max(1)
        by_word = np.argsort(at[~wide], kind="stable")
        self.rows, self.value = rows[~wide][by_word], value[~wide][by_word]
        self.start = np.searchsorted(at[~wide][by_word], np.arange(len(self.words) + 1))
        self.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        if len(ids):
            self.calibrate(vectors)

    @staticmethod
    def _weights(held: np.ndarray, bad: np.ndarray, n: int, n_toxic: float) -> np.ndarray:
        """Inverse document frequency, times by how many standard errors beyond two a word's
        share in toxic examples exceeds that in others, where that is more than one."""
        rate = held / max(n, 1)
        error = np.sqrt(rate * (1 - rate) * (1 / max(n_toxic, 1) + 1 / max(n - n_toxic, 1))) + 1e-9
        lift = (bad / max(n_toxic, 1) - (held - bad) / max(n - n_toxic, 1)) / error
        return (np.log((1 + n) / (1 + held)) + 1) * np.maximum(lift - 2, 1)

    @staticmethod
    def _entries(vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text number, word number and weight of each entry of some vectors."""
        return (np.repeat(np.arange(len(vectors)), [len(at) for at, _ in vectors]), _flat([at for at, _ in vectors], int),
                _flat([v for _, v in vectors], np.float32))

    def vector(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and weights of a text, of length one; words of no example are left out."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        at = at[known]
        weight = (1 + np.log(counts[known])) * self.weight[at]
        return at, weight / max(np.linalg.norm(weight), 1e-12)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], but: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Rows and similarities of the examples nearest to each text, most similar first; ties
        by row. ``but`` names one example for each text that doesn't count."""
        text, at, value = self._entries(vectors)
        wide = self.column[at] >= 0
        query = np.zeros((len(vectors), self.table.shape[1]), np.float32)
        query[text[wide], self.column[at[wide]]] = value[wide]
        # Rare words: every example in their lists.
        text, at, value = text[~wide], at[~wide], value[~wide]
        size = self.start[at + 1] - self.start[at]
        entry = np.repeat(np.arange(len(at)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + self.start[at][entry]
        n = len(self.table)
        found = np.bincount(text[entry] * n + self.rows[place], value[entry] * self.value[place], len(vectors) * n).astype(float).reshape(-1, n)
        if but is not None:
            found[np.arange(len(vectors)), but] = -9
        # Common words: only blocks whose bound reaches the nearest examples so far.
        blocks = found.reshape(len(vectors), -1, BLOCK)
        bound = query @ self.most.T + blocks.max(2) + 1e-5
        exact = np.zeros(bound.shape, bool)
        k = min(self.neighbours, len(self.ids))
        need = bound >= np.partition(bound, -min(3, bound.shape[1]), 1)[:, [-min(3, bound.shape[1])]]
        while need.any():
            for b in np.flatnonzero(need.any(0)):
                rows = np.flatnonzero(need[:, b])
                blocks[rows, b] += query[rows] @ self.table[b * BLOCK:(b + 1) * BLOCK].T
            exact |= need
            sure = np.where(exact[:, :, None], blocks, -9).reshape(-1, n)[:, :len(self.ids)]
            need = (bound >= np.partition(sure, -k, 1)[:, [-k]]) & ~exact
        # Similarities count to six places, so that equal ones are in order of their rows.
        sure = np.round(sure, 6) - np.arange(len(self.ids)) * 1e-12
        best = np.argpartition(-sure, k - 1, 1)[:, :k]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(sure, best, 1), 1), 1)
        return best, np.maximum(np.take_along_axis(sure, best, 1), 0)

    def votes(self, rows: np.ndarray, similarity: np.ndarray) -> np.ndarray:
        """Shares of toxic neighbours by similarity, drawn a little towards the share in all."""
        return ((self.toxic[rows] * similarity).sum(1) + 0.1 * self.share) / (similarity.sum(1) + 0.1)

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit a rising curve from votes to the share of toxic examples (pooled neighbours)."""
        parts = [np.arange(i, min(i + TOGETHER, len(vectors))) for i in range(0, len(vectors), TOGETHER)]
        votes = np.concatenate([self.votes(*self.nearest([vectors[i] for i in part], part)) for part in parts])
        pools: list[list[float]] = []
        for i in np.argsort(votes, kind="stable"):
            pools.append([votes[i], self.toxic[i], 1.0])
            while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
        x = [p[0] / p[2] for p in pools]
        self.levels = np.array([0.0, *x, 1.0]), np.array([0.0, *[(p[1] + 0.1) / (p[2] + 0.2) for p in pools], 1.0])

    def score(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The calibrated score of each text and the ids of the examples that voted. A text with
        no word of any example gets the share of toxic examples."""
        scores, evidence = np.full(len(texts), self.share), [self.ids[:0]] * len(texts)
        vectors = [self.vector(*word_counts(t)) for t in texts]
        known = [i for i, (at, _) in enumerate(vectors) if len(at)]
        if known:
            rows, similarity = self.nearest([vectors[i] for i in known])
            votes = self.votes(rows, similarity)
            # The vote itself breaks ties on the flat parts of the calibrated curve.
            scores[known] = np.clip(0.99 * np.interp(votes, *self.levels) + 0.01 * votes, 0, 1)
            for i, near, alike in zip(known, rows, similarity, strict=True):
                evidence[i] = self.ids[near[alike > 0]]
        return scores, evidence


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
          rows: int = 4000) -> ExampleIndex:
    """Index at most ``rows`` labelled texts, the ones whose keys have the smallest hashes. Labels
    that are null or have no document are left out, null text counts as empty; of contradicting
    labels, toxic wins, and of several texts with one key, the first in byte order."""
    known = (labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull()).groupBy(F.col(key).alias("id"))
             .agg(F.max(toxic).cast("double").alias("toxic")))
    # ``rows`` bounds both what is sent to the tasks and what comes back.
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(rows)

    @F.pandas_udf("struct<word:binary,n:binary>")
    def packed(texts: pd.Series) -> pd.DataFrame:
        counts = [word_counts(t or "") for t in texts]
        return pd.DataFrame({"word": [w.tobytes() for w, _ in counts], "n": [n.astype(np.int32).tobytes() for _, n in counts]})

    held = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")
    sample = held.select("id", "toxic", packed("text").alias("words")).groupBy("id", "toxic").agg(F.min("words").alias("words")).collect()
    sample.sort(key=lambda r: r["id"])
    return ExampleIndex([r["id"] for r in sample], np.array([r["toxic"] for r in sample], float),
                        [(np.frombuffer(r["words"]["word"], np.uint64), np.frombuffer(r["words"]["n"], np.int32)) for r in sample])


def score_toxicity(index: ExampleIndex, text: Column) -> Column:
    """A struct (score, evidence) for each text: the calibrated score and the keys of the
    examples that voted, nearest first. Null text counts as empty."""
    @F.pandas_udf("struct<score:double,evidence:array<long>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [index.score([t or "" for t in texts.iloc[i:i + TOGETHER]]) for i in range(0, len(texts), TOGETHER)]
            yield pd.DataFrame({"score": np.concatenate([s for s, _ in parts]), "evidence": [e for _, found in parts for e in found]},
                               index=texts.index)
    return score(text)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    index = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_toxicity(index, F.col("text")).alias("is"))
    return scored.select("doc_id", "held_out", "is.score", (F.col("is.score") >= 0.3).cast("int").alias("predicted"),
                         F.array_join("is.evidence", ",").alias("evidence"))
