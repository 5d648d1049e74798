"""Benchmark items inside documents, paraphrased ones included.

Passages and items are TF-IDF vectors over hashed words, projected on a latent space. Its basis
comes from a randomised singular value decomposition of all passages, whose products with the
passage matrix are summed over the tasks. A document's windows that point roughly the way of an item are its
candidates. The longest common subsequence of words and the item's answer, its closing words,
then decide. Short items are sought word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.words import PLACES, count_laid_texts, laid_words, place, portions, word_weights
from riskstream.session import checkpoint_root

FEATURES, LATENT, PARTS = 1 << 12, 64, 16
SHORTEST, LEAST_WORDS, ANSWER = 4, 8, 6
ITEMS_AT_ONCE = 4096
STEP = 5
ALIKE = 0.6
# The part of the usual share of words that is enough for an item whose answer is there.
ANSWERED = 0.76


def feature(words: np.ndarray) -> np.ndarray:
    return place(words) >> 4


def latent_basis(texts: DataFrame, idf: np.ndarray, passage: int = 32, spare: int = 16) -> np.ndarray:
    """The main directions of all texts' passages (features x latent), each divided by its singular
    value so that common words don't make all passages alike.

    In one pass, random vectors are multiplied by the passage matrix and its transpose; ``spare``
    ones more than directions wanted make these more exact. Tasks send sums of one fixed size,
    which Spark adds up part by part."""
    width = LATENT + spare
    test = np.random.default_rng(31).normal(size=(FEATURES, width)).astype(np.float32)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES, width), np.float32)
        for batch in batches:
            for _, part in portions(batch["text"], 12_000):
                words, sizes = laid_words(part)
                if len(words):
                    at, offset = feature(words), np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    number = np.cumsum(offset % passage == 0) - 1
                    held = np.bincount(at, minlength=FEATURES) > 0
                    own, column = np.flatnonzero(held), np.cumsum(held) - 1
                    shape = int(number[-1]) + 1, len(own)
                    passages = np.bincount(number * len(own) + column[at], idf[place(words)], shape[0] * shape[1])
                    passages = passages.astype(np.float32).reshape(shape)
                    total[own] += passages.T @ (passages @ test[own])
        yield pd.DataFrame({"part": range(PARTS), "product": [p.tobytes() for p in np.split(total, PARTS)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32).astype(float) for p in parts["product"])
        return pd.DataFrame({"part": parts["part"][:1], "product": [total.tobytes()]})

    # Few tasks for a small table in many files, since each sends as much.
    tasks = max(64, texts.rdd.getNumPartitions() // 8)
    sums = (texts.coalesce(tasks).mapInPandas(multiply, "part int, product binary")
            .groupBy("part").applyInPandas(add, "part int, product binary").collect())
    product = np.zeros((PARTS, FEATURES // PARTS * width))
    for row in sums:
        product[row["part"]] = np.frombuffer(row["product"])
    product = product.reshape(FEATURES, width)
    squares, turn = np.linalg.eigh(test.T @ product)
    held = squares > 1e-6 * squares.max() + 1e-9
    directions, values, _ = np.linalg.svd(product @ (turn[:, held] / np.sqrt(squares[held])), full_matrices=False)
    return (directions / np.maximum(values, 1e-9))[:, :LATENT].astype(np.float32)


class Texts:
    """Texts laid end to end, each cut into steps of ``STEP`` words, where windows begin and end."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> None:
        steps = -(-lengths // STEP)
        self.words, self.places, self.idf, self.basis = words, place(words), idf, basis
        self.end = np.cumsum(steps)
        self.start = self.end - steps
        self.text = np.repeat(np.arange(len(lengths)), steps)
        self.offset = np.arange(len(self.text)) - self.start[self.text]
        self.at = np.append((np.cumsum(lengths) - lengths)[self.text] + self.offset * STEP, len(self.words))

    def vectors(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The latent vectors of windows, given by their first word and the one after their last."""
        at = first[:, None] + np.arange((last - first).max())
        inside = at < last[:, None]
        at = np.minimum(at, len(self.words) - 1)
        weights = self.idf[self.places[at]] * inside
        return (weights[:, None] @ self.basis[feature(self.words[at])])[:, 0]


def common_subsequence(item: dict[int, int], n: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` has, for each of its words, a bit at
    every one of its ``n`` places."""
    row = full = (1 << n) - 1
    for word in words:
        if hit := item.get(word):
            shared = row & hit
            row = (row + shared | row - shared) & full
    return n - row.bit_count()


@dataclass
class Items:
    """Benchmark items of about the same length and how to find them in a text."""

    ids: list[int]
    words: list[np.ndarray]
    latent: np.ndarray
    width: int
    idf: np.ndarray

    def __post_init__(self) -> None:
        self.bits = [self.places(w) for w in self.words]
        self.answers = [self.places(w[-ANSWER:]) for w in self.words]
        self.weights = [dict(zip(w.tolist(), self.idf[place(w)].tolist(), strict=True)) for w in self.words]
        self.sizes = np.array([len(w) for w in self.words])
        # For each word of the items, the items that hold it and how often.
        every, item = np.concatenate(self.words), np.repeat(np.arange(len(self.ids)), self.sizes)
        self.known, at = np.unique(every, return_inverse=True)
        entry, self.times = np.unique(at * len(self.ids) + item, return_counts=True)
        at, self.holder = np.divmod(entry, len(self.ids))
        self.start = np.searchsorted(at, np.arange(len(self.known) + 1))
        self.places_known = np.zeros(PLACES, bool)
        self.places_known[place(self.known)] = True

    @staticmethod
    def places(words: np.ndarray) -> dict[int, int]:
        out: dict[int, int] = {}
        for i, w in enumerate(words.tolist()):
            out[w] = out.get(w, 0) | 1 << i
        return out

    def possible(self, texts: Texts, length: int, share: float) -> np.ndarray:
        """For every ``length`` words, whether they and the next ``length`` hold enough of each
        item's words, in any order, for a find."""
        position = np.flatnonzero(self.places_known[texts.places])
        words = texts.words[position]
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        same = self.known[at] == words
        here = np.zeros((len(texts.words) // length + 2, len(self.known)), bool)
        here[position[same] // length, at[same]] = True
        part, word = np.divmod(np.flatnonzero(here[:-1] | here[1:]), len(self.known))
        size = self.start[word + 1] - self.start[word]
        entry = np.arange(size.sum()) + np.repeat(self.start[word] - np.cumsum(size) + size, size)
        held = np.bincount(np.repeat(part, size) * len(self.ids) + self.holder[entry], self.times[entry], (len(here) - 1) * len(self.ids))
        return held.reshape(-1, len(self.ids)) >= ANSWERED * share * self.sizes - 1e-6

    def compare(self, item: int, words: list[int], share: float, near: float) -> float:
        """The share of an item's words that follow each other in ``words``, or 0 if that is no
        find. Less is enough with the answer, if the
        rarer words are among them too or the cosine ``near`` is high."""
        bits, n = self.bits[item], len(self.words[item])
        if sum(map(bits.__contains__, words)) < ANSWERED * share * n - 1e-6:
            return 0.0
        kept = common_subsequence(bits, n, words) / n
        if kept >= share - 1e-6:
            return kept
        if kept < ANSWERED * share - 1e-6 or common_subsequence(self.answers[item], ANSWER, words) < ANSWER - 1:
            return 0.0
        weights, here = self.weights[item], set(words)
        held = sum(v for w, v in weights.items() if w in here) / sum(weights.values())
        return kept if near >= ALIKE or held >= 0.75 * share else 0.0

    def find(self, texts: Texts, cosine: float, share: float) -> dict[tuple[int, int], tuple[int, float, float]]:
        """For each text's number and item in it, the start of the item's best window, the cosine
        and the share of the item's words that follow each other there."""
        size = max(2, round(self.width / STEP))
        stride = max(1, size // 4)
        fits = (texts.offset % stride == 0) & (np.arange(len(texts.text)) + size <= texts.end[texts.text])
        starts = np.flatnonzero(fits | (texts.offset == 0))  # a shorter text is one window
        found: dict[tuple[int, int], tuple[int, float, float]] = {}
        length = (size + 2 * stride) * STEP
        possible = self.possible(texts, length, share)
        begins = texts.at[np.maximum(starts - stride, texts.start[texts.text[starts]])]
        starts = starts[possible.any(1)[begins // length]]  # most windows hold too little of any item
        for at in range(0, len(starts), 256):
            start = starts[at:at + 256]
            text = texts.text[start]
            window = texts.vectors(texts.at[start], texts.at[np.minimum(start + size, texts.end[text])])
            near = window @ self.latent.T / np.maximum(np.linalg.norm(window, axis=1, keepdims=True), 1e-9)
            first = texts.at[np.maximum(start - stride, texts.start[text])]
            last = texts.at[np.minimum(start + size + stride, texts.end[text])]
            row, words = -1, []
            for i, j in np.argwhere((near >= cosine) & possible[first // length]).tolist():
                if i != row:
                    row, words = i, texts.words[first[i]:last[i]].tolist()
                kept = self.compare(j, words, share, near[i, j])
                pair = int(text[i]), self.ids[j]
                if kept > found.get(pair, (0, 0, 0))[2]:
                    begin = int(first[i] - texts.at[texts.start[text[i]]])
                    found[pair] = begin, float(near[i, j]), kept
        return found


class ShortItems:
    """Items of ``SHORTEST`` to ``LEAST_WORDS`` - 1 words, found where all of them follow each other."""

    def __init__(self, items: list[tuple[int, np.ndarray]]) -> None:
        self.ids: dict[int, dict[int, list[int]]] = {}
        for key, words in items:
            self.ids.setdefault(len(words), {}).setdefault(int(self.sequences(words, len(words))[0]), []).append(key)

    @staticmethod
    def sequences(words: np.ndarray, n: int) -> np.ndarray:
        """A hash of every ``n`` words in a row."""
        count, hashes = max(len(words) - n + 1, 0), np.uint64(n)
        for i in range(n):
            hashes = (hashes ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            hashes = hashes ^ (hashes >> np.uint64(31))
        return hashes

    def find(self, texts: Texts, cosine: float, share: float) -> dict[tuple[int, int], tuple[int, float, float]]:
        found: dict[tuple[int, int], tuple[int, float, float]] = {}
        begin = np.append(texts.at[texts.start], len(texts.words))
        for n, items in self.ids.items():
            hashes = self.sequences(texts.words, n)
            for at in np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64))).tolist():
                text = int(np.searchsorted(begin, at, "right")) - 1
                if at + n <= begin[text + 1]:
                    for item in items[int(hashes[at])]:
                        found.setdefault((text, item), (at - int(begin[text]), 1.0, 1.0))
        return found


def grouped_items(rows: list[tuple[int, str]], idf: np.ndarray, basis: np.ndarray) -> list[Items | ShortItems]:
    """Items by length, each group about half as long again as the one before."""
    groups: dict[int, list[tuple[int, np.ndarray]]] = {}
    short: list[tuple[int, np.ndarray]] = []
    for key, text in rows:
        words, _ = laid_words([text])
        if len(words) >= LEAST_WORDS:
            groups.setdefault(int(np.log(len(words)) / np.log(1.5)), []).append((key, words))
        elif len(words) >= SHORTEST:
            short.append((key, words))
    out: list[Items | ShortItems] = [ShortItems(short)] if short else []
    for members in groups.values():
        sizes = [len(w) for _, w in members]
        latent = np.stack([(basis[feature(w)] * idf[place(w)][:, None]).sum(0) for _, w in members])
        latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        out.append(Items([k for k, _ in members], [w for _, w in members], latent,
                         (min(sizes) + max(sizes)) // 2, idf))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", cosine: float = 0.1, share: float = 0.7) -> DataFrame:
    """Return (key, item, start_word, cosine, common), one row per document and item found in it.

    An item is found where ``share`` of its words follow each other in order inside a window of
    about its length whose cosine is at least ``cosine``, or ``ANSWERED`` of that with its
    answer. The latter also takes a cosine of ``ALIKE`` or enough of the item's rarer words, since
    an answer of everyday words occurs anywhere. Items of four to seven words are found word for word; shorter ones
    are too short to tell and aren't sought. Null items and null or empty texts match nothing.
    Rows that repeat in ``docs`` repeat in the result.

    Items reach the tasks in blocks of bounded number, and each block meets all documents.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null and item is not null")
    idf = word_weights(texts, "text", count_laid_texts)
    basis = latent_basis(texts.select("text"), idf)
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    schema = "key long, item long, start_word long, cosine double, common double"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast((grouped_items([(r["item"], r["text"]) for r in rows], idf, basis), idf, basis))

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            groups, idf, basis = shared.value

            for batch in batches:
                for first, part in portions(batch["text"]):
                    words, sizes = laid_words(part)
                    long = sizes >= SHORTEST
                    if long.any():
                        keys = batch["key"].iloc[first:first + len(part)][long].tolist()
                        laid = Texts(words[np.repeat(long, sizes)], sizes[long], idf, basis)
                        rows = [(keys[i], j, *hit) for group in groups for (i, j), hit in group.find(laid, cosine, share).items()]
                        yield pd.DataFrame(rows, columns=["key", "item", "start_word", "cosine", "common"])

        found = found.union(texts.mapInPandas(search, schema))
    return found.withColumnsRenamed({"key": key, "item": item})


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain; documents without any are left out."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
