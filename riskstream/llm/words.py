"""Words as hashes, and how many documents hold them.

Document frequencies are kept for hashed words, in a table whose size doesn't depend on the
corpus: a rare word may look as frequent as another in its place, which only lowers its weight.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
PLACES = 1 << 16


class Hashes(dict):
    """Word hashes, remembered while they take little memory."""

    def __missing__(self, word: str | bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


HASHES = Hashes()


def _words(text: str) -> list[str]:
    text = text.lower()
    return WORD.findall(text) or text.split()


def hashed_words(text: str) -> np.ndarray:
    """Hashes of the lower-cased words, in order; text without letters or digits is cut at
    white space."""
    words = _words(text)
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def distinct_words(text: str) -> np.ndarray:
    """Hashes of the different words, in any order."""
    words = set(_words(text))
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether words hold it and whether it is no white space."""
    every = "".join(map(chr, range(0x110000)))
    out = np.zeros((2, len(every)), bool)
    for kind, pattern in enumerate((WORD, re.compile(r"\S+"))):
        for run in pattern.finditer(every):
            out[kind, run.start():run.end()] = True
    return out[0], out[1]


def laid_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of many texts, end to end, and each text's number of them.

    The words are those of :func:`hashed_words`, found and hashed for all texts at once, which
    is many times faster; the hashes are others. A word's hash is a polynomial of its
    characters, read off running sums over all texts."""
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])  # the line breaks around the texts
    in_words, solid = _characters()
    held = in_words.take(codes)
    held[ends] = False
    blank = ~np.logical_or.reduceat(held, ends)[:-1]
    for i in np.flatnonzero(blank):
        held[ends[i] + 1:ends[i + 1]] = solid[codes[ends[i] + 1:ends[i + 1]]]
    edges = np.flatnonzero(held[1:] != held[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    base = np.full(len(codes), 0x9E3779B97F4A7C15, np.uint64)
    sums = np.cumsum(np.multiply.accumulate(base) * codes)
    base[:] = pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    hashes = (sums[end - 1] - sums[start - 1]) * np.multiply.accumulate(base)[start]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes, np.diff(np.searchsorted(start, ends))


def portions(texts: Sequence[str], characters: int = 50_000) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in order, about ``characters`` at a time, each part with its first text's number."""
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        part.append(text)
        size += len(text)
        if size >= characters:
            yield first, part
            first, part, size = i + 1, [], 0
    if part:
        yield first, part


def place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def count_texts(held: np.ndarray, texts: Sequence[str]) -> None:
    """Add to each place the number of texts with a word there."""
    for text in texts:
        held[place(distinct_words(text))] += 1  # once for each place, however many words fall there


def count_laid_texts(held: np.ndarray, texts: Sequence[str]) -> None:
    """As :func:`count_texts`, with the hashes of :func:`laid_words`."""
    for _, part in portions(texts):
        words, sizes = laid_words(part)
        entries = np.sort(np.repeat(np.arange(len(part)), sizes) * PLACES + place(words))
        held += np.bincount(entries[np.diff(entries, prepend=-1) > 0] % PLACES, minlength=PLACES)


def word_weights(docs: DataFrame, text: str, count_into: Callable[[np.ndarray, Sequence[str]], None] = count_texts) -> np.ndarray:
    """Inverse document frequency by word place, at least 1."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = np.zeros(PLACES, np.int64), 0
        for batch in batches:
            count_into(held, batch["text"])
            n += len(batch)
        at = np.flatnonzero(held)
        yield pd.DataFrame({"place": [*at, -1], "held": [*held[at], n]})

    rows = (docs.select(F.col(text).alias("text")).where("text is not null").mapInPandas(count, "place int, held long")
            .groupBy("place").agg(F.sum("held").alias("held")).collect())
    held = {r["place"]: r["held"] for r in rows}
    n = held.pop(-1, 0)
    frequency = np.zeros(PLACES)
    frequency[list(held)] = list(held.values())
    return (1 + np.log((1 + n) / (1 + frequency))).astype(np.float32)
