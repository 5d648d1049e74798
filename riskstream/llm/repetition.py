"""Periodic runs of words: passages that repeat themselves back to back.

A run is a stretch of consecutive words with smallest period q and at least two periods and
``LEAST`` words, which no neighbouring word extends. On the diagonal of lag q (each word
beside the one q places on) such a run is a match of at least max(q, LEAST - q) words. So it
holds a pair of equal k-grams q places apart for some k out of 6, 12, 24, ... with k <= q < 2k,
or k = 6 for the shorter periods. For every k the search indexes the k-grams of a text, lists
their occurrence pairs at those lags and extends each pair along its diagonal as far as the
words agree. A table of the furthest place covered on each lag skips pairs inside a match
that is already known.

Inside a passage with a short period d a k-gram occurs every d places, and all those pairs
have lags that are multiples of d, so they can't be smallest periods. Of such a cluster only
the first and the last occurrence are paired with others, which keeps the number of pairs
in proportion to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST = 12
SEED = LEAST // 2
# Texts are searched together up to about this many words.
TOGETHER = 1 << 19


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), and the range that each belongs to."""
    size = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[owner], owner


def _seed_pairs(grams: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (place, lag) of equal k-grams at the lags of ``k``, and the places whose k-gram
    occurs more than once. ``at`` lists the places to look at, in order."""
    order = at[np.argsort(grams[at], kind="stable")]
    new = np.ones(len(order), bool)
    new[1:] = grams[order[1:]] != grams[order[:-1]]
    repeated = ~new | ~np.append(new[1:], True)
    order, new = order[repeated], new[repeated]
    # One number for gram and place, so that a range of places of one gram is a range here.
    key = np.cumsum(new) * np.int64(len(grams) + 4 * k) + order
    near = np.diff(key) <= k // 2 if k > SEED else np.zeros(max(len(key) - 1, 0), bool)
    first, last = ~np.append(False, near)[:len(key)], ~np.append(near, False)[:len(key)]
    shortest = k if k > SEED else 1
    heads = np.flatnonzero(first)
    left, owner = _ranges(np.searchsorted(key, key[heads] - 2 * k + 1),
                          np.searchsorted(key, key[heads] - shortest, "right"))
    place, lag = order[left], order[heads[owner]] - order[left]
    if not first.all():
        tails = np.flatnonzero(last)
        right, owner = _ranges(np.searchsorted(key, key[tails] + shortest),
                               np.searchsorted(key, key[tails] + 2 * k - 1, "right"))
        place = np.concatenate([place, order[tails[owner]]])
        lag = np.concatenate([lag, order[right] - order[tails[owner]]])
    return place, lag, np.sort(order)


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the start of both."""
    done, step, most = 0, 16, min(len(left), len(right))
    while done < most:
        differ = left[done:min(done + step, most)] != right[done:min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done += len(differ)
        step *= 4
    return most


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The runs in numbered words, as rows (start, length, period) by start, then period.
    ``text`` numbers the text that each word belongs to; a run lies within one text."""
    found: list[tuple[int, int, int]] = []
    grams = _mixed(text.astype(np.uint64), words.astype(np.uint64))
    for _ in range(SEED - 1):
        grams = _mixed(grams[:-1], words[len(words) - len(grams) + 1:].astype(np.uint64))
    edges = np.searchsorted(text, text), np.searchsorted(text, text, "right")
    at, k = np.flatnonzero(np.arange(len(grams)) + SEED <= edges[1][:len(grams)]), SEED
    while len(at):
        place, lag, repeated = _seed_pairs(grams, at, k)
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        # Overlapping seeds on one lag belong to one match.
        opens = np.ones(len(place), bool)
        opens[1:] = (np.diff(lag) > 0) | (np.diff(place) > k)
        covered: dict[int, int] = {}
        for i, q in zip(place[opens].tolist(), lag[opens].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            low, high = edges[0][i], edges[1][i]
            end = i + _agreeing(words[i:high - q], words[i + q:high])
            start = i - _agreeing(words[low:i][::-1], words[low + q:i + q][::-1])
            covered[q] = end
            if end - start >= max(q, LEAST - q):
                found.append((start, end - start + q, q))
        # A k-gram that occurs once can't begin a longer one that occurs twice.
        at = repeated[repeated + 2 * k <= edges[1][repeated]]
        grams = _mixed(grams[:-k], grams[k:]) if len(grams) > k else grams[:0]
        k *= 2
    runs = np.array(sorted(found), np.int64).reshape(-1, 3)
    # A multiple of the smallest period gives the same stretch again.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]


def _together(texts: pd.Series) -> Iterator[list[list[str]]]:
    part, size = [], 0
    for text in texts:
        words = WORD.findall(text or "")
        if part and size + len(words) > TOGETHER:
            yield part
            part, size = [], 0
        part.append(words)
        size += len(words)
    if part:
        yield part


def _runs_of(part: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
    words = np.array([w for text in part for w in text], object)
    size = np.array([len(text) for text in part])
    begin = np.cumsum(size) - size
    runs = find_runs(pd.factorize(words)[0], np.repeat(np.arange(len(part)), size)) if len(words) else np.zeros((0, 3), int)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], np.append(begin, len(words)))
    for i, text in enumerate(part):
        mine = runs[cuts[i]:cuts[i + 1]]
        once = " ".join(words[begin[i]:begin[i] + size[i]][kept[begin[i]:begin[i] + size[i]]] if len(mine) else text)
        yield mine[:, 0] - begin[i], mine[:, 1], mine[:, 2], once


def repeated_runs(text: Column) -> Column:
    """A struct for each text: ``runs``, an array of (start, length, period) in words by start,
    then period, and ``once``, the words joined by single spaces without those that only
    repeat a run's first period. Words are cut at ASCII white space. Null and empty texts
    have no runs and an empty ``once``."""
    @F.pandas_udf("struct<start:array<long>,length:array<long>,period:array<long>,once:string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in _together(texts) for row in _runs_of(part)]
        return pd.DataFrame(rows, columns=["start", "length", "period", "once"], index=texts.index)

    # Through an array, so that the search isn't copied into every field.
    return F.get(F.transform(F.array(search(text)), lambda r: F.struct(
        F.arrays_zip(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")).alias("runs"),
        r["once"].alias("once"))), 0)
