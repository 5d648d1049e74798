"""Periodic runs equal those found by trying every period at every place."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskstream.llm.repetition import LEAST, find_runs, repeated_runs


def every_run(words):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(LEAST, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def once(words, runs):
    repeats = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


# Texts of blocks that are each repeated a few times, so that runs meet, overlap and nest.
BLOCKS = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9)), max_size=6)


@settings(max_examples=300, deadline=None)
@given(st.lists(BLOCKS, min_size=1, max_size=3))
def test_runs_equal_a_full_search(texts):
    texts = [[w for block, times in blocks for w in block * times] for blocks in texts]
    want, begin = [], 0
    for words in texts:
        want += [(start + begin, length, q) for start, length, q in every_run(words)]
        begin += len(words)
    words = np.array([w for words in texts for w in words], np.int64)
    got = find_runs(words, np.repeat(np.arange(len(texts)), [len(words) for words in texts]))
    assert [tuple(r) for r in got.tolist()] == want


@pytest.mark.parametrize("words, runs", [
    (np.zeros(300_000), [[0, 300_000, 1]]),
    (np.arange(120_000) % 50_000, [[0, 120_000, 50_000]]),
    (np.arange(300_000), [])])
def test_very_long_texts(words, runs):
    assert find_runs(words.astype(np.int64), np.zeros(len(words), np.int64)).tolist() == runs


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "la " * 11, "la " * 12, "x " + "a b  c\n" * 6 + " y", "😀 é " * 7, "la " * 12,
             "a b c d e f " * 20_000 + "z " * 20]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.found for r in rows.select("id", repeated_runs(rows.text).alias("found")).collect()}
    for i, text in enumerate(texts[:-1]):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        assert [tuple(r) for r in got[i].runs] == every_run(words)
        assert got[i].once == once(words, every_run(words))
    assert [tuple(r) for r in got[9].runs] == [(0, 120_000, 6), (120_000, 20, 1)] and got[9].once == "a b c d e f z"
    assert rows.where("id < 0").select(repeated_runs(rows.text)).collect() == []
