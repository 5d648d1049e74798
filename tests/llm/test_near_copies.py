"""Near-copy classes against comparing all pairs of texts."""

import numpy as np
import pytest

from riskstream.llm.joins import join_split
from riskstream.llm import near_copies
from riskstream.llm.words import word_weights

DOCS = "doc_id long, text string, id long, node long, component string"


def classes(rows, idf):
    """Connected rows by weighted Jaccard similarity."""
    sets = [near_copies.shingles(t or "", idf) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i][0]) and len(sets[j][0]) and group[i] != group[j] and near_copies.similarity(sets[i], sets[j]) >= 0.8:
                group = [group[j] if g == group[i] else g for g in group]
    return group


@pytest.mark.parametrize("block", [2000, 10])
def test_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    rng = np.random.default_rng(9)
    shared = " ".join(f"s{i}" for i in range(60))
    rows = []
    for c in range(25):
        words = [f"w{x}" for x in rng.integers(0, 4000, 200)]
        for k in range(1 + c % 12):
            copy = list(words)
            for at in rng.choice(200, k % 4, replace=False):
                copy[at] = f"new{c}x{k}"
            rows.append((len(rows), " ".join(copy) + (" " + shared if c % 2 else "")))
    rows += [(500, None), (501, ""), (502, " \n"), (503, " \n"), (504, "two words"), (505, "two words"), (506, "Two, words!"), (507, "!!!"), (508, "?"),
             (509, "again " * 20_000), (510, "again " * 20_001)]
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows] + [(504, "two words", 1, 2, "x"), (None, "two words", 1, 2, "x")], DOCS)
    got = near_copies.near_copy_classes(docs).collect()
    assert len(got) == docs.count()
    found, want = {r.doc_id: r.class_id for r in got}, classes(rows, word_weights(docs, "text"))
    first = {}
    for (i, _), g in zip(rows, want, strict=True):
        first.setdefault(g, i)
    assert {i: found[i] for i, _ in rows} == {i: first[g] for (i, _), g in zip(rows, want, strict=True)}
    assert found[None] == 504


def test_links_behind_many_similar_texts_are_found(spark):
    rng = np.random.default_rng(3)
    rows = []
    for family in range(4):
        base = [f"f{family}w{i}" for i in range(1000)]
        for k in range(62):  # the first two texts are near copies; the others are a little too different
            copy, near = list(base), k < 2
            for at in rng.choice(np.arange(5 if near else 0, 199), 9 if near else 14, replace=False) * 5:
                copy[at] = base[(at + 7 * k + 8) % 1000]
            for at in range(0, 25 * near, 5):
                copy[at] = base[at + 500]
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], DOCS)
    want = classes(rows, word_weights(docs, "text"))
    assert 4 <= len(rows) - len(set(want)) < 40
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    first = {}
    for (i, _), g in zip(rows, want, strict=True):
        first.setdefault(g, i)
    assert found == {i: first[g] for (i, _), g in zip(rows, want, strict=True)}


def test_samples_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    hashes = np.unique(rng.integers(0, 1 << 63, 4000, dtype=np.uint64))
    agree, exact = [], []
    for at in range(0, 3900, 50):
        a, b = (hashes[at:at + 45], rng.uniform(1, 5, 45).astype(np.float32)), (hashes[at + 5:at + 50], rng.uniform(1, 5, 45).astype(np.float32))
        agree.append((near_copies.sample(*a) == near_copies.sample(*b)).mean())
        exact.append(near_copies.similarity(a, b))
    assert abs(np.mean(agree) - np.mean(exact)) < 0.03


def test_empty_table(spark, folder):
    assert near_copies.near_copies(spark, folder(documents=spark.createDataFrame([], DOCS))).collect() == []


def test_split_join_equals_a_plain_one(spark, monkeypatch):
    large = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 500 + [None] * 300 + list(range(2, 1500)))], "k long, i int")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 1400, 3)] + [(1, "hot")], "k long, v string")
    want = sorted(map(repr, large.join(small, "k", "left").collect()))
    for size in (1 << 20, 0):
        monkeypatch.setattr("riskstream.llm.joins.BROADCAST_BYTES", size)
        assert sorted(map(repr, join_split(large, small, "k").collect())) == want
