"""Source mixing against a plain calculation of the targets."""

import pytest

from riskstream.llm import mixing

DOCS = "doc_id long, text string, source string, size long, mix string, target string"


def targets(sizes):
    """Shares by weight, reshared until no source exceeds twice its size."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    out, left, free = {}, 1.5 * sum(sizes.values()), set(names)
    while True:
        level = left / max(sum(weight[s] for s in free), 1)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in free}
        out |= {s: 2.0 * sizes[s] for s in over}
        left, free = left - sum(2 * sizes[s] for s in over), free - over


def test_sources_reach_their_targets(spark):
    rows = [(i, "w x " * (i * 7919 % 50), s, None, "x", "y") for i in range(3000)
            for s in [["big", "Big", None, "é", "z", ""][i % 37 % 6 if i % 2 else 0]]] + [(5000, None, "void", 1, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r.mix.size == len((r.text or "").replace(" ", "_").split()) and 0 <= r.mix.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.mix.size
        taken[r.source] = taken.get(r.source, 0) + r.mix.size * r.mix.copies
    want = targets(sizes)
    for r in got:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    assert sorted(got, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)


def test_empty_table(spark, folder):
    path = folder(documents=spark.createDataFrame([], DOCS))
    assert mixing.source_mix(spark, path).collect() == []
