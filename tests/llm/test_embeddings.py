"""Links between embeddings against comparing all pairs."""

import numpy as np
import pytest

from riskstream.llm import embeddings

VECTORS = "vec_id long, embedding array<float>, label int"


def all_pairs(rows):
    usable = {i for i, (_, v, lab) in enumerate(rows) if lab is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = {i: set() for i in range(len(rows))}
    for i in usable:
        for j in usable:
            if i < j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.float32(rows[i][1]).astype(float), np.float32(rows[j][1]).astype(float)
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                    near[i].add(j), near[j].add(i)
    return near


@pytest.mark.parametrize("block", [1000, 20])
def test_links_equal_all_pairs(spark, folder, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = []
    for c in range(12):
        centre = rng.normal(size=32)
        rows += [(len(rows) + k, [float(x) for x in centre + rng.normal(size=32) * rng.choice([0.0, 0.1, 0.2, 0.3])], int(c % 3)) for k in range(25)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [1.0, None], 1), (903, [float("nan")] * 32, 1), (904, [float("inf"), 1.0], 2),
             (905, rows[0][1], None), (906, [2 * x for x in rows[0][1]], 0), (907, [1.0, 0.0], 0), (908, [], 0)]
    near = all_pairs(rows)
    got = {r.vec_id: r for r in embeddings.near_vectors(spark, folder(embeddings=spark.createDataFrame(rows, VECTORS))).collect()}
    assert len(got) == len(rows)
    wanted, found = sum(map(len, near.values())), sum(r.n_links for r in got.values())
    assert 0.98 * wanted <= found <= wanted and all(got[rows[i][0]].n_links <= len(n) for i, n in near.items())
    for i, n in near.items():
        component, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - component
            component |= new
            todo += new
        assert got[rows[i][0]].component_id == min(rows[j][0] for j in component)
        assert got[rows[i][0]].kept == (i == min(component))


def test_empty_table(spark, folder):
    assert embeddings.near_vectors(spark, folder(embeddings=spark.createDataFrame([], VECTORS))).collect() == []
