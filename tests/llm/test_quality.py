"""Quality: accuracy on held-out texts, the optimum of the fit, and odd input."""

import numpy as np
import pytest

from riskstream.llm import quality
from tests.conftest import scale_folder

DOCS = "doc_id long, text string"


def test_held_out_documents(spark):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{scale_folder('sf0.1')}/labels.parquet").collect()}
    got = quality.document_quality(spark, scale_folder("sf0.1")).collect()
    assert len(got) == spark.read.parquet(f"{scale_folder('sf0.1')}/documents.parquet").count()
    held = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and truth.get(r.doc_id) is not None]
    assert np.mean([p for p, t in held if t]) > 0.98 and np.mean([p for p, t in held if not t]) < 0.05


def test_descent_reaches_the_optimum():
    rng = np.random.default_rng(4)
    texts = [np.sort(rng.choice(30, rng.integers(1, 9), False)) for _ in range(80)]
    good = np.array([(t < 12).mean() + rng.normal(0, 0.2) > 0.4 for t in texts])
    ratio = rng.normal(0, 1, 30)
    weight, bias = quality.descend(texts, good, ratio, rounds=3000, tolerance=1e-9)
    x = np.zeros((80, 31))
    for i, t in enumerate(texts):
        x[i, t], x[i, 30] = ratio[t] / np.sqrt(len(t)), 1
    y, cost = np.where(good, 1, -1), 1 / np.where(good, good.mean(), 1 - good.mean())
    at = np.append(weight, bias)
    slope = at - (cost * y * np.maximum(1 - y * (x @ at), 0)) @ x
    assert abs(slope).max() < 1e-5


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, None), (None, 0)], [(1, 1), (1, 0), (2, 1)]])
def test_few_or_no_labels_and_odd_texts(spark, folder, labels):
    texts = [(1, "Some words."), (2, None), (2, None), (None, ""), (3, "word " * 600_000), (4, "😀   \x00")]
    path = folder(documents=spark.createDataFrame(texts, DOCS).selectExpr("*", "1 as score", "2 as good"),
                  labels=spark.createDataFrame(labels, "doc_id long, quality int"))
    got = quality.document_quality(spark, path).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)


def test_a_text_is_the_union_of_its_parts():
    words = [f"w{i % 7}" for i in range(quality.PART + 50)]
    assert set(quality.ngrams(" ".join(words[:200]))) <= set(quality.ngrams(" ".join(words)))
    assert len(quality.ngrams("")) == 0


def test_no_documents(spark, folder):
    path = folder(documents=spark.createDataFrame([], DOCS), labels=spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.document_quality(spark, path).collect() == []
