"""Scores of text against counting in plain Python."""

import math
import re
from collections import Counter

import pytest

from riskstream.llm import fluency
from tests.conftest import scale_folder

DOCS = "doc_id long, text string, held boolean, key long, words string"


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


@pytest.mark.parametrize("tokens,shard", [(600_000, 1_000_000), (50, 200)])
def test_counts_equal_plain_counting(spark, monkeypatch, tokens, shard):
    monkeypatch.setattr(fluency, "TOKENS", tokens)
    monkeypatch.setattr(fluency, "SHARD", shard)
    texts = [None, "", " \n", "The cat\x0bÉ\xa0x İ", "the CAT é", "a " * 3000, *(f"the cat {i % 7} sat on mat {i % 5}" for i in range(200))]
    rows = [(i, t, [False, None, True][i % 3], 1, "x") for i, t in enumerate(texts)] + [(4, "the CAT é", None, 1, "x"), (None, "the cat", True, 1, "x")]
    count = Counter(w for _, t, held, *_ in rows if not held for w in split(t))
    n, v = count.total(), len(count)
    got = fluency.score_texts(spark.createDataFrame(rows, DOCS), "held").collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    by = {r.doc_id: r for r in got}
    for i, t, held, *_ in rows:
        words = split(t)
        assert (by[i].held_out, by[i].n_tokens, by[i].n_known, by[i].train_tokens) == (bool(held), len(words), sum(w in count for w in words), n)
        assert by[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))
        assert by[i].score < 0
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out) / 2


def test_pairs_predict_held_out_documents_better(spark):
    got = [r for r in fluency.document_scores(spark, scale_folder("sf0.01")).collect() if r.held_out]
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_empty_table(spark, folder):
    assert fluency.document_scores(spark, folder(documents=spark.createDataFrame([], DOCS))).collect() == []
