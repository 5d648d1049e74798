"""Learned labels: accuracy on held-out texts, exact neighbours, and odd input."""

import numpy as np
import pytest

from riskstream.llm import language, toxicity
from tests.conftest import scale_folder

DOCS = "doc_id long, text string, lang string, source string"


def test_languages_of_held_out_documents(spark):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{scale_folder('sf0.01')}/documents.parquet").collect()}
    got = language.languages(spark, scale_folder("sf0.01")).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == len(truth) and 0 < len(held) < len(got)
    assert np.mean([r.lang_pred == truth[r.doc_id].lang for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_text_without_letters_has_no_language(spark, folder):
    rows = [(i, ("the cat sat on a mat " if i % 2 else "der hund und die katze ") * (1 + i % 3), "en" if i % 2 else "de", None) for i in range(90)]
    rows += [(100, None, "en", ""), (101, "", None, ""), (102, "12 :-) 😀".encode("utf-16", "surrogatepass").decode("utf-16"), "en", ""),
             (103, "the cat " * 300_000, None, ""), (103, "the cat", None, ""), (None, "und die katze", None, None)]
    got = language.languages(spark, folder(documents=spark.createDataFrame(rows, DOCS))).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert [by[i].lang_pred for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "en", "de"]


def test_languages_are_learned_from_every_text(spark):
    """Two invented languages, each with 15 scripts of its own that only three of 12,000 texts use."""
    def written(script, seed):
        words = ["".join(chr(0x4E00 + 8 * script + i) for i in order) for order in ((0, 1, 2), (3, 4), (5, 6, 7, 0), (2, 6))]
        return " ".join(np.random.default_rng(seed).choice(words, 12))

    rows = [(written(30 + i % 2, i), "ab"[i % 2]) for i in range(12_000)]
    rows += [(written(script, 20_000 + 3 * script + i), "ab"[script % 2]) for script in range(30) for i in range(3)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(written(script, 30_000 + script), "ab"[script % 2]) for script in range(30)], "text string, lang string")
    assert [r.text for r in asked.withColumn("is", language.identify(model, asked["text"])).collect() if r["is"].lang != r.lang] == []


def test_a_rare_language_is_learned_beside_frequent_ones(spark):
    """Few parts of the table hold any of its texts, and copies of one text may be all there is."""
    words = {"en": "the cat sat on a mat and saw many birds", "de": "der hund und die katze sehen einen vogel", "fi": "koira ja kissa istuvat matolla"}
    draw = lambda lang, i: " ".join(np.random.default_rng(i).choice(words[lang].split(), 15))
    rows = [(draw("en" if i % 3 else "de", i), "en" if i % 3 else "de") for i in range(6000)]
    rows += [(draw("fi", i), "fi") for i in range(4)] + [("ένα κείμενο", "el")] * 5
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.train(docs, rows=300)
    asked = spark.createDataFrame([(draw(lang, 9000 + i), lang) for lang in words for i in range(20)] + [("ένα κείμενο", "el")], "text string, lang string")
    assert all(r["is"].lang == r.lang for r in asked.withColumn("is", language.identify(model, asked["text"])).collect())


def test_toxic_held_out_documents(spark):
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{scale_folder('sf0.1')}/labels.parquet").collect()}
    got = toxicity.toxic_documents(spark, scale_folder("sf0.1")).collect()
    assert len(got) == spark.read.parquet(f"{scale_folder('sf0.1')}/documents.parquet").count()
    held = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and truth.get(r.doc_id) is not None]
    hits = sum(p and t for p, t in held)
    assert hits / sum(t for _, t in held) > 0.9 and hits / sum(p for p, _ in held) > 0.85


@pytest.mark.parametrize("examples", [1, 14, 64, 700])
def test_nearest_examples_equal_a_full_search(examples):
    rng = np.random.default_rng(3)
    # Most words are rare; a few are in a third of the examples.
    def draw():
        words = np.unique(np.where(rng.random(12) < 0.4, rng.integers(0, 6, 12), rng.integers(6, 400, 12))).astype(np.uint64)
        return words, rng.integers(1, 5, len(words))
    counts = [draw() for _ in range(examples)]
    index = toxicity.ExampleIndex(list(range(examples)), rng.integers(0, 2, examples).astype(float), counts)
    dense = np.zeros((examples, len(index.words)))
    for row, i in enumerate(index.ids):
        at, weight = index.vector(*counts[i])
        dense[row, at] = weight
    queries = [index.vector(*draw()) for _ in range(60)]
    rows, found = index.nearest(queries)
    for (at, weight), near, alike in zip(queries, rows, found, strict=True):
        every = dense[:, at] @ weight
        assert alike == pytest.approx(np.sort(every)[::-1][:15], abs=2e-6) and alike == pytest.approx(every[near], abs=2e-6)
    but = np.arange(min(examples, 50))
    rows, found = index.nearest([index.vector(*counts[index.ids[i]]) for i in but], but)
    assert all(own not in near[alike > 0] for own, near, alike in zip(but, rows, found, strict=True))


@pytest.mark.parametrize("labels", [[], [(1, 1, 1), (2, 1, None), (None, 0, 1)]])
def test_toxicity_with_few_or_no_labels(spark, folder, labels):
    docs = spark.createDataFrame([(1, "you idiot", "en", ""), (2, None, None, None), (2, None, None, None), (None, "", "", ""), (3, "you " * 700_000, "", ""), (4, "12 :-)", "", "")], DOCS)
    path = folder(documents=docs, labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = toxicity.toxic_documents(spark, path).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)


def test_empty_tables(spark, folder):
    path = folder(documents=spark.createDataFrame([], DOCS), labels=spark.createDataFrame([], "doc_id long, toxic int"))
    assert language.languages(spark, path).collect() == toxicity.toxic_documents(spark, path).collect() == []
