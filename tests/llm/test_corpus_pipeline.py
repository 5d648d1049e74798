"""The pipeline's decisions on documents made up for the test."""

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, folder):
    def text(i):
        return " ".join(np.random.default_rng(i).choice("the dog ran over a hill and saw many birds on its way to town".split(), 60))

    item = " ".join(f"question{c}" for c in "abcdefghijklmnopqrst")
    rows = [(i, text(i), "en", f"s{i % 3}", 1) for i in range(60)]
    # An invented key, a copied text, a benchmark item and texts without letters.
    rows += [(100, text(3), "en", "s0", 1), (101, text(61) + " " + item, "en", "s1", 1), (102, None, None, None, None), (103, "123", "en", "s1", 3),
             (104, text(62) + " token = abcdefabcdef1234", "en", "s2", 1)]
    path = folder(documents=spark.createDataFrame(rows, DOCS), benchmark=spark.createDataFrame([(1, item)], "item_id long, text string"))
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    got = {r.doc_id: r for r in docs.collect()}
    assert not {100, 101, 102, 103} & set(got) and len(got) >= 55
    assert got[104].text.endswith("[assign]") and got[104].n_chars == len(got[104].text)
    out = corpus_pipeline.run(spark, path).collect()
    assert {r.doc_id for r in out} <= set(got) and len(out) > len(got)


def test_mix_of_documents_with_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(i, "some words here", "web", "own", "old") for i in range(20)],
                                 "doc_id long, text string, source string, mix string, copy string")
    out = corpus_pipeline.mixed(spark, docs, "")
    assert out.columns == ["doc_id", "text", "source", "mix", "copy"]
    assert {(r.mix, r.copy) for r in out.collect()} == {("own", 1), ("own", 2)}
