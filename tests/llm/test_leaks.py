"""Benchmark items hidden in invented documents, whole, reworded and in part."""

import numpy as np

from riskstream.llm import leaks
from riskstream.llm.words import PLACES, hashed_words, laid_words, place

DOCS = "doc_id long, text string, item long, key long, source string"
ITEMS = "item_id long, text string, doc_id long"


def test_reworded_items_are_found_and_others_are_not(spark):
    rng = np.random.default_rng(2)
    words = lambda n: [f"w{int(x)}" for x in rng.zipf(1.3, n) % 3000]
    items = [(i, " ".join(words(15 + i)), 1) for i in range(40)] + [(90, None, 1), (91, "", 1), (92, "w1 w2 w3", 1), (None, "w1 " * 20, 1)]
    rows, want = [], set()
    for d in range(160):
        text = words(300)
        if d % 4 == 0:  # one word in nine is replaced, in another place each time
            item = [w if (k + d) % 9 else words(1)[0] for k, w in enumerate(items[d // 4][1].split())]
            text[d:d] = item
            want.add((d, d // 4))
        elif d % 4 == 1:  # a third of an item is no leak
            text[d:d] = items[d // 4][1].split()[::3]
        rows.append((d, " ".join(text), 0, 0, None))
    rows += [(500, None, 0, 0, ""), (501, "", 0, 0, ""), (502, items[3][1].upper() + "!", 0, 0, ""), (502, items[3][1], 0, 0, ""), (None, items[4][1], 0, 0, "")]
    want |= {(502, 3), (None, 4)}
    found = leaks.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) + 1


def test_items_with_little_but_their_answer_left_are_found(spark):
    rng = np.random.default_rng(6)
    words = lambda n: [f"w{int(x)}" for x in rng.integers(0, 3000, n)]
    items = [(i, " ".join(words(30)), 1) for i in range(60)]
    rows = []
    for i, item, _ in items:  # 13 of 30 words are replaced, none of the last six
        text, reworded = words(300), item.split()
        for at in rng.choice(24, 13, replace=False):
            reworded[at] = words(1)[0]
        text[3 * i:3 * i] = reworded
        rows.append((i, " ".join(text), 0, 0, None))
    found = leaks.find_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(60)]


def test_finds_equal_a_search_without_candidates(spark):
    """All that the final rule accepts in any window, against what the candidate search leaves of it."""
    rng = np.random.default_rng(8)
    words = lambda n: [f"w{int(x)}" for x in np.where(rng.random(n) < 0.4, rng.integers(0, 30, n), rng.integers(30, 6000, n))]
    items = [(i, " ".join(words(20 + i % 25)), 1) for i in range(60)]
    rows = []
    for i in range(240):
        text, reworded = words(int(rng.integers(0, 600))), items[i % 60][1].split()
        for at in rng.choice(len(reworded) - 6, int(len(reworded) * (0.2, 0.3, 0.4)[i % 3]), replace=False):
            reworded[at] = words(1)[0]
        begin = int(rng.integers(0, len(text) + 1))
        rows.append((i, " ".join([*text[:begin], *reworded, *text[begin:]]), 0, 0, None))
    docs, wanted = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, ITEMS)
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, wanted).collect()}

    def held(item, text):
        item, text = item.split(), text.split()
        width, numbers = len(item) + 10, {w: i for i, w in enumerate({*item, *text})}
        bits = leaks.Items.places(np.array([numbers[w] for w in item], np.uint64))
        return any(leaks.common_subsequence(bits, len(item), [numbers[w] for w in text[at:at + width]]) >= 0.7 * len(item)
                   for at in range(0, max(len(text) - width, 0) + 5, 5))

    every = {(d, i) for d, text, *_ in rows for i, item, _ in items if held(item, text)}
    assert len(every) > 120 and len(found & every) >= 0.97 * len(every)
    assert found >= {(i, i % 60) for i in range(240) if i % 3 < 2} and found <= every | {(i, i % 60) for i in range(240)}


def test_directions_come_from_all_texts(spark):
    """Across the passages of every text, each direction has length one and none overlaps another."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.5, 1 + i % 40) % 50) for i in range(12_000)]
    idf = rng.uniform(1, 5, PLACES).astype(np.float32)
    basis = leaks.latent_basis(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), idf)
    passages = []
    for text in texts:
        words, _ = laid_words([text])
        for at in range(0, len(words), 32):
            part = words[at:at + 32]
            passages.append((basis[leaks.feature(part)] * idf[place(part)][:, None]).sum(0))
    passages = np.array(passages)
    assert basis.shape[1] >= 40 and np.abs(passages.T @ passages - np.eye(basis.shape[1])).max() < 0.01


def test_words_of_many_texts_equal_those_of_each():
    texts = ["", "  ", "One two, ONE!", "... !! ...", "ΑΣ ΟΔΟΣ.", "İstanbul a_b\x00c\n\nd", "\U0001f600 \U0001f600 .", "x² ١٢", "x " * 70_000, "y" * 100_000]
    words, sizes = laid_words(texts)
    each = np.concatenate([hashed_words(t) for t in texts])
    assert sizes.tolist() == [len(hashed_words(t)) for t in texts]
    assert len(set(zip(words.tolist(), each.tolist()))) == len(set(each.tolist())) == len(set(words.tolist()))


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "One two three four five six seven", 0), (2, "one two three four", 0), (3, "one two three", 0), (4, "five, six! seven one", 0)]
    texts = ["x one TWO three four five six seven", "one two three", "one two x three four five six seven", "five six seven", "one two", None,
             "one two three four " * 60_000]
    found = leaks.find_leaks(spark.createDataFrame([(i, t, 0, 0, "") for i, t in enumerate(texts)], DOCS).coalesce(1), spark.createDataFrame(items, ITEMS))
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found.collect()) == [(0, 1, 1), (0, 2, 1), (6, 2, 0)]


def test_common_subsequence_equals_the_table():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = rng.integers(0, 6, 20), rng.integers(0, 6, 30)
        table = np.zeros((21, 31), int)
        for i in range(20):
            for j in range(30):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert leaks.common_subsequence(leaks.Items.places(a.astype(np.uint64)), 20, b.tolist()) == table[-1, -1]


def test_empty_tables(spark, folder):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b c d e f g h i j", 1)], ITEMS)
    assert leaks.leaked_items(spark, folder(documents=none, benchmark=some)).collect() == []
    assert leaks.find_leaks(spark.createDataFrame([(1, "a b", 1, 1, "")], DOCS), some.limit(0)).collect() == []
