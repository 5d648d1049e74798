"""The manifest equals a tree built from all leaves in one place."""

import random
from hashlib import sha256

import pytest

from riskstream.llm.manifest import manifest, row_hash


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def path(levels, at):
    """The siblings on the left and right at every level."""
    for level in levels[:-1]:
        begin = at // 8 * 8
        yield "".join(level[begin:at]), "".join(level[at + 1:begin + 8])
        at //= 8


def expected(rows):
    groups = {}
    for group, key, leaf, other in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf, other))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf, _ in groups[g]]) for g in names}
    top = tree([trees[g][-1][0] for g in names])
    for i, g in enumerate(names):
        for at, (key, leaf, other) in enumerate(groups[g]):
            steps, folded = [*path(trees[g], at), *path(top, i)], other or leaf
            for left, right in steps:
                folded = digest(left + folded + right)
            yield g, key, leaf, trees[g][-1][0], top[-1][0], digest("".join(a + b for a, b in steps)), folded


def order(rows):
    return sorted(map(tuple, rows), key=repr)


SCHEMA = "group string, key long, leaf string, replacement string"


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 8, "": 1, "a": 9, "ä": 73, "b": 0}, {f"g{i}": i % 3 + 1 for i in range(20)},
                                   {"large": 4097, "small": 3}, {"large": 4096 * 2 + 1, None: 70}])
def test_manifest_equals_a_tree_in_one_place(spark, sizes):
    rows = [(g, i * 7 - 20, digest(f"{g}{i}"), digest(f"other {i}") if i % 3 == 0 else None) for g, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert order(got) == order(expected(rows))


def test_repeated_and_null_keys(spark):
    # Equal leaves are interchangeable only with equal replacements.
    rows = [("a", 2**53 + 1, digest("x"), None)] * 20 + [("a", None, digest("y"), None), ("a", 2**53, digest("z"), digest("z2"))]
    leaves = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as size", "2 as part", "3 as position")
    assert order(manifest(leaves).collect()) == order(expected(rows))


def test_no_leaves(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_row_hash_writes_lengths_and_nulls(spark):
    # Made-up values; a digit that moves to the next column changes the hash.
    rows = spark.createDataFrame([(1, "é"), (None, None), (12, ""), (1, "2")], "a long, b string")
    got = [r[0] for r in rows.select(row_hash(rows.a, rows.b)).collect()]
    assert got == [digest("1:12:é"), digest("--"), digest("2:120:"), digest("1:11:2")]
