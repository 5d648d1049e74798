"""A manifest of a table: one SHA-256 tree whose root stands for every row.

A row's leaf is the hash of its values. Within a group, leaves are put in order and every
eight neighbours become the hash of their joined digests, level by level, until one is left.
The groups' last digests, in the groups' order, become the root in the same way.

While a parent hashes its children it keeps a copy of the hash state before each child. To
see what the root would be with another leaf, folding resumes the state before that leaf,
adds the replacement and the siblings on its right, and goes on one level up. The siblings on
the left are never hashed again.

Leaves are numbered by a range sort, and subtrees of four levels are built in tasks of their
own. So no task sees a whole group, and each four levels add one pass over a table 4096 times
smaller.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.llm.joins import join_small

WIDTH, LEVELS = 8, 4
SPAN = WIDTH ** LEVELS


def row_hash(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a row's values: each as its UTF-8 length, a colon and
    the value, or ``-`` for null, so that no two different rows are written alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """The digest of some children, and the hash state before each of them."""

    def __init__(self, children: list[str]) -> None:
        self.children, self.before = children, []
        state = sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        state = self.before[slot].copy()
        state.update((replacement + "".join(self.children[slot + 1:])).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.children[:slot] + self.children[slot + 1:])


def grow(digests: list[str], whole: bool) -> list[list[Parent]]:
    """The parents on each level above ``digests``: of a whole group, the levels that lead to one
    digest; of a part, the levels up to where the parts meet."""
    tree: list[list[Parent]] = []
    while len(digests) > 1 if whole else len(tree) < LEVELS:
        tree.append([Parent(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)])
        digests = [p.digest for p in tree[-1]]
    return tree


def _tree(part: pa.Table) -> list[list[Parent]]:
    return grow(part["digest"].to_pylist(), part["size"][0].as_py() <= SPAN)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` among their ``group`` by ``order``, from 0, the ``part``
    that holds it, and the group's ``size``."""
    # Rows equal in all of ``order`` are spread by their place, so that many copies split too.
    nodes = nodes.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    by = ["group", *order, "_place"]
    # The sorted rows are kept, so that a row's number is the same whenever it is read.
    ranged = (nodes.repartitionByRange(*by).sortWithinPartitions(*by).drop("_place").checkpoint()
              .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    ranges = ranged.groupBy("group", "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy("group")
    earlier = F.sum("_rows").over(group.orderBy("_range")) - F.col("_rows")
    starts = ranges.select("group", "_range", (earlier - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(group).alias("size")).checkpoint()
    position = F.col("_row") + F.col("_shift")
    return (join_small(ranged, starts, ["group", "_range"], "inner")
            .withColumns({"position": position, "part": F.floor(position / SPAN)}).drop("_range", "_row", "_shift"))


NODE = ["group", "part", "position", "size", "digest"]


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the passes above them, the last of which holds one digest for each group."""
    def top(part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        tree, position = _tree(part), part["part"][0].as_py()
        return pa.table({"group": part["group"][:1], "part": [position // SPAN], "position": [position],
                         "size": [-(-part["size"][0].as_py() // SPAN)],
                         "digest": [tree[-1][0].digest if tree else part["digest"][0].as_py()]})

    passes = [nodes.select(*NODE)]
    while (passes[-1].agg(F.max("size")).first()[0] or 0) > 1:
        passes.append(passes[-1].groupBy("group", "part").applyInArrow(
            top, "group string, part long, position long, size long, digest string").checkpoint())
    return passes


PATH = "array<struct<left:string,right:string>>"


def _with_parts(nodes: DataFrame, above: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` on each part of ``nodes`` and the row of ``above`` for its top."""
    above = above.withColumnRenamed("position", "part")
    return nodes.groupBy("group", "part").cogroup(above.groupBy("group", "part")).applyInArrow(work, schema)


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The path from each node of the first of ``passes`` to the root: at every level, the
    siblings on its left and on its right. ``above`` holds the paths of the last pass."""
    def trace(part: pa.Table, top: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        tree, rest, paths = _tree(part), top["path"][0].as_py(), []
        for at in range(len(part)):
            path = []
            for level in tree:
                at, slot = divmod(at, WIDTH)
                children = level[at].children
                path.append({"left": "".join(children[:slot]), "right": "".join(children[slot + 1:])})
            paths.append(path + rest)
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return part.select(["group", "position"]).append_column("path", pa.array(paths, kind))

    for nodes in reversed(passes[:-1]):
        above = _with_parts(nodes, above, trace, f"group string, position long, path {PATH}").checkpoint()
    return above


def _prove(part: pa.Table, top: pa.Table) -> pa.Table:
    """Proof and folded root of each leaf of a part, whose top has the path in ``top``."""
    part = part.sort_by("position")
    tree, path = _tree(part), top["path"][0].as_py()
    # The parents above the part, each with the state before the child that the path comes from.
    above = [(sha256(step["left"].encode()), step["right"]) for step in path]
    outer = "".join(step["left"] + step["right"] for step in path)
    proofs, folded = [], []
    for at, (leaf, other) in enumerate(zip(part["digest"].to_pylist(), part["replacement"].to_pylist(), strict=True)):
        digest, siblings = other or leaf, []
        for level in tree:
            at, slot = divmod(at, WIDTH)
            siblings.append(level[at].siblings(slot))
            digest = level[at].fold(slot, digest)
        for before, right in above:
            state = before.copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
        proofs.append(sha256(("".join(siblings) + outer).encode()).hexdigest())
        folded.append(digest)
    return (part.select(["group", "key", "digest"]).append_column("proof", pa.array(proofs, pa.string()))
            .append_column("folded", pa.array(folded, pa.string())))


def manifest(leaves: DataFrame) -> DataFrame:
    """The tree over ``leaves``: ``group`` (text), ``key`` (any type that sorts), ``leaf`` (a
    digest) and ``replacement`` (another digest to try in its place, or null).

    Returns for each of them group, key and leaf again, ``subroot`` (the group's last digest),
    ``root``, ``proof`` (the hash of all siblings on the way from the leaf to the root, joined
    from left to right, level by level) and ``folded`` (the root with the replacement in
    place, or with the leaf itself). Leaves are in order of their key within a group, the
    null key first, and groups in byte order, the null group first. Leaves with the same key
    are in order of their digests. No leaves give no rows; other columns aren't returned.
    """
    # A text for every group that sorts as the groups do, null first.
    named = F.coalesce(F.concat(F.lit("."), F.col("group").cast("string")), F.lit(""))
    nodes = _numbered(leaves.select(named.alias("group"), "key", F.col("leaf").alias("digest"), "replacement"),
                      ["key", "digest"]).checkpoint()
    within = _climb(nodes)
    subroots = _numbered(within[-1].select(F.lit("").alias("group"), F.col("group").alias("of"), "digest"), ["of"]).checkpoint()
    across = _climb(subroots)
    root = across[-1].select("group", "position", F.array().cast(PATH).alias("path"))
    paths = (subroots.select("position", F.col("of").alias("group"), F.col("digest").alias("subroot"))
             .join(_descend(across, root).select("position", "path"), "position")
             .select("group", "subroot", F.lit(0).cast("long").alias("position"), "path")).checkpoint()
    key = nodes.schema["key"].dataType.simpleString()
    proved = _with_parts(nodes, _descend(within[1:], paths.drop("subroot")), _prove,
                         f"group string, key {key}, digest string, proof string, folded string")
    ends = paths.select("group", "subroot", across[-1].select("digest").scalar().alias("root"))
    return join_small(proved, ends.checkpoint(), "group", "inner").select(
        F.when(F.col("group") != "", F.substring("group", 2, 2**31 - 1)).alias("group"), "key",
        F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded")
