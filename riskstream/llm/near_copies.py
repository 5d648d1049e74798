"""Near copies of documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles. A shingle weighs its count times
the mean inverse document frequency of its words (that of the whole shingle would fall with
the number of copies and make copies look unlike). Improved consistent weighted sampling
draws samples that two documents share with a chance equal to their weighted Jaccard
similarity. Samples are banded into buckets; inside a bucket, the strongest links by shared
samples, enough to connect it, are verified on the texts. They join most copies. Where a
bucket still holds several classes, every pair between them that shares enough samples is
verified too, so that no link hides behind others that look stronger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.blocks import deal_out, gathered, groups
from riskstream.llm.components import components
from riskstream.llm.joins import join_small, join_split
from riskstream.llm.words import hashed_words, place, word_weights
from riskstream.session import checkpoint_root

SHINGLE, BANDS, ROWS, BLOCK = 5, 10, 3, 2000
SAMPLES = BANDS * ROWS
PIVOTS = 4
# Draws per shingle: gamma and uniform variates by a 16-bit hash, which all tasks share.
_DRAWS = np.random.default_rng(23)
_R = _DRAWS.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_DRAWS.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _DRAWS.uniform(size=1 << 16).astype(np.float32)
_INVERSE = 1 / _R
_TURNS = _DRAWS.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, sorted, and their weights; a shorter text is one shingle."""
    words = hashed_words(text)
    width = min(SHINGLE, len(words))
    if not width:
        return words, np.zeros(0, np.float32)
    count = len(words) - width + 1
    hashes, weight, own = np.zeros(count, np.uint64), np.zeros(count, np.float32), idf[place(words)]
    for i in range(width):
        hashes = (hashes ^ words[i:i + count]) * _MIX
        hashes ^= hashes >> np.uint64(31)
        weight += own[i:i + count] / width
    distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
    return distinct, weight[first] * times


def sample(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The consistent weighted samples of a non-empty weighted set."""
    least, out = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096, None]
        draw = ((part * _TURNS) >> np.uint64(48)).astype(np.int64)
        beta = _BETA[draw]
        step = np.floor(np.log(weights[at:at + 4096, None]) * _INVERSE[draw] + beta)
        rank = _LOG_C[draw] - _R[draw] * (step - beta + 1)
        best = rank.argmin(0), np.arange(SAMPLES)
        lower = rank[best] < least
        drawn = (part[best[0], 0] ^ step[best].astype(np.int64).astype(np.uint64)) * _MIX
        least, out = np.where(lower, rank[best], least), np.where(lower, drawn, out)
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum(dtype=float)
    return shared / (a[1].sum(dtype=float) + b[1].sum(dtype=float) - shared)


def strongest_links(samples: np.ndarray, least: int, each: int = 2) -> set[tuple[int, int]]:
    """Links (i, j), i < j, of ``least`` or more shared samples: a maximum spanning forest,
    which connects what can be, and every row's ``each`` strongest."""
    free = np.ones(len(samples), bool)
    best, towards, links, at = np.full(len(samples), -1), np.zeros(len(samples), int), set(), 0
    for _ in range(len(samples)):
        free[at] = False
        shared = (samples == samples[at]).sum(1)
        nearer = shared > best
        best[nearer], towards[nearer] = shared[nearer], at
        shared[at] = -1
        for other in np.argsort(-shared, kind="stable")[:each]:
            if shared[other] >= least:
                links.add((min(at, int(other)), max(at, int(other))))
        at = int(np.where(free, best, -1).argmax())
        if free[at] and best[at] >= least:
            links.add((min(at, int(towards[at])), max(at, int(towards[at]))))
    return links


def open_pairs(part: pd.DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in different classes with ``least`` or more shared samples, the strongest
    first. A pair that shares several buckets counts only in that of its first equal band."""
    drawn = np.frombuffer(b"".join(part["samples"]), np.uint16).reshape(len(part), SAMPLES)
    own, side, band = part["class"].to_numpy(), part["side"].to_numpy(), int(part["band"].iat[0])
    across = side.any()  # two blocks of a large bucket; each meets itself elsewhere
    left, right, strength = [], [], []
    for i in np.flatnonzero(side == 0):
        others = np.flatnonzero((own != own[i]) & ((side == 1) if across else (np.arange(len(part)) > i)))
        equal = drawn[others] == drawn[i]
        shared = equal.sum(1)
        first = equal.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band
        kept = np.flatnonzero((shared >= least) & first)
        left.append(np.full(len(kept), i))
        right.append(others[kept])
        strength.append(shared[kept])
    if not left:
        return np.zeros(0, int), np.zeros(0, int)
    order = np.argsort(-np.concatenate(strength), kind="stable")
    return np.concatenate(left)[order], np.concatenate(right)[order]


def missing_links(own: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]], left: np.ndarray, right: np.ndarray,
                  least: float) -> list[tuple[int, int]]:
    """Links of at least ``least`` similarity among the pairs, enough to join the classes ``own``
    that any of them joins.

    One less the similarity is a metric, so two sets whose distances to a third differ by more
    than a link allows can't be linked. With many pairs, members of the largest classes serve
    as the third.
    """
    own, links = own.copy(), []
    if len(left) > 2 * PIVOTS * len(sets):
        _, first, times = np.unique(own, return_index=True, return_counts=True)
        for pivot in first[np.argsort(-times, kind="stable")[:PIVOTS]]:
            near = np.array([similarity(s, sets[pivot]) for s in sets])
            possible = np.abs(near[left] - near[right]) <= 1 - least + 1e-5
            left, right = left[possible], right[possible]
    for i, j in zip(left.tolist(), right.tolist(), strict=True):
        if own[i] != own[j] and similarity(sets[i], sets[j]) >= least:
            links.append((i, j))
            own[own == own[j]] = own[i]
    return links


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """Return (key, class_id), one row per row of ``docs``; ``class_id`` is the smallest key that
    is reached by links of at least ``least`` similarity.

    Equal texts are always in one class. Null texts and texts of white space are alone in
    theirs. Rows with a null key get their class, unless all its keys are null.
    """
    checkpoint_root(docs.sparkSession)
    idf = docs.sparkSession.sparkContext.broadcast(word_weights(docs, text))

    @F.pandas_udf("struct<samples:binary,bands:array<long>>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            found = shingles(t or "", idf.value)
            if len(found[0]):
                drawn = sample(*found) >> np.uint64(48)
                bands = drawn.reshape(BANDS, ROWS).astype(np.int64)
                out.append((drawn.astype(np.uint16).tobytes(), bands[:, 0] << 32 | bands[:, 1] << 16 | bands[:, 2]))
            else:
                out.append((None, None))
        return pd.DataFrame(out, columns=["samples", "bands"])

    signed = (docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("node"), signature(F.col(text)).alias("s"))
              .select("id", F.when(F.col("s.samples").isNotNull(), F.col("node")).alias("node"), "s.*").checkpoint())
    distinct = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("samples").alias("samples"), F.first("bands").alias("bands")).checkpoint()
    banded = (distinct.select("node", "samples", F.posexplode("bands").alias("band", "value"))
              .select("node", "samples", F.xxhash64("band", "value").alias("bucket")))

    # 0.3 below the similarity sought is four deviations of the share of equal samples.
    enough = int((least - 0.3) * SAMPLES)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in groups(batches):
            part = part.sort_values("node")  # ties then prefer the same rows in every bucket
            nodes = part["node"].to_numpy()
            drawn = np.frombuffer(b"".join(part["samples"]), np.uint16).reshape(len(part), SAMPLES)
            if found := strongest_links(drawn, enough):
                pairs = np.sort(nodes[np.array(sorted(found))], axis=1)
                yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    links = gathered(deal_out(banded, "bucket", "node", BLOCK)).mapInPandas(link, "a long, b long").distinct().checkpoint()

    ends = (links.select(F.explode(F.array("a", "b")).alias("node"), "a", "b").join(distinct.select("node", "id"), "node")
            .withColumnRenamed("id", "_id").withColumnRenamed("node", "_node").checkpoint())
    texts = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("_node"), F.col(text).alias("text"))
    both = join_small(texts, ends, ["_id", "_node"], "inner").select(F.xxhash64("a", "b").alias("group"), "a", "b", "_node", "text")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict = {}
        for batch in batches:
            sure = []
            for a, b, node, t in zip(batch["a"], batch["b"], batch["_node"], batch["text"], strict=True):
                other = waiting.pop((a, b), None)
                if other is None or other[0] == node:
                    waiting = {(a, b): (node, shingles(t, idf.value))}
                elif similarity(other[1], shingles(t, idf.value)) >= least:
                    sure.append((a, b))
            yield pd.DataFrame(sure, columns=["a", "b"], dtype="int64")

    pairs = both.repartition("group").sortWithinPartitions("group", "a", "b", "_node").drop("group")
    proven = pairs.mapInPandas(verify, "a long, b long").checkpoint()
    joined = components(proven)

    labelled = (distinct.join(joined, "node", "left")
                .select("node", "id", "samples", F.coalesce("component", "node").alias("class"), F.posexplode("bands").alias("band", "value"))
                .withColumn("bucket", F.xxhash64("band", "value")).drop("value"))
    mixed = labelled.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    apart = join_small(labelled, mixed.select("bucket").checkpoint(), "bucket", "left_semi").checkpoint()

    def unsettled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in groups(batches):
            yield part.iloc[np.unique(np.concatenate(open_pairs(part, enough)))]

    fields = "group long, side int, band int, class long, samples binary"
    rows = (gathered(deal_out(apart, "bucket", "node", BLOCK)).selectExpr("group", "side", "band", "class", "samples", "id _id", "node _node")
            .mapInPandas(unsettled, f"{fields}, _id {docs.schema[key].dataType.simpleString()}, _node long").checkpoint())

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in groups(batches):
            part = part.drop_duplicates("_node", ignore_index=True)  # rows that repeat in the table
            sets = [shingles(t, idf.value) for t in part.pop("text")]
            if found := missing_links(part["class"].to_numpy(), sets, *open_pairs(part, enough), least):
                linked = part["_node"].to_numpy()[np.array(found)]
                yield pd.DataFrame({"a": linked[:, 0], "b": linked[:, 1]})

    more = gathered(join_small(texts, rows, ["_id", "_node"], "inner")).mapInPandas(settle, "a long, b long").checkpoint()
    if not more.isEmpty():
        joined = components(proven.union(more))
    linked = joined.join(distinct.select("node", "id"), "node")
    least_id = linked.groupBy("component").agg(F.min("id").alias("class_id")).checkpoint()
    named = join_small(linked.select("node", "component"), least_id, "component").select("node", "class_id")
    # Texts whose rows have another class than their own key.
    named = (distinct.select("node", "id", "copies").join(named, "node", "left")
             .select("node", F.coalesce("class_id", "id").alias("class_id"), "id", "copies")
             .where("copies > 1 or not id <=> class_id").select("node", "class_id").checkpoint())
    return join_split(signed.select("id", "node"), named, "node").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to; one of each class is kept."""
    classes = near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
