"""Near copies among embeddings by Euclidean p-stable hashing.

Vectors are scaled to length 1, where a cosine is a distance. Projections on random
directions, cut into steps, form a bucket key; near vectors mostly share a key in at least
one of several tables. Vectors that share one are compared exactly. Equal vectors are
counted once, large buckets are compared block by block, and links are summed where they
are found, so their number never matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.blocks import deal_out, gathered, groups
from riskstream.llm.components import components
from riskstream.session import checkpoint_root

BLOCK = 1000


def bucket_keys(vectors: np.ndarray, tables: int, projections: int, step: float, seed: int = 11) -> np.ndarray:
    """One key a table for each row of unit vectors; a step is a length along a direction."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    lines = rng.normal(size=(vectors.shape[1], tables * projections))
    cells = np.floor(vectors @ lines / step + rng.uniform(size=tables * projections)).astype(np.int64)
    mix = rng.integers(1, 1 << 62, tables * projections) | 1
    return (cells * mix).reshape(len(vectors), tables, projections).sum(2)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _keys(vector: Column, tables: int, projections: int, step: float) -> Column:
    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            out[same.index] = pd.Series(list(bucket_keys(_unit(same), tables, projections, step)), index=same.index)
        return out
    return keys(vector)


def linked_in_group(rows: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a group, how many vectors it newly links with, and the first row that
    it is connected with inside the group. A pair counts in the first table it shares."""
    unit, side = _unit(rows["vector"]), rows["side"].to_numpy()
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    if side.any():
        near &= side[:, None] != side[None, :]
    a, b = np.nonzero(near)
    keys, table = np.stack(rows["keys"].to_list()), rows["table"].iat[0]
    new = ~(keys[a, :table] == keys[b, :table]).any(1)
    links = np.bincount(a[new], rows["copies"].to_numpy()[b[new]], len(rows)).astype(np.int64)
    first = np.arange(len(rows))
    while len(a):
        lower = first.copy()
        np.minimum.at(lower, a, first[b])
        if (lower == first).all():
            break
        first = lower
    return links, first


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least: float = 0.93, tables: int = 10, projections: int = 4, step: float = 1.5) -> DataFrame:
    """Return (key, n_links, component_id), one row per row of ``vectors``.

    Vectors link when their labels are equal and their cosine is at least ``least``; a pair at
    exactly 0.93 is found with a chance of 99.5 % for the default tables, a closer one more
    surely. Null labels and vectors that are null, zero, hold null or non-finite components,
    or differ in length link with nothing.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label"))
    size = F.aggregate("vector", F.lit(0.0), lambda s, x: F.greatest(s, F.abs(x)))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.coalesce(F.col("label").isNotNull() & ~odd & (size > 0), F.lit(False))
    rows = rows.withColumn("same", F.when(valid, F.xxhash64("label", "vector"))).checkpoint()

    distinct = (rows.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label")))
    hashed = (distinct.withColumn("keys", _keys(F.col("vector"), tables, projections, step))
              .withColumn("vector", F.col("vector").cast(vectors.schema[vector].dataType)).select("id", "copies", "vector", "keys", "label", F.posexplode("keys").alias("table", "cell"))
              .withColumn("bucket", F.xxhash64("label", F.size("vector"), "table", "cell")).drop("label", "cell"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in groups(batches):
            links, first = linked_in_group(part, least)
            ids = part["id"].to_numpy()
            root = pd.Series(ids).groupby(first).transform("min").to_numpy()
            hit = (links > 0) | (root != ids)
            yield pd.DataFrame({"id": ids[hit], "links": links[hit], "root": root[hit]})

    found = gathered(deal_out(hashed, "bucket", "id", BLOCK)).mapInPandas(compare, "id long, links long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (distinct.select("same", "id", "copies").join(links, "id", "left")
               .join(joined.withColumnRenamed("node", "id"), "id", "left")
               .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return rows.select("id", "same").join(classes, "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings with equal labels; one vector of each
    component, that with the smallest id, is kept."""
    linked = link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
