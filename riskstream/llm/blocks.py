"""Comparing the rows of large groups block by block.

Similarity searches compare rows that share a bucket. A bucket may hold a large part of
the table, so its rows are dealt to blocks of bounded size and every two blocks meet in a
group of their own: all pairs are still seen, and no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_out(rows: DataFrame, bucket: str, key: str, size: int) -> DataFrame:
    """``rows`` with (group, side): rows of one ``group`` meet. In buckets up to ``size`` rows
    all are on side 0; a larger one's blocks meet in pairs, side 0 with side 1, and each
    block with itself, all on side 0. Rows whose bucket holds nothing else are dropped."""
    counts = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    blocks = F.ceil(F.col("_n") / size).cast("int")
    own = F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (rows.join(counts, bucket).withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", other)
            .withColumn("group", F.xxhash64(bucket, low, high)).withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
            .drop("_n", "_blocks", "_own", "_other"))


def gathered(rows: DataFrame, group: str = "group") -> DataFrame:
    """``rows`` laid out so that each group's rows follow each other in one partition."""
    return rows.repartition(group).sortWithinPartitions(group)


def groups(batches: Iterator[pd.DataFrame], group: str = "group") -> Iterator[pd.DataFrame]:
    """The groups of two or more rows in a partition that ``gathered`` laid out."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        ids = batch[group].to_numpy()
        if not len(ids):
            continue
        edges = np.flatnonzero(ids[1:] != ids[:-1]) + 1
        if kept and kept[0][group].iat[0] != ids[0]:
            if sum(map(len, kept)) > 1:
                yield pd.concat(kept, ignore_index=True)
            kept = []
        bounds = [0, *edges, len(ids)]
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            part = batch.iloc[lo:hi]
            if hi == len(ids):
                kept.append(part)
            elif kept:
                yield pd.concat([*kept, part], ignore_index=True)
                kept = []
            elif hi - lo > 1:
                yield part.reset_index(drop=True)
    if sum(map(len, kept)) > 1:
        yield pd.concat(kept, ignore_index=True)
