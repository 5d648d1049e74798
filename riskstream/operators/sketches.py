"""Bounded-memory frequency sketches.

Heavy hitters use Misra-Gries summaries, which are mergeable (Agarwal et al.,
"Mergeable Summaries", PODS 2012): each partition keeps at most ``counters`` counters
while it streams through its Arrow batches, and summing the partitions' summaries
keeps the guarantee that every count is underestimated by at most total/(counters+1).
The summaries, at most ``counters`` rows per partition, are merged by an ordinary
grouped sum.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(key: str, counters: int):
    def summarise(batches):
        counts: dict = {}
        total = 0
        for pdf in batches:
            col = pdf[key]
            total += len(col)
            for k, v in col.dropna().value_counts().items():
                counts[k] = counts.get(k, 0) + int(v)
            if len(counts) > counters:
                cut = sorted(counts.values(), reverse=True)[counters]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        rows = {key: list(counts.keys()) + [None],
                "n": list(counts.values()) + [total],
                "is_total": [False] * len(counts) + [True]}
        yield pd.DataFrame(rows)
    return summarise


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys whose share of all rows (null keys counted in the total) is at least
    ``min_share``: returns (key, est_records) with est_records within
    total/(counters+1) below the true count. Needs ``counters + 1 > 1 / min_share``."""
    schema = f"`{key}` string, n long, is_total boolean"
    summaries = df.select(key).mapInPandas(_misra_gries(key, counters), schema)
    # One merge aggregation feeds both the total and the estimates, so the shuffle
    # of the summaries is reused by the scalar subquery rather than recomputed.
    merged = summaries.groupBy(key, "is_total").agg(F.sum("n").alias("est_records"))
    total = merged.where(F.col("is_total")).select(F.sum("est_records")).scalar()
    est = merged.where(~F.col("is_total"))
    margin = total / float(counters + 1)
    return est.where(F.col("est_records") >= F.lit(min_share) * total - margin).select(
        key, F.col("est_records").cast("bigint").alias("est_records"))
