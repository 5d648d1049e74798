"""Exponential smoothing of every key's series, value by value.

The smoothed value e(i) = alpha * v(i) + (1 - alpha) * e(i-1) needs the one before it, so a
series has to be walked in order. A heavy key is cut into time slices that are walked on their
own: over any stretch of a series the result is a number plus a factor times the value that
the stretch begins with. Once the slices before it are known, a slice's own values follow by
one multiplication and one addition each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskstream.operators.ordered import ROWS_PER_SLICE, SLICE, assign_slices


def smoothed(df: DataFrame, key: str, order: list[str], value: str, alpha: float, *,
             rows_per_slice: int = ROWS_PER_SLICE, hot: DataFrame | None = None) -> DataFrame:
    """``df`` with ``smoothed``, the smoothed ``value`` up to each row in ``order`` (led by a
    timestamp), and ``previous``, the one before it (null for a key's first row). A series
    starts from its first value. Rows whose key or value is null are left out. ``hot`` is a
    precomputed plan for heavy keys (:func:`riskstream.operators.ordered.hot_slice_stats`)."""
    rows = assign_slices(df.where(F.col(key).isNotNull() & F.col(value).isNotNull()), key, order[0], rows_per_slice, hot)
    within = Window.partitionBy(key, SLICE).orderBy(*order)
    rows = rows.withColumns({"_first": F.row_number().over(within) == 1, "_last": F.lead(F.lit(1)).over(within).isNull()})
    added = ["_begin", "_own_before", "_factor_before", "_own", "_factor"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, own, factor = 0.0, 0.0, 1.0
        for batch in batches:
            found = np.empty((len(added), len(batch)))
            for i, (first, v) in enumerate(zip(batch["_first"].to_pylist(), batch[value].to_pylist(), strict=True)):
                if first:
                    begin, own, factor = v, 0.0, 1.0
                before = own, factor
                own, factor = alpha * v + (1 - alpha) * own, (1 - alpha) * factor
                found[:, i] = begin, *before, own, factor
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *added])

    # The walk takes all columns, so that both uses below share one shuffle of the rows.
    walked = rows.mapInArrow(walk, StructType([*rows.schema.fields, *[StructField(c, DoubleType()) for c in added]]))

    def carry(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE)
        last, carried = slices["_begin"].iloc[0], []
        for own, factor in zip(slices["_own"], slices["_factor"], strict=True):
            carried.append(last)
            last = own + factor * last
        return slices[[key, SLICE]].assign(_carried=carried).iloc[1:]

    # Slices after a heavy key's first: about one for every ``rows_per_slice`` rows of all.
    ends = (walked.where("_last").select(key, SLICE, "_begin", "_own", "_factor")
            .withColumn("_slices", F.count(F.lit(1)).over(Window.partitionBy(key))).where("_slices > 1"))
    carried = ends.groupBy(key).applyInPandas(carry, f"{key} {df.schema[key].dataType.simpleString()}, {SLICE} long, _carried double")
    start = F.coalesce("_carried", "_begin")
    return walked.join(F.broadcast(carried), [key, SLICE], "left").select(
        *df.columns, (F.col("_own") + F.col("_factor") * start).alias("smoothed"),
        F.when(~F.col("_first") | F.col("_carried").isNotNull(), F.col("_own_before") + F.col("_factor_before") * start).alias("previous"))
