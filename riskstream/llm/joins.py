"""Joining a large table with one that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 16 << 20
HOT_KEYS = 1000


def _fits(small: DataFrame) -> bool:
    as_text = F.to_json(F.struct(*[F.col(c) for c in small.columns]))
    return (small.agg(F.sum(F.octet_length(as_text))).first()[0] or 0) <= BROADCAST_BYTES


def join_small(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join where ``small`` is sent to all tasks if its measured size allows, so that ``large``
    stays where it is. Otherwise both are shuffled. ``small`` is read twice: pass it written."""
    return large.join(F.broadcast(small) if _fits(small) else small, on, how)


def join_split(large: DataFrame, small: DataFrame, on: str) -> DataFrame:
    """A left join on a key that few rows of ``small`` share, but any number of ``large``. Where
    ``small`` doesn't fit in a task, its rows for the keys that hold more than one in
    ``HOT_KEYS`` of the large rows do: they are sent to all tasks, and only the other keys are
    shuffled. Rows without a key stay where they are. Both are read twice: pass them written."""
    if _fits(small):
        return large.join(F.broadcast(small), on, "left")
    share = large.select((F.count(F.lit(1)) / HOT_KEYS).alias("_share")).scalar()
    hot = large.groupBy(on).agg(F.count(F.lit(1)).alias("_rows")).where((F.col("_rows") > share) & F.col(on).isNotNull()).select(on)
    hot = F.broadcast(hot.checkpoint())
    apart = large.join(hot, on, "left_semi").unionByName(large.where(F.col(on).isNull()))
    return (apart.join(F.broadcast(small.join(hot, on, "left_semi")), on, "left")
            .unionByName(large.where(F.col(on).isNotNull()).join(hot, on, "left_anti").join(small, on, "left")))
