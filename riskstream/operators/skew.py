"""Finding hot keys and joining without sending a hot key to one task.

One customer may own a large share of all risk records. A plain shuffle join on the
customer sends all of them to a single task. Here the rows of hot keys on the large
side are spread over several salt values, and the (few) matching rows of the small
side are copied once per salt value, so the join output is the same bag of rows.

The hot-key list is the only thing broadcast. A hot key holds more than one row in
``MOST_HOT_KEYS``, so there are fewer hot keys than that whatever the data size. Batch jobs leave this to adaptive
execution, which splits skewed join partitions at run time; streaming joins, whose
state partitions are fixed, use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more rows than one task should process.
ROWS_PER_TASK = 2_000_000
# A key with a smaller share of the rows than one in this many is never hot.
MOST_HOT_KEYS = 10_000


def hot_share(rows: DataFrame) -> Column:
    """The number of rows that a hot key of ``rows`` exceeds, as a scalar subquery."""
    return rows.select((F.count(F.lit(1)) / MOST_HOT_KEYS).alias("_share")).scalar()


def hot_keys(key: Column, source: DataFrame, min_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with at least ``min_rows`` rows and more than their ``hot_share``.

    Returns (hot_key, hot_rows). Counting is a partial aggregation, so even the hottest
    key costs one combined row per input partition in the shuffle.
    """
    return (source.select(key.alias("hot_key")).where(F.col("hot_key").isNotNull())
            .groupBy("hot_key").agg(F.count(F.lit(1)).alias("hot_rows"))
            .where((F.col("hot_rows") >= min_rows) & (F.col("hot_rows") > hot_share(source))))


def salted_inner_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                      big_row_id: list[str], hot: DataFrame,
                      rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner equi-join ``big.big_key == small.small_key`` with hot keys split.

    ``big_row_id`` names columns that identify a row of ``big``; their hash picks the
    salt, so a row always gets the same salt when a task is retried. Null keys never
    match, as in a plain inner join. Column names of the two sides must not overlap.
    """
    splits = (hot.select(F.col("hot_key").alias("_hk"),
                         F.greatest(F.lit(1), F.ceil(F.col("hot_rows") / rows_per_task)).cast("int")
                         .alias("_splits")))
    splits_b = F.broadcast(splits)
    big_s = (big.join(splits_b, big[big_key] == splits_b["_hk"], "left")
             .withColumn("_salt", F.when(F.col("_splits").isNull(), F.lit(0))
                         .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in big_row_id]), F.col("_splits"))))
             .drop("_hk", "_splits"))
    small_s = (small.join(splits_b, small[small_key] == splits_b["_hk"], "left")
               .withColumn("_salt_r", F.explode(F.when(F.col("_splits").isNull(), F.array(F.lit(0)))
                                                .otherwise(F.sequence(F.lit(0), F.col("_splits") - 1))))
               .drop("_hk", "_splits"))
    joined = big_s.join(small_s, (big_s[big_key] == small_s[small_key]) & (big_s["_salt"] == small_s["_salt_r"]),
                        "inner")
    return joined.drop("_salt", "_salt_r")
