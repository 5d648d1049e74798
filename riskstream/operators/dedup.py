"""Removing repeated topic records (producer retries, replayed envelopes)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.operators.records import record_order_key


def copy_groups(records: DataFrame) -> DataFrame:
    """One row per group of byte-equal (key, value) records, null equal to null: the
    earliest copy in (timestamp, partition, offset) order and ``copies``.

    ``min_by`` and ``count`` aggregate map-side, so a body repeated a million times
    crosses the shuffle once per input partition.
    """
    first = F.min_by(F.struct("partition", "offset", "timestamp", "topic"), record_order_key())
    agg = records.groupBy("key", "value").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select(F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
                      F.col("f.timestamp").alias("timestamp"), "key", "value", "copies",
                      F.col("f.topic").alias("topic"))


def first_copies(records: DataFrame) -> DataFrame:
    """The records kept after removing copies, in the topic record layout."""
    return copy_groups(records).select("key", "value", "topic", "partition", "offset", "timestamp",
                                       F.lit(0).alias("timestampType"))
