"""Jobs about the topics themselves: volumes, partitions, offset gaps, replays,
envelope shapes and the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.functions.json import is_json_object
from riskstream.functions.text import is_padded_base64, strict_base64_text, utf8_text
from riskstream.functions.time import utc_date, utc_hour
from riskstream.operators.dedup import copy_groups
from riskstream.operators.records import change_envelopes
from riskstream.plans.duckdb_views import CHANGES
from riskstream.sources.topics import read_change_topic, read_risk_topic


def _both_topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_risk_topic(spark, folder).unionByName(read_change_topic(spark, folder))


def hourly_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and UTC hour: records, null bodies and body bytes."""
    recs = _both_topics(spark, folder)
    return recs.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"))


def partition_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset range, time range, null keys and bodies."""
    recs = _both_topics(spark, folder)
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between neighbouring offsets present in each topic partition.

    Offsets are range-partitioned, not grouped by partition, so a busy topic
    partition is spread over many tasks; the neighbour across a task boundary is
    found by a ``lead`` over per-range extremes (one row per range).
    """
    offs = _both_topics(spark, folder).select("topic", "partition", "offset").distinct()
    w = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    bucketed = offs.withColumn("_bucket", F.floor(F.col("offset") / F.lit(1 << 20)))
    inner = bucketed.select("topic", "partition", "_bucket", F.col("offset").alias("after_offset"),
                            F.lead("offset").over(w).alias("before_offset"))
    # Bucket boundaries: last offset of a bucket and first offset of the next bucket.
    ends = bucketed.groupBy("topic", "partition", "_bucket").agg(F.min("offset").alias("lo"),
                                                                 F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("_bucket")
    cross = ends.select("topic", "partition", F.col("hi").alias("after_offset"),
                        F.lead("lo").over(wb).alias("before_offset"))
    pairs = inner.where(F.col("before_offset").isNotNull()).select(
        "topic", "partition", "after_offset", "before_offset").unionByName(
        cross.where(F.col("before_offset").isNotNull()))
    return (pairs.withColumn("missing", F.col("before_offset") - F.col("after_offset") - 1)
            .where(F.col("missing") > 0))


def risk_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Risk records with producer retries removed: the first copy of each byte-equal
    (key, value) group and how many copies it had."""
    return copy_groups(read_risk_topic(spark, folder)).drop("topic")


def change_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Change records with replayed envelopes removed, first copy kept."""
    return copy_groups(read_change_topic(spark, folder)).drop("topic")


def change_envelope_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Change records by decoded store key and envelope shape: how much of the feed
    carries a decodable customer document."""
    recs = read_change_topic(spark, folder)
    text = utf8_text(F.col("value"))
    env = change_envelopes(recs.select("value", is_json_object(text).alias("_object")), keep=("_object",))
    entries = F.col("zSetEntries")
    first = F.get(entries, 0)
    shape = (F.when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("not_json"))
             .when(entries.isNull(), F.lit("no_entries"))
             .when(F.size(entries) == 0, F.lit("empty"))
             .when(first.isNull() | first.getField("element").isNull(), F.lit("null_first"))
             .when(~is_padded_base64(first.getField("element")), F.lit("bad_base64"))
             .otherwise(F.lit("decoded")))
    store_key = F.when(F.col("_object"), strict_base64_text(F.col("key")))
    return env.groupBy(store_key.alias("store_key"), shape.alias("shape")).agg(F.count(F.lit(1)).alias("records"))


def parse_change_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change record's typed envelope fields with its position; ``key`` stays
    base64 text and the array keeps entry order and null entries."""
    return change_envelopes(read_change_topic(spark, folder), keep=("partition", "offset")).select(
        "partition", "offset", "key", "existType", "ch", "incr", "zSetEntries")


def archive_rows(records: DataFrame) -> DataFrame:
    """Topic records unchanged, with ``day``, the UTC date of the record timestamp."""
    return records.select("topic", "partition", "offset", "key", "value", "timestamp",
                          utc_date(F.col("timestamp")).alias("day"))


def raw_topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics' raw records with their UTC day, one row per record identity."""
    recs = archive_rows(_both_topics(spark, folder))
    return recs.dropDuplicates(["topic", "partition", "offset"])


# ---------------------------------------------------------------- DuckDB check SQL

_BOTH = """
WITH recs AS (
  SELECT topic, "partition", "offset", "key", "value", timezone('UTC', "timestamp") AS ts FROM risk_topic
  UNION ALL
  SELECT topic, "partition", "offset", "key", "value", timezone('UTC', "timestamp") AS ts FROM change_topic)
"""

HOURLY_TOPIC_VOLUME_SQL = _BOTH + """
SELECT topic, date_trunc('hour', ts) AS hour, count(*) AS records, count(*) FILTER (WHERE "value" IS NULL)
       AS null_values, coalesce(sum(octet_length("value")), 0) AS value_bytes
FROM recs GROUP BY 1, 2"""

PARTITION_VOLUME_SQL = _BOTH + """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min(ts) AS first_timestamp, max(ts) AS last_timestamp, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values
FROM recs GROUP BY 1, 2"""

OFFSET_GAPS_SQL = _BOTH + """
SELECT topic, "partition", after_offset, before_offset, before_offset - after_offset - 1 AS missing
FROM (SELECT topic, "partition", "offset" AS after_offset,
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS before_offset
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM recs))
WHERE before_offset - after_offset > 1"""

_COPIES = """
SELECT "partition", "offset", ts AS "timestamp", "key", "value", copies
FROM (SELECT *, row_number() OVER (PARTITION BY "key", "value" ORDER BY ts, "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY "key", "value") AS copies
      FROM (SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, "key", "value" FROM {table}))
WHERE rn = 1"""

RISK_REPLAY_DEDUP_SQL = _COPIES.format(table="risk_topic")

CHANGE_REPLAY_DEDUP_SQL = _COPIES.format(table="change_topic")

CHANGE_ENVELOPE_SHAPES_SQL = CHANGES + """
SELECT CASE WHEN is_object THEN store_key END AS store_key,
  CASE WHEN NOT is_object THEN 'not_json'
       WHEN entries IS NULL THEN 'no_entries'
       WHEN json_array_length(entries) = 0 THEN 'empty'
       WHEN json_type(e0) = 'NULL' OR element IS NULL THEN 'null_first'
       WHEN doc_text IS NULL THEN 'bad_base64'
       ELSE 'decoded' END AS shape,
  count(*) AS records
FROM change_docs GROUP BY 1, 2"""

PARSE_CHANGE_ENVELOPES_SQL = CHANGES + """
SELECT "partition", "offset", env_key AS "key",
  CASE WHEN json_type(j, '$.existType') = 'VARCHAR' THEN json_extract_string(j, '$.existType') END AS existType,
  CASE WHEN json_type(j, '$.ch') = 'BOOLEAN' THEN CAST(json_extract(j, '$.ch') AS BOOLEAN) END AS ch,
  CASE WHEN json_type(j, '$.incr') = 'BOOLEAN' THEN CAST(json_extract(j, '$.incr') AS BOOLEAN) END AS incr,
  CASE WHEN entries IS NOT NULL THEN list_transform(CAST(entries AS JSON[]), lambda e: CASE WHEN json_type(e) = 'OBJECT'
    THEN {'element': CASE WHEN json_type(e, '$.element') = 'VARCHAR' THEN json_extract_string(e, '$.element') END,
          'score': CASE WHEN json_type(e, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                        THEN CAST(json_extract_string(e, '$.score') AS FLOAT) END} END) END AS zSetEntries
FROM envelopes"""

RAW_TOPIC_ARCHIVE_SQL = _BOTH + """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "value", ts AS "timestamp",
       CAST(ts AS DATE) AS day
FROM recs"""
