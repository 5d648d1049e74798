"""Batch forms of the event-time streaming jobs: tumbling windows, watermarked counts
and de-duplication with bounded memory.

Each gives, over a table, the rows its streaming counterpart in
:mod:`riskstream.streaming.pipelines` produces once all input has been processed.
The watermark rules are evaluated per record in arrival order with an ordered scan,
so no record-level data is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.time import iso_instant, utc_midnight
from riskstream.operators.ordered import ordered_scan
from riskstream.operators.records import risk_events
from riskstream.plans.duckdb_views import RISK
from riskstream.sources.topics import read_risk_topic

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
# A scan over one whole topic has a single key, so it is cut into slices of this many
# records; the per-slice summaries (records / slice size rows) meet in one task.
TOPIC_ROWS_PER_SLICE = 100_000


def event_time_column(text: Column | None = None, day: Column | None = None) -> Column:
    """The instant a risk event describes: its riskDate as a full ISO instant, or the
    start (UTC) of its riskDate when only a date is readable; else null. Takes the
    raw riskDate text and the parsed date (columns of :func:`risk_events` with
    ``with_date_text``)."""
    text = text if text is not None else F.col("risk_date_text")
    day = day if day is not None else F.col("riskDate")
    return F.coalesce(iso_instant(text), utc_midnight(day))


def risk_event_times(records: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns of risk records with ``event_time`` (see :func:`event_time_column`)."""
    ev = risk_events(records, keep=keep, with_date_text=True)
    return ev.select(*keep, event_time_column().alias("event_time"))


def hourly_window_rows(records: DataFrame) -> DataFrame:
    """Records, scores and distinct customers per one-hour window of record time."""
    ev = risk_events(records)
    agg = ev.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count("score").alias("scored"), F.avg("score").alias("avg_score"),
        F.countDistinct("customer").alias("customers"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records", "scored", "avg_score", "customers")


def hourly_risk_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Risk records per tumbling UTC hour of record time: counts, mean score and
    distinct customers (the final output of the windowed stream)."""
    return hourly_window_rows(read_risk_topic(spark, folder))


def watermarked_window_counts(spark: SparkSession, folder: str, window: str = "1 hour",
                              lateness_hours: int = 2) -> DataFrame:
    """Risk records per event-time window, dropping records that arrive more than
    ``lateness_hours`` behind the largest event time seen before them.

    Arrival order is the record order; the running maximum of event time over it is
    computed by an ordered scan keyed by topic, which slices the topic by time so the
    whole topic is never sorted in one task. This is the watermark taken record by
    record, the finest a stream can apply; a micro-batch stream
    (:func:`riskstream.streaming.pipelines.watermarked_counts_stream`) advances it
    once per batch and drops by the previous batch's value, so it drops no more.
    """
    records = read_risk_topic(spark, folder)
    ev = risk_event_times(records, ("topic", "partition", "offset", "timestamp"))
    ev = ev.where(F.col("event_time").isNotNull()).withColumn("event_us", F.unix_micros("event_time"))
    scanned = ordered_scan(ev, "topic", ARRIVAL_ORDER, running_max=("event_us",),
                           rows_per_slice=TOPIC_ROWS_PER_SLICE)
    late = F.col("event_us") < F.col("max_event_us") - F.lit(lateness_hours * 3_600_000_000)
    flagged = scanned.select("event_time", late.alias("late"))
    agg = flagged.groupBy(F.window("event_time", window).alias("w")).agg(
        F.count(F.when(~F.col("late"), 1)).alias("records"), F.count(F.when(F.col("late"), 1)).alias("dropped_late"))
    return agg.where(F.col("records") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "dropped_late")


def streaming_dedup_within_watermark(spark: SparkSession, folder: str, bound_minutes: int = 10) -> DataFrame:
    """Risk records with repeats removed, where a body is remembered only for
    ``bound_minutes`` after it was last seen: a record is dropped when a byte-equal
    (key, value) copy arrived at most that long before it."""
    records = read_risk_topic(spark, folder).withColumn("_body", F.struct("key", "value"))
    scanned = ordered_scan(records, "_body", ARRIVAL_ORDER, previous=("timestamp",))
    gap = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    keep = F.col("prev_timestamp").isNull() | (gap > F.lit(bound_minutes * 60_000_000))
    return scanned.where(keep).select("partition", "offset", "timestamp", "key", "value")


# ---------------------------------------------------------------- DuckDB check SQL

HOURLY_RISK_WINDOWS_SQL = RISK + """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS records, count(score) AS scored, avg(score) AS avg_score, count(DISTINCT customer) AS customers
FROM risk GROUP BY 1, 2"""

WATERMARKED_WINDOW_COUNTS_SQL = RISK + """
, timed AS (
  SELECT "partition", "offset", ts,
    coalesce(CASE WHEN regexp_full_match(risk_date_text,
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
                  THEN CAST(replace(replace(risk_date_text, 'T', ' '), 'Z', '') AS TIMESTAMP) END,
             CAST(riskDate AS TIMESTAMP)) AS event_time
  FROM risk),
flagged AS (
  SELECT event_time, event_time < max(event_time) OVER (ORDER BY ts, "partition", "offset"
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                  - INTERVAL 2 HOUR AS late
  FROM timed WHERE event_time IS NOT NULL)
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE NOT late) AS records, count(*) FILTER (WHERE late) AS dropped_late
FROM flagged GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT late) > 0"""

STREAMING_DEDUP_WITHIN_WATERMARK_SQL = """
SELECT "partition", "offset", ts AS "timestamp", "key", "value"
FROM (SELECT *, lag(ts) OVER (PARTITION BY "key", "value" ORDER BY ts, "partition", "offset") AS prev_ts
      FROM (SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, "key", "value" FROM risk_topic))
WHERE prev_ts IS NULL OR ts - prev_ts > INTERVAL 10 MINUTE"""
