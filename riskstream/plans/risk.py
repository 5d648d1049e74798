"""Jobs over the risk topic alone: display, parsing, validation, field quality and the
per-date and per-hour aggregates.

Each public job takes ``(spark, folder)``, where ``folder`` holds the landed topic
tables, and returns a DataFrame. The ``*_rows`` helpers take DataFrames and are what
the streaming jobs reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.json import field_names, is_json_object
from riskstream.functions.text import utf8_text
from riskstream.functions.time import iso_instant, seconds_between, utc_date, utc_hour
from riskstream.operators.records import risk_events
from riskstream.operators.sketches import heavy_hitters
from riskstream.plans.duckdb_views import RISK
from riskstream.sources.topics import read_risk_topic


# ---------------------------------------------------------------- display and parsing

def risk_score_rows(records: DataFrame) -> DataFrame:
    """Customer e-mail and score of every risk record, nothing dropped or normalised."""
    return risk_events(records, keep=()).select("customer", "score")


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every risk-topic record as (customer, score); unparsable records give two nulls."""
    return risk_score_rows(read_risk_topic(spark, folder))


def parse_risk_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every risk record parsed, with its partition, offset and record timestamp."""
    return risk_events(read_risk_topic(spark, folder)).select(
        "partition", "offset", "timestamp", "customer", "score", "riskDate")


def _start_offset_filter(start_offsets: dict[int, int]):
    cond = None
    for part, start in sorted(start_offsets.items()):
        term = (F.col("partition") == int(part)) & (F.col("offset") >= int(start))
        cond = term if cond is None else cond | term
    listed = F.col("partition").isin([int(p) for p in start_offsets])
    return ~listed if cond is None else (cond | ~listed)


def risk_rows_from_offsets(records: DataFrame, start_offsets: dict[int, int]) -> DataFrame:
    """Risk records at or after the start offset of their partition, parsed.

    The offset condition is a plain column predicate, so Parquet row groups wholly
    before a start offset are skipped at the scan.
    """
    kept = records.where(_start_offset_filter(start_offsets)) if start_offsets else records
    return risk_events(kept, keep=("partition", "offset")).select("partition", "offset", "customer", "score")


def check_partitions(records: DataFrame, start_offsets: dict[int, int]) -> None:
    """Fail clearly when a start offset names a partition the topic does not have."""
    if not start_offsets:
        return
    wanted = sorted(int(p) for p in start_offsets)
    present = {r[0] for r in records.where(F.col("partition").isin(wanted))
               .select("partition").distinct().collect()}
    unknown = [p for p in wanted if p not in present]
    if unknown:
        raise ValueError(f"start offsets name partitions unknown to the topic: {unknown}")


def risk_scores_from_offsets(spark: SparkSession, folder: str,
                             start_offsets: dict[int, int] | None = None) -> DataFrame:
    """Re-run the risk job from per-partition start offsets; unlisted partitions start
    at their earliest record. With no offsets given every record is processed."""
    records = read_risk_topic(spark, folder)
    start_offsets = start_offsets or {}
    check_partitions(records, start_offsets)
    return risk_rows_from_offsets(records, start_offsets)


def starting_offsets_json(topic: str, start_offsets: dict[int, int], partitions: list[int]) -> str:
    """The Kafka source's ``startingOffsets`` JSON for per-partition starts; -2 means
    the earliest offset for partitions without a start."""
    import json
    unknown = sorted(set(start_offsets) - set(partitions))
    if unknown:
        raise ValueError(f"start offsets name partitions unknown to topic {topic}: {unknown}")
    return json.dumps({topic: {str(p): int(start_offsets.get(p, -2)) for p in sorted(partitions)}})


def late_risk_events(spark: SparkSession, folder: str, min_days_late: int = 1) -> DataFrame:
    """Risk events that reached the topic at least ``min_days_late`` days after their
    risk date (arrival date is the record timestamp's UTC date)."""
    ev = risk_events(read_risk_topic(spark, folder))
    out = ev.where(F.col("riskDate").isNotNull()).select(
        "partition", "offset", "customer", "score", "riskDate",
        utc_date(F.col("timestamp")).alias("arrival_date"))
    out = out.withColumn("days_late", F.datediff("arrival_date", "riskDate"))
    return out.where(F.col("days_late") >= min_days_late)


# ---------------------------------------------------------------- validation and quality

def validate_risk_rows(records: DataFrame) -> DataFrame:
    """Each record with ``reason``: the first failed check, or null for a clean record.

    Checks in order: body is a JSON object; customer non-empty; score a number;
    riskDate a readable date. Nothing fails the job.
    """
    parsed = risk_events(records, keep=("partition", "offset", "timestamp", "key", "value"))
    with_flags = parsed.select(
        "partition", "offset", "timestamp", "key", "value", "customer", "score", "riskDate",
        utf8_text(F.col("value")).alias("body"),
        is_json_object(utf8_text(F.col("value"))).alias("_object"))
    reason = (F.when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("not_json"))
              .when(F.col("customer").isNull() | (F.col("customer") == ""), F.lit("no_customer"))
              .when(F.col("score").isNull(), F.lit("bad_score"))
              .when(F.col("riskDate").isNull(), F.lit("bad_date")))
    return with_flags.withColumn("reason", reason).drop("_object")


def risk_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Risk records failing validation, with the first reason they fail."""
    checked = validate_risk_rows(read_risk_topic(spark, folder))
    return checked.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "body", "reason")


def risk_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How many risk records lack a usable body, customer, score or risk date.

    One pass computes all four counts; ``stack`` turns the single row into four.
    """
    records = read_risk_topic(spark, folder)
    text = utf8_text(F.col("value"))
    ev = risk_events(records.select("value", is_json_object(text).alias("_object")), keep=("_object",))
    counts = ev.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(~F.coalesce(F.col("_object"), F.lit(False)), 1).otherwise(0)).alias("n_value"),
        F.sum(F.when(F.col("customer").isNull(), 1).otherwise(0)).alias("n_customer"),
        F.sum(F.when(F.col("score").isNull(), 1).otherwise(0)).alias("n_score"),
        F.sum(F.when(F.col("riskDate").isNull(), 1).otherwise(0)).alias("n_riskDate"))
    return counts.select(
        "records",
        F.expr("stack(4, 'value', n_value, 'customer', n_customer, 'score', n_score, "
               "'riskDate', n_riskDate) as (field, nulls)")).select(
        "field", "records", F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"))


def risk_json_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Records per set of top-level JSON field names (schema drift); null for bodies
    that are not JSON objects."""
    records = read_risk_topic(spark, folder)
    return (records.select(field_names(utf8_text(F.col("value"))).alias("field_names"))
            .groupBy("field_names").agg(F.count(F.lit(1)).alias("records")))


# ---------------------------------------------------------------- aggregates

def ingest_lag_by_hour(spark: SparkSession, folder: str, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC hour of arrival: how long events with a full ISO instant as riskDate took
    to reach the topic (record timestamp minus that instant, in seconds)."""
    records = read_risk_topic(spark, folder)
    parsed = risk_events(records, keep=("timestamp",), with_date_text=True)
    ev = parsed.select("timestamp", iso_instant(F.col("risk_date_text")).alias("event_time")).where(
        F.col("event_time").isNotNull())
    lag = seconds_between(F.col("timestamp"), F.col("event_time"))
    return (ev.select(utc_hour(F.col("timestamp")).alias("hour"), lag.alias("lag"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("records"), F.avg("lag").alias("avg_lag"),
                                 F.max("lag").alias("max_lag"),
                                 F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_records")))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Records per unit-wide score bin, bin = floor(score)."""
    ev = risk_events(read_risk_topic(spark, folder), keep=())
    return (ev.where(F.col("score").isNotNull()).select(F.floor("score").cast("int").alias("bin"))
            .groupBy("bin").agg(F.count(F.lit(1)).alias("records")))


def daily_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per risk date: records, distinct customers and score statistics."""
    ev = risk_events(read_risk_topic(spark, folder), keep=())
    return (ev.where(F.col("riskDate").isNotNull()).groupBy("riskDate").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("customer").alias("customers"),
        F.avg("score").alias("avg_score"), F.min("score").alias("min_score"), F.max("score").alias("max_score")))


def approx_distinct_customers_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per risk date, estimated with HyperLogLog++ sketches that merge
    across partitions (a few KB of state per date, whatever the volume)."""
    ev = risk_events(read_risk_topic(spark, folder), keep=())
    return (ev.where(F.col("riskDate").isNotNull()).groupBy("riskDate")
            .agg(F.approx_count_distinct("customer", rsd).alias("customers_est")))


def hot_customers(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all risk-topic records (exact counts).

    The total is a scalar subquery, so no row-level data meets in one place.
    """
    records = read_risk_topic(spark, folder)
    total = records.select(F.count(F.lit(1))).scalar()
    ev = risk_events(records, keep=())
    counts = ev.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("records"))
    return (counts.select("customer", "records", (F.col("records") / total).alias("share"))
            .where(F.col("share") >= min_share))


def approx_heavy_hitters(spark: SparkSession, folder: str, min_share: float = 0.01,
                         counters: int = 2000) -> DataFrame:
    """Customers holding at least ``min_share`` of risk records, found in one pass with
    mergeable Misra-Gries summaries of ``counters`` entries per partition.

    Counts are underestimated by at most total/(counters+1); a customer is reported
    when its estimate reaches ``min_share`` minus that margin.
    """
    records = read_risk_topic(spark, folder)
    ev = risk_events(records, keep=())
    return heavy_hitters(ev.select("customer"), "customer", min_share=min_share, counters=counters).select(
        "customer", "est_records")


# ---------------------------------------------------------------- DuckDB check SQL

RISK_SCORES_SQL = RISK + "SELECT customer, score FROM risk"

PARSE_RISK_EVENTS_SQL = RISK + """
SELECT "partition", "offset", ts AS "timestamp", customer, score, riskDate FROM risk"""

RISK_SCORES_FROM_OFFSETS_SQL = RISK + """
SELECT "partition", "offset", customer, score FROM risk"""

LATE_RISK_EVENTS_SQL = RISK + """
SELECT "partition", "offset", customer, score, riskDate, CAST(ts AS DATE) AS arrival_date,
       CAST(CAST(ts AS DATE) - riskDate AS INTEGER) AS days_late
FROM risk WHERE riskDate IS NOT NULL AND CAST(ts AS DATE) - riskDate >= 1"""

RISK_RECORD_QUARANTINE_SQL = RISK + """
SELECT * FROM (
  SELECT "partition", "offset", ts AS "timestamp", body,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN customer IS NULL OR customer = '' THEN 'no_customer'
         WHEN score IS NULL THEN 'bad_score'
         WHEN riskDate IS NULL THEN 'bad_date' END AS reason
  FROM risk) WHERE reason IS NOT NULL"""

RISK_FIELD_QUALITY_SQL = RISK + """
SELECT 'value' AS field, count(*) AS records, count(*) FILTER (WHERE NOT is_object) AS nulls FROM risk
UNION ALL SELECT 'customer', count(*), count(*) FILTER (WHERE customer IS NULL) FROM risk
UNION ALL SELECT 'score', count(*), count(*) FILTER (WHERE score IS NULL) FROM risk
UNION ALL SELECT 'riskDate', count(*), count(*) FILTER (WHERE riskDate IS NULL) FROM risk"""

RISK_JSON_SHAPES_SQL = RISK + """
SELECT list_sort(list_distinct(json_keys(j))) AS field_names, count(*) AS records
FROM risk GROUP BY 1"""

INGEST_LAG_BY_HOUR_SQL = RISK + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS records, avg(lag) AS avg_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 3600) AS late_records
FROM (
  SELECT ts, (epoch_us(ts) - epoch_us(CAST(replace(replace(risk_date_text, 'T', ' '), 'Z', '') AS TIMESTAMP)))
             / 1e6 AS lag
  FROM risk
  WHERE regexp_full_match(risk_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z'))
GROUP BY 1"""

SCORE_HISTOGRAM_SQL = RISK + """
SELECT CAST(floor(score) AS INTEGER) AS bin, count(*) AS records FROM risk WHERE score IS NOT NULL GROUP BY 1"""

DAILY_RISK_SUMMARY_SQL = RISK + """
SELECT riskDate, count(*) AS records, count(DISTINCT customer) AS customers, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM risk WHERE riskDate IS NOT NULL GROUP BY riskDate"""

HOT_CUSTOMERS_SQL = RISK + """
SELECT customer, count(*) AS records, count(*) / (SELECT count(*) FROM risk_topic) AS share
FROM risk WHERE customer IS NOT NULL GROUP BY customer
HAVING count(*) / (SELECT count(*) FROM risk_topic) >= 0.01"""
