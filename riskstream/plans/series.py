"""Per-customer score jobs: statistics, rankings, latest and first scores, and the
order-dependent series (deltas, running averages, streaks, sessions, smoothing).

Order-dependent jobs walk each customer's scored records in (timestamp, partition,
offset) order with :func:`riskstream.operators.ordered.ordered_scan`, which splits a
heavy customer into time slices instead of sorting all its records in one task.
Aggregate-only jobs use partial aggregations (``max_by``, ``min_by``, sums), which
combine map-side and are insensitive to skew.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.functions.time import MICROS_PER_DAY, utc_date
from riskstream.operators.ordered import gap_sessions, hot_slice_stats, ordered_scan
from riskstream.operators.records import record_order_key, risk_events
from riskstream.plans.duckdb_views import RISK
from riskstream.sources.topics import read_risk_topic

ORDER = ["timestamp", "partition", "offset"]


def scored_records(records: DataFrame) -> DataFrame:
    """Parsed risk records with a customer and a score."""
    ev = risk_events(records)
    return ev.where(F.col("customer").isNotNull() & F.col("score").isNotNull())


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return scored_records(read_risk_topic(spark, folder))


def risk_hot_slices(records: DataFrame) -> DataFrame:
    """Hot-customer slicing plan from the risk topic's message key (the e-mail bytes)
    and record time: two narrow columns, no JSON decoding."""
    return hot_slice_stats(records, F.col("key").cast("string"), F.unix_micros("timestamp").cast("double"))


def risk_hot_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-customer slicing plan of the risk topic."""
    return risk_hot_slices(read_risk_topic(spark, folder, spread=False))


def _scan_scored(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """Scored records walked per customer in record order (see ``ordered_scan``)."""
    return ordered_scan(_scored(spark, folder), "customer", ORDER, hot=risk_hot_plan(spark, folder), **kwargs)


# ---------------------------------------------------------------- statistics

def customer_stats_rows(records: DataFrame) -> DataFrame:
    """Per customer: records, scored, mean, sample standard deviation, extremes."""
    ev = risk_events(records, keep=()).where(F.col("customer").isNotNull())
    return ev.groupBy("customer").agg(
        F.count(F.lit(1)).alias("records"), F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"), F.stddev_samp("score").alias("stddev_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def risk_stats_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, mean, spread and extremes of each customer's risk scores."""
    return customer_stats_rows(read_risk_topic(spark, folder))


def top_riskiest_customers(spark: SparkSession, folder: str, min_scored: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest average score among those with at least
    ``min_scored`` scores; ties broken by customer in code-point order.

    ``orderBy().limit(k)`` plans as a top-k: each partition keeps its best ``k`` rows,
    so only ``k`` rows per partition reach the final task.
    """
    stats = customer_stats_rows(read_risk_topic(spark, folder)).where(F.col("scored") >= min_scored)
    top = stats.orderBy(F.desc("avg_score"), F.asc("customer")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("avg_score"), F.asc("customer")))
    return top.select(rank.cast("int").alias("rank"), "customer", "avg_score", "scored")


def latest_score_rows(records: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("score", "riskDate", "timestamp"), record_order_key())
    agg = scored_records(records).groupBy("customer").agg(last.alias("l"), F.count(F.lit(1)).alias("scored"))
    return agg.select("customer", "l.score", "l.riskDate", F.col("l.timestamp").alias("at"), "scored")


def latest_score_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most recent score, its risk date and time, and how many scores."""
    return latest_score_rows(read_risk_topic(spark, folder))


def first_last_score_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first and latest score and the change between them."""
    rec = F.struct("score", "timestamp")
    agg = _scored(spark, folder).groupBy("customer").agg(
        F.min_by(rec, record_order_key()).alias("f"), F.max_by(rec, record_order_key()).alias("l"))
    return agg.select("customer", F.col("f.score").alias("first_score"), F.col("l.score").alias("last_score"),
                      (F.col("l.score").cast("double") - F.col("f.score").cast("double")).alias("change"),
                      F.col("f.timestamp").alias("first_at"), F.col("l.timestamp").alias("last_at"))


def customer_score_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's scores as one time-ordered array of (at, score) points."""
    pts = F.array_sort(F.collect_list(F.struct("timestamp", "partition", "offset", "score")))
    agg = _scored(spark, folder).groupBy("customer").agg(pts.alias("p"))
    points = F.transform("p", lambda x: F.struct(x["timestamp"].alias("at"), x["score"].alias("score")))
    return agg.select("customer", points.alias("points"), F.size("p").cast("bigint").alias("n"))


def customer_daily_score_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's scores per UTC day of record time as one ordered array of
    (at, score) points. Unlike one array per customer, each array holds one day of a
    customer's activity, so a customer owning a large share of the topic is spread
    over as many rows (and tasks) as it has days."""
    rows = _scored(spark, folder).withColumn("day", utc_date(F.col("timestamp")))
    pts = F.array_sort(F.collect_list(F.struct("timestamp", "partition", "offset", "score")))
    agg = rows.groupBy("customer", "day").agg(pts.alias("p"))
    points = F.transform("p", lambda x: F.struct(x["timestamp"].alias("at"), x["score"].alias("score")))
    return agg.select("customer", "day", points.alias("points"), F.size("p").cast("bigint").alias("n"))


# ---------------------------------------------------------------- ordered series

def score_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Each score with the same customer's previous score and the change from it."""
    scanned = _scan_scored(spark, folder, previous=("score",))
    return scanned.select("partition", "offset", "customer", "score", F.col("prev_score").alias("previous_score"),
                          (F.col("score").cast("double") - F.col("prev_score").cast("double")).alias("delta"))


def running_avg_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's cumulative average score after every new score."""
    rows = _scored(spark, folder).withColumn("score_d", F.col("score").cast("double"))
    scanned = ordered_scan(rows, "customer", ORDER, running_sums=("score_d",), hot=risk_hot_plan(spark, folder))
    return scanned.select("partition", "offset", "customer", "score", F.col("seq").cast("bigint").alias("seq"),
                          (F.col("run_score_d") / F.col("seq")).alias("running_avg"))


def high_risk_streaks(spark: SparkSession, folder: str, threshold: float = 10.0, min_length: int = 3) -> DataFrame:
    """Runs of at least ``min_length`` consecutive scores >= ``threshold`` per customer.

    Gaps and islands: within a run, position minus the running count of high scores
    is constant, so it names the run; runs are then plain grouped aggregates.
    """
    rows = _scored(spark, folder).withColumn("high", (F.col("score") >= threshold).cast("long"))
    scanned = ordered_scan(rows, "customer", ORDER, running_sums=("high",), hot=risk_hot_plan(spark, folder))
    runs = scanned.where(F.col("high") == 1).withColumn("run_id", F.col("seq") - F.col("run_high"))
    first = F.min_by(F.struct("partition", "offset", "timestamp"), record_order_key())
    agg = runs.groupBy("customer", "run_id").agg(
        first.alias("s"), F.max("timestamp").alias("streak_end"),
        F.count(F.lit(1)).alias("length"), F.max("score").alias("max_score"))
    return agg.where(F.col("length") >= min_length).select(
        "customer", F.col("s.partition").alias("start_partition"), F.col("s.offset").alias("start_offset"),
        F.col("s.timestamp").alias("streak_start"), "streak_end", "length", "max_score")


def risk_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions: a customer's scores separated by more than ``gap_minutes``
    without a score start a new session. Each record gets its session's opening time
    in one ordered pass (:func:`riskstream.operators.ordered.gap_sessions`); sessions
    are then plain grouped aggregates."""
    rows = gap_sessions(_scored(spark, folder), "customer", ORDER, "timestamp", gap_minutes * 60 * 1_000_000,
                        hot=risk_hot_plan(spark, folder))
    return rows.groupBy("customer", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("records"),
        F.avg("score").alias("avg_score"), F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def ewma_risk_per_customer(spark: SparkSession, folder: str, alpha: float = 0.3) -> DataFrame:
    """Final exponentially weighted moving average of each customer's scores.

    The recurrence e1 = s1, ei = alpha*si + (1-alpha)*e(i-1) unrolls to a weighted
    sum: the i-th of n scores weighs alpha*(1-alpha)^(n-i), the first (1-alpha)^(n-1).
    With positions from an ordered scan the sum is a plain grouped aggregation.
    """
    scanned = _scan_scored(spark, folder)
    age = (F.col("key_rows") - F.col("seq")).cast("double")
    weight = F.pow(F.lit(1.0 - alpha), age) * F.when(F.col("seq") == 1, F.lit(1.0)).otherwise(F.lit(alpha))
    return scanned.groupBy("customer").agg(
        F.count(F.lit(1)).alias("scored"), F.sum(weight * F.col("score").cast("double")).alias("ewma"),
        F.max("timestamp").alias("last_at"))


def rolling_7day_avg(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per customer and risk date: that day's scores and the count and mean over the
    ``days`` days ending on it. Records are first reduced to one row per customer and
    date, so the window sorts at most one row per day of a customer's history."""
    ev = _scored(spark, folder).where(F.col("riskDate").isNotNull())
    daily = ev.groupBy("customer", "riskDate").agg(F.count(F.lit(1)).alias("day_scores"),
                                                   F.sum(F.col("score").cast("double")).alias("day_sum"))
    day_no = F.unix_date("riskDate")
    w = Window.partitionBy("customer").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("customer", "riskDate", "day_scores",
                        F.sum("day_scores").over(w).alias("rolling_scores"),
                        (F.sum("day_sum").over(w) / F.sum("day_scores").over(w)).alias("rolling_avg"))


def sliding_customer_risk_windows(spark: SparkSession, folder: str, length: str = "24 hours",
                                  slide: str = "6 hours") -> DataFrame:
    """Each customer's scores averaged over windows of ``length`` sliding by ``slide``
    (aligned to the epoch in UTC)."""
    ev = _scored(spark, folder)
    agg = ev.groupBy("customer", F.window("timestamp", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.avg("score").alias("avg_score"), F.max("score").alias("max_score"))
    return agg.select("customer", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records", "avg_score", "max_score")


# ---------------------------------------------------------------- models per customer

TREND_ORIGIN = datetime(2026, 1, 1, tzinfo=timezone.utc)


def score_trend_per_customer(spark: SparkSession, folder: str, min_records: int = 3) -> DataFrame:
    """Least-squares slope of score over time (per day) for each customer, from the
    algebraic aggregates covariance and variance, which combine map-side."""
    origin_us = int(TREND_ORIGIN.timestamp()) * 1_000_000
    ev = _scored(spark, folder).select(
        "customer", ((F.unix_micros("timestamp") - origin_us) / float(MICROS_PER_DAY)).alias("t"),
        F.col("score").cast("double").alias("y"))
    agg = ev.groupBy("customer").agg(F.count(F.lit(1)).alias("n"), F.covar_pop("t", "y").alias("cov"),
                                     F.var_pop("t").alias("var_t"), F.avg("t").alias("mt"), F.avg("y").alias("my"))
    slope = F.col("cov") / F.col("var_t")
    return agg.where((F.col("n") >= min_records) & (F.col("var_t") > 0)).select(
        "customer", "n", slope.alias("slope_per_day"), (F.col("my") - slope * F.col("mt")).alias("intercept"))


def score_anomalies(spark: SparkSession, folder: str, min_scored: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Scores more than ``z_limit`` sample standard deviations from the customer's mean.

    Per-customer statistics (one row each) are joined back to the records; adaptive
    execution splits a heavy customer's join partition (see
    :func:`riskstream.plans.enrichment.join_scores_to_documents`).
    """
    rows = _scored(spark, folder)
    stats = rows.groupBy("customer").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"),
                                         F.stddev_samp("score").alias("stddev"))
    stats = stats.where((F.col("n") >= min_scored) & (F.col("stddev") > 0)).withColumnRenamed("customer", "s_customer")
    joined = rows.join(stats, rows["customer"] == stats["s_customer"], "inner")
    z = (F.col("score") - F.col("mean")) / F.col("stddev")
    return joined.select("partition", "offset", "customer", "score", "mean", "stddev", z.alias("z")).where(
        F.abs(F.col("z")) > z_limit)


# ---------------------------------------------------------------- DuckDB check SQL

_SCORED = """
, scored AS (SELECT * FROM risk WHERE customer IS NOT NULL AND score IS NOT NULL)"""

RISK_STATS_PER_CUSTOMER_SQL = RISK + """
SELECT customer, count(*) AS records, count(score) AS scored, avg(score) AS avg_score,
       stddev_samp(score) AS stddev_score, min(score) AS min_score, max(score) AS max_score
FROM risk WHERE customer IS NOT NULL GROUP BY customer"""

TOP_RISKIEST_CUSTOMERS_SQL = RISK + """
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, customer) AS INTEGER) AS rank, customer, avg_score, scored
FROM (SELECT customer, avg(score) AS avg_score, count(score) AS scored
      FROM risk WHERE customer IS NOT NULL GROUP BY customer HAVING count(score) >= 5)
ORDER BY avg_score DESC, customer LIMIT 10"""

LATEST_SCORE_PER_CUSTOMER_SQL = RISK + _SCORED + """
SELECT customer, arg_max(score, (ts, "partition", "offset")) AS score,
       arg_max({'d': riskDate}, (ts, "partition", "offset")).d AS riskDate,
       max(ts) AS at, count(*) AS scored
FROM scored GROUP BY customer"""

FIRST_LAST_SCORE_PER_CUSTOMER_SQL = RISK + _SCORED + """
SELECT customer, first_score, last_score, CAST(last_score AS DOUBLE) - CAST(first_score AS DOUBLE) AS change,
       first_at, last_at
FROM (SELECT customer, arg_min(score, (ts, "partition", "offset")) AS first_score,
             arg_max(score, (ts, "partition", "offset")) AS last_score, min(ts) AS first_at, max(ts) AS last_at
      FROM scored GROUP BY customer)"""

CUSTOMER_SCORE_SERIES_SQL = RISK + _SCORED + """
SELECT customer, list({'at': ts, 'score': score} ORDER BY ts, "partition", "offset") AS points, count(*) AS n
FROM scored GROUP BY customer"""

SCORE_DELTAS_SQL = RISK + _SCORED + """
SELECT "partition", "offset", customer, score, lag(score) OVER w AS previous_score,
       CAST(score AS DOUBLE) - CAST(lag(score) OVER w AS DOUBLE) AS delta
FROM scored WINDOW w AS (PARTITION BY customer ORDER BY ts, "partition", "offset")"""

RUNNING_AVG_SCORE_SQL = RISK + _SCORED + """
SELECT "partition", "offset", customer, score, row_number() OVER w AS seq, avg(score) OVER w AS running_avg
FROM scored WINDOW w AS (PARTITION BY customer ORDER BY ts, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

HIGH_RISK_STREAKS_SQL = RISK + _SCORED + """
, marked AS (
  SELECT *, row_number() OVER w - sum(CASE WHEN score >= 10.0 THEN 1 ELSE 0 END) OVER w AS grp,
         score >= 10.0 AS high
  FROM scored WINDOW w AS (PARTITION BY customer ORDER BY ts, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT customer, arg_min("partition", (ts, "partition", "offset")) AS start_partition,
       arg_min("offset", (ts, "partition", "offset")) AS start_offset,
       min(ts) AS streak_start, max(ts) AS streak_end, count(*) AS length, max(score) AS max_score
FROM marked WHERE high GROUP BY customer, grp HAVING count(*) >= 3"""

RISK_SESSIONS_SQL = RISK + _SCORED + """
, gaps AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM scored WINDOW w AS (PARTITION BY customer ORDER BY ts, "partition", "offset")),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY customer ORDER BY ts, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM gaps)
SELECT customer, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score
FROM numbered GROUP BY customer, session_no"""

ROLLING_7DAY_AVG_SQL = RISK + _SCORED + """
, daily AS (
  SELECT customer, riskDate, count(*) AS day_scores, sum(score) AS day_sum
  FROM scored WHERE riskDate IS NOT NULL GROUP BY customer, riskDate)
SELECT d.customer, d.riskDate, d.day_scores, sum(o.day_scores) AS rolling_scores,
       sum(o.day_sum) / sum(o.day_scores) AS rolling_avg
FROM daily d JOIN daily o ON o.customer = d.customer AND o.riskDate BETWEEN d.riskDate - 6 AND d.riskDate
GROUP BY d.customer, d.riskDate, d.day_scores"""

SLIDING_CUSTOMER_RISK_WINDOWS_SQL = RISK + _SCORED + """
, placed AS (
  SELECT customer, score,
         make_timestamp(((epoch_us(ts) // 21600000000) - k) * 21600000000) AS window_start
  FROM scored, range(0, 4) AS t(k))
SELECT customer, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS records,
       avg(score) AS avg_score, max(score) AS max_score
FROM placed GROUP BY customer, window_start"""

SCORE_TREND_PER_CUSTOMER_SQL = RISK + _SCORED + """
SELECT customer, count(*) AS n, regr_slope(score, t) AS slope_per_day, regr_intercept(score, t) AS intercept
FROM (SELECT customer, score, (epoch_us(ts) - epoch_us(TIMESTAMP '2026-01-01 00:00:00')) / 86400e6 AS t
      FROM scored)
GROUP BY customer HAVING count(*) >= 3 AND var_pop(t) > 0"""

SCORE_ANOMALIES_SQL = RISK + _SCORED + """
, stats AS (SELECT customer, avg(score) AS mean, stddev_samp(score) AS stddev, count(*) AS n
            FROM scored GROUP BY customer)
SELECT s."partition", s."offset", s.customer, s.score, t.mean, t.stddev, (s.score - t.mean) / t.stddev AS z
FROM scored s JOIN stats t ON s.customer = t.customer
WHERE t.n >= 10 AND t.stddev > 0 AND abs(s.score - t.mean) > 3 * t.stddev"""

CUSTOMER_DAILY_SCORE_SERIES_SQL = RISK + _SCORED + """
SELECT customer, CAST(ts AS DATE) AS day, list({'at': ts, 'score': score} ORDER BY ts, "partition", "offset") AS points,
       count(*) AS n
FROM scored GROUP BY customer, CAST(ts AS DATE)"""

EWMA_RISK_PER_CUSTOMER_SQL = "WITH RECURSIVE " + RISK[len("WITH "):] + _SCORED + """
, seqd AS (SELECT customer, score, ts,
                  row_number() OVER (PARTITION BY customer ORDER BY ts, "partition", "offset") AS seq
           FROM scored),
ewma(customer, seq, e) AS (
  SELECT customer, seq, CAST(score AS DOUBLE) FROM seqd WHERE seq = 1
  UNION ALL
  SELECT s.customer, s.seq, 0.3 * CAST(s.score AS DOUBLE) + 0.7 * w.e FROM ewma w JOIN seqd s ON s.customer = w.customer
                                                          AND s.seq = w.seq + 1)
SELECT l.customer, l.n AS scored, w.e AS ewma, l.last_at
FROM (SELECT customer, count(*) AS n, max(ts) AS last_at FROM seqd GROUP BY customer) l
JOIN ewma w ON w.customer = l.customer AND w.seq = l.n"""
