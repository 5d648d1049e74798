"""Reports over time: the state at the end of every day, retention by week, and a forecast."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.functions.time import MICROS_PER_DAY, utc_date
from riskstream.operators.records import record_order_key, risk_events
from riskstream.plans.duckdb_views import RISK
from riskstream.plans.series import scored_records
from riskstream.sources.topics import read_risk_topic


def customer_risk_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest score, number of scores and mean score at the end of every UTC day,
    from the first scored record to the last day of the topic. Days without a score carry the
    state on; later days never change earlier ones.

    Records are first reduced to one row per customer and day. A window then adds up at most
    one row per day of a customer's history, and each row is repeated up to the next one.
    """
    records = read_risk_topic(spark, folder)
    day = utc_date(F.col("timestamp"))
    daily = scored_records(records).groupBy("customer", day.alias("day")).agg(
        F.max_by(F.struct("score", "timestamp"), record_order_key()).alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("double")).alias("total"))
    days = Window.partitionBy("customer").orderBy("day")
    last_day = read_risk_topic(spark, folder, spread=False).select(F.max(day)).scalar()
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), last_day)
    state = daily.select("customer", "day", until.alias("until"), "last", F.sum("n").over(days).alias("scored"),
                         F.sum("total").over(days).alias("total"))
    return state.select("customer", F.explode(F.sequence("day", "until")).alias("day"), "last.score",
                        F.col("last.timestamp").alias("at"), "scored", (F.col("total") / F.col("scored")).alias("avg_score"))


def weekly_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each cohort, the week (from Monday, UTC) of their first record, have
    records in each later week. A customer counts once a week, with or without scores."""
    number = F.unix_date(utc_date(F.col("timestamp")))
    monday = F.date_from_unix_date((number - F.pmod(number + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    weeks = (risk_events(read_risk_topic(spark, folder), keep=("timestamp",)).where("customer is not null")
             .select("customer", monday.alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("customer"))
    counts = (weeks.select("week", first.alias("cohort_week"))
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active")))
    size = F.first("active").over(Window.partitionBy("cohort_week").orderBy("week_number"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "week_number", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("share"))


# ---------------------------------------------------------------- forecast

CUTOFF = datetime(2026, 2, 22, tzinfo=timezone.utc)
WEEK = 7 * MICROS_PER_DAY


def _history(upto: int) -> list:
    """Aggregates of a customer's scores before a time (epoch microseconds): their number and
    mean, the last one, and the mean of the week after."""
    at, score = F.unix_micros("timestamp"), F.col("score").cast("double")
    before = at < upto
    return [F.count(F.when(before, 1)).alias("n"), F.avg(F.when(before, score)).alias("mean"),
            F.max_by(F.when(before, score), F.when(before, record_order_key())).alias("last"),
            F.avg(F.when((at >= upto) & (at < upto + WEEK), score)).alias("next")]


# What the forecast adds to the customer's mean, each times a learned factor. The first two draw
# the mean of few scores towards a level that all customers share.
TERMS = {"level": "1 / (n + 1)", "pull": "mean / (n + 1)", "last": "last - mean"}


def fit_forecast(history: DataFrame, prior: float = 50.0) -> list[float]:
    """Factors of ``TERMS`` by ridge regression of the next week's mean on the history, from sums
    over all customers. ``prior`` customers' worth of doubt draws them towards zero."""
    known = history.where("n > 0 and next is not null").selectExpr(*[f"{t} as {c}" for c, t in TERMS.items()], "next - mean as y")
    names = [*TERMS, "y"]
    sums = known.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in names for b in names],
                     F.count(F.lit(1)).alias("customers")).first()
    square = np.array(sums[:-1], float).reshape(len(names), len(names))
    spread = np.diag(square)[:-1] / max(sums["customers"], 1) + 1e-9
    return np.linalg.solve(square[:-1, :-1] + prior * np.diag(spread), square[:-1, -1]).tolist()


def customer_score_forecast(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Each customer's mean score in the week from ``cutoff`` on, predicted from earlier records,
    beside the actual one. The model is fitted on the week before the cutoff, predicted from
    what came before that; no record from the cutoff on has a part in it."""
    upto = int(cutoff.timestamp()) * 1_000_000
    scored = scored_records(read_risk_topic(spark, folder))
    past = scored.where(F.unix_micros("timestamp") < upto)
    factors = fit_forecast(past.groupBy("customer").agg(*_history(upto - WEEK)))
    change = sum((F.lit(f) * F.expr(t) for f, t in zip(factors, TERMS.values(), strict=True)), F.lit(0.0))
    return (scored.groupBy("customer").agg(*_history(upto)).where("n > 0")
            .select("customer", F.col("n").alias("history"), (F.col("mean") + change).alias("predicted"), F.col("next").alias("actual")))


# ---------------------------------------------------------------- DuckDB check SQL

CUSTOMER_RISK_DAILY_SNAPSHOT_SQL = RISK + """
, scored AS (SELECT * FROM risk WHERE customer IS NOT NULL AND score IS NOT NULL
), days AS (
  SELECT customer, unnest(generate_series(min(ts)::DATE, (SELECT max(ts)::DATE FROM risk), INTERVAL 1 DAY))::DATE AS day
  FROM scored GROUP BY customer
)
SELECT d.customer, d.day, arg_max(s.score, (s.ts, s."partition", s."offset")) AS score, max(s.ts) AS "at",
       count(*) AS scored, avg(s.score) AS avg_score
FROM days d JOIN scored s ON s.customer = d.customer AND s.ts < d.day + INTERVAL 1 DAY GROUP BY ALL"""

WEEKLY_CUSTOMER_RETENTION_SQL = RISK + """
, weeks AS (SELECT DISTINCT customer, date_trunc('week', ts)::DATE AS week FROM risk WHERE customer IS NOT NULL
), cohorts AS (SELECT customer, min(week) AS cohort_week FROM weeks GROUP BY customer
), sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS week_number, cohort_size,
       count(*) AS active, count(*) / cohort_size AS share
FROM weeks JOIN cohorts USING (customer) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size"""
