"""Messages to customers' carers, raised from the risk topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators.smoothing import smoothed
from riskstream.plans.duckdb_views import RISK
from riskstream.plans.series import ORDER, risk_hot_plan, scored_records
from riskstream.sources.topics import read_risk_topic

# Keeps rounding from deciding whether a smoothed score has reached the threshold.
MARGIN = 1e-6


def risk_score_alerts(spark: SparkSession, folder: str, threshold: float = 10.0, alpha: float = 0.3) -> DataFrame:
    """One record, keyed by the customer, each time a smoothed score rises to ``threshold``: when
    it is reached by a customer's first score, or after a smoothed score below it. Staying
    high raises no further alert; falling and rising again does."""
    rows = smoothed(scored_records(read_risk_topic(spark, folder)), "customer", ORDER, "score", alpha,
                    hot=risk_hot_plan(spark, folder))
    high = threshold - MARGIN
    rises = (F.col("smoothed") >= high) & (F.col("previous").isNull() | (F.col("previous") < high))
    return rows.where(rises).select(F.col("customer").alias("key"), "partition", "offset", F.col("timestamp").alias("at"),
                                    "score", "smoothed")


# ---------------------------------------------------------------- DuckDB check SQL

RISK_SCORE_ALERTS_SQL = RISK.replace("WITH", "WITH RECURSIVE", 1) + """
, numbered AS (
  SELECT customer, "partition", "offset", ts, score,
         row_number() OVER (PARTITION BY customer ORDER BY ts, "partition", "offset") AS i
  FROM risk WHERE customer IS NOT NULL AND score IS NOT NULL
), walk AS (
  SELECT *, CAST(score AS DOUBLE) AS smoothed, CAST(NULL AS DOUBLE) AS previous FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.*, 0.3 * n.score + 0.7 * w.smoothed, w.smoothed
  FROM walk w JOIN numbered n ON n.customer = w.customer AND n.i = w.i + 1
)
SELECT customer AS "key", "partition", "offset", ts AS "at", score, smoothed FROM walk
WHERE smoothed >= 9.999999 AND (previous IS NULL OR previous < 9.999999)"""
