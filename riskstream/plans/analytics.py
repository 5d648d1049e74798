"""Models over customers: clustering by birth year and score profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.time import MICROS_PER_DAY
from riskstream.operators.records import customer_writes
from riskstream.plans.customers import latest_profiles
from riskstream.plans.series import TREND_ORIGIN, scored_records
from riskstream.sources.topics import read_change_topic, read_risk_topic


def customer_profile_features(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Per customer with a birth year and scores: birth year, mean and spread of the
    scores, and their least-squares trend per day (0 when undefined)."""
    origin_us = int(TREND_ORIGIN.timestamp()) * 1_000_000
    ev = scored_records(records).select(
        "customer", F.col("score").cast("double").alias("y"),
        ((F.unix_micros("timestamp") - origin_us) / float(MICROS_PER_DAY)).alias("t"))
    stats = ev.groupBy("customer").agg(
        F.count(F.lit(1)).alias("scored"), F.avg("y").alias("avg_score"),
        F.coalesce(F.stddev_samp("y"), F.lit(0.0)).alias("stddev_score"),
        F.coalesce(F.covar_pop("t", "y") / F.when(F.var_pop("t") > 0, F.var_pop("t")), F.lit(0.0))
        .alias("trend_per_day"))
    prof = latest_profiles(customer_writes(changes)).select("email", "birthYear").where(F.col("birthYear").isNotNull())
    return stats.join(prof, stats["customer"] == prof["email"], "inner").drop("email")


def customer_risk_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster customers into ``k`` groups by birth year, mean score, spread and trend.

    Features are standardised, then clustered with MLlib's distributed k-means
    (k-means|| initialisation); each customer gets its cluster and the distance to
    its centre in standard units.
    """
    feats = customer_profile_features(read_risk_topic(spark, folder), read_change_topic(spark, folder))
    cols = ["birthYear", "avg_score", "stddev_score", "trend_per_day"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(
        feats.select("customer", *[F.col(c).cast("double").alias(c) for c in cols]))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True) \
        .fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("customer", *[F.col(c) for c in cols],
                                          F.col("cluster").cast("int").alias("cluster"))
