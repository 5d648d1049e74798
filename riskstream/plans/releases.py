"""Published results after the fact: withdrawing outdated ones, and releasing data for research."""

from __future__ import annotations

from hashlib import sha256
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators.records import customer_writes
from riskstream.operators.skew import salted_inner_join
from riskstream.plans.customers import latest_profiles
from riskstream.plans.duckdb_views import RISK_AND_CHANGES
from riskstream.plans.enrichment import RISK_ID, enrichment_documents, record_key_hot_customers, risk_rows
from riskstream.sources.topics import read_change_topic, read_risk_topic

SECRET_SETTING = "riskstream.research.secret"


def outdated_risk_results(spark: SparkSession, folder: str) -> DataFrame:
    """Published results whose birth year differs from the customer's current one, so that they
    can be withdrawn: one row per risk record and outdated year.

    The outdated years are found per e-mail first. Few customers have any, so only their risk
    records are joined, and pairs of records and documents are never built.
    """
    changes, records = read_change_topic(spark, folder), read_risk_topic(spark, folder)
    current = latest_profiles(customer_writes(changes)).where("birthYear is not null").select(
        F.col("email").alias("of"), F.col("birthYear").alias("current_year"))
    years = enrichment_documents(changes).where("birthYear is not null").select("email", "birthYear").distinct()
    outdated = years.join(current, (F.col("email") == F.col("of")) & (F.col("birthYear") != F.col("current_year"))).drop("of")
    hot = record_key_hot_customers(read_risk_topic(spark, folder, spread=False))
    return salted_inner_join(risk_rows(records), outdated, "customer", "email", RISK_ID, hot).select(
        *RISK_ID, "customer", "score", "birthYear", "current_year")


def keyed_hash(secret: str, text: Column) -> Column:
    """Hexadecimal HMAC-SHA-256 of a text: it can't be worked out without the secret."""
    key = secret.encode()
    key = (key if len(key) <= 64 else sha256(key).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def research_secret(spark: SparkSession) -> str:
    """The secret set as ``riskstream.research.secret``, or else one made up for this session."""
    if not spark.conf.get(SECRET_SETTING, None):
        spark.conf.set(SECRET_SETTING, token_hex(32))
    return spark.conf.get(SECRET_SETTING)


def risk_research_export(spark: SparkSession, folder: str, secret: str | None = None, least: int = 5) -> DataFrame:
    """Enriched scores without e-mails or exact birth years: a pseudonym, the decade of birth, the
    risk date and the score. Decades with fewer than ``least`` customers are left out.

    Pseudonyms stay the same as long as ``secret`` does (by default, see
    :func:`research_secret`), so that exports can be put together.
    """
    records = read_risk_topic(spark, folder)
    scored = risk_rows(records).where("customer is not null and score is not null")
    decades = latest_profiles(customer_writes(read_change_topic(spark, folder))).where("birthYear is not null").select(
        "email", (F.floor(F.col("birthYear") / 10) * 10).cast("int").alias("birth_decade"))
    # Customers are counted from one row each; the list of decades is short by nature.
    large = (scored.select(F.col("customer").alias("email")).distinct().join(decades, "email").groupBy("birth_decade").count()
             .where(F.col("count") >= least).select("birth_decade"))
    released = decades.join(F.broadcast(large), "birth_decade")
    hot = record_key_hot_customers(read_risk_topic(spark, folder, spread=False))
    return salted_inner_join(scored, released, "customer", "email", RISK_ID, hot).select(
        keyed_hash(secret or research_secret(spark), F.col("customer")).alias("pseudonym"), "birth_decade", "riskDate", "score")


# ---------------------------------------------------------------- DuckDB check SQL

OUTDATED_RISK_RESULTS_SQL = RISK_AND_CHANGES + """
SELECT DISTINCT r."partition", r."offset", r.customer, r.score, CAST(year(d.birthDay) AS INTEGER) AS birthYear,
       p.birthYear AS current_year
FROM risk r JOIN documents d ON r.customer = d.email JOIN latest_profile p ON p.email = d.email
WHERE year(d.birthDay) <> p.birthYear"""
