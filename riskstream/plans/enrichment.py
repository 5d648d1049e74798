"""Risk scores enriched with customer data: the e-mail join, its published forms, and
the views built on it.

The core join pairs every risk record with every customer document of the same
e-mail (bag semantics, no time limit), exactly as the streaming job does. Its large
side is the risk topic, where one customer may own a large share of the records, so
the join salts that customer's rows (:mod:`riskstream.operators.skew`).

Views that only need aggregates of the join (per birth year, per day and birth year,
medians) never build the joined rows: each side is first reduced to one row per
customer (and score or date), and the join multiplies counts instead of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.functions.text import normalized_email
from riskstream.functions.time import whole_seconds_floor, whole_seconds_toward_zero
from riskstream.operators.dedup import first_copies
from riskstream.operators.ordered import ordered_scan
from riskstream.operators.records import any_document_field, customer_documents, customer_writes, risk_events
from riskstream.operators.skew import hot_keys, salted_inner_join
from riskstream.plans.customers import dimension_rows, latest_profiles, snapshot_with_email
from riskstream.plans.series import customer_stats_rows, latest_score_rows, risk_hot_plan
from riskstream.plans.duckdb_views import ALL_TABLES, ENRICHMENT, RISK_AND_CHANGES
from riskstream.sources.topics import read_change_topic, read_risk_topic, read_snapshot

RISK_ID = ["partition", "offset"]


# ---------------------------------------------------------------- the two sides

def enrichment_documents(changes: DataFrame) -> DataFrame:
    """Customer documents with at least one field set, whatever the store key, as
    (doc_partition, doc_offset, doc_timestamp, email, birthDay, birthYear). Documents
    without an e-mail can never match and are dropped here."""
    docs = customer_documents(changes).where(any_document_field() & F.col("email").isNotNull())
    return docs.select(F.col("partition").alias("doc_partition"), F.col("offset").alias("doc_offset"),
                       F.col("timestamp").alias("doc_timestamp"), "email", "birthDay",
                       F.year("birthDay").alias("birthYear"))


def risk_rows(records: DataFrame) -> DataFrame:
    """Parsed risk records: partition, offset, timestamp, customer, score, riskDate."""
    return risk_events(records)


def record_key_hot_customers(records: DataFrame) -> DataFrame:
    """Hot customers of the risk topic, counted on the message key (the e-mail bytes),
    which needs no JSON parsing and reads one column. For salting streaming joins."""
    return hot_keys(F.col("key").cast("string"), records)


def join_scores_to_documents(risk: DataFrame, docs: DataFrame, hot: DataFrame | None = None,
                             condition: Column | None = None) -> DataFrame:
    """Inner join of risk rows to documents on customer = email (exact; nulls never
    match). ``condition`` adds a filter on the pairs.

    A customer owning a large share of the scores makes one join partition huge. In
    batch, adaptive execution measures the shuffle and splits such a partition into
    advisory-size pieces, each joined with a copy of the matching documents, at no
    extra pass over the data (``spark.sql.adaptive.skewJoin.enabled``, set by
    :func:`riskstream.session.build_session`). Given a ``hot`` list, the hot
    customers are salted explicitly instead, which streaming joins need since their
    state partitions are fixed.
    """
    if hot is None:
        joined = risk.join(docs, risk["customer"] == docs["email"], "inner")
    else:
        joined = salted_inner_join(risk, docs, "customer", "email", RISK_ID, hot)
    return joined.where(condition) if condition is not None else joined


def enriched_rows(records: DataFrame, changes: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Every (risk record, document) pair of the same e-mail, with both identities."""
    return join_scores_to_documents(risk_rows(records), enrichment_documents(changes), hot)


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_risk_topic(spark, folder), read_change_topic(spark, folder)


# ---------------------------------------------------------------- the join and its outputs

def risk_with_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each risk score with the integer birth year of every matching customer document."""
    return enriched_rows(*_tables(spark, folder)).select("customer", "score", "email", "birthYear")


def keyed_json(df: DataFrame) -> DataFrame:
    """(key, value) records: key is the customer, value compact JSON of customer, score,
    email, birthYear in that order; null fields are left out, the score is a JSON
    number in its shortest round-trip form and non-ASCII text is kept as is."""
    return df.select(F.col("customer").alias("key"),
                     F.to_json(F.struct("customer", "score", "email", "birthYear")).alias("value"))


def risk_results_keyed_json(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched scores as keyed JSON records for the graphing application."""
    return keyed_json(enriched_rows(*_tables(spark, folder)))


def enriched_risk_by_day_folders(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched scores with the risk date, as written to one folder per risk date."""
    return enriched_rows(*_tables(spark, folder)).select("customer", "score", "email", "birthYear", "riskDate")


def risk_results_idempotent_table(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched scores keyed by the identities of both source records."""
    return enriched_rows(*_tables(spark, folder)).select(
        F.col("partition").alias("risk_partition"), F.col("offset").alias("risk_offset"),
        "doc_partition", "doc_offset", "customer", "score", "email", "birthYear")


def risk_with_birth_year_time_bounded(spark: SparkSession, folder: str, before: str = "7 days",
                                      after: str = "1 hour") -> DataFrame:
    """Pairs whose document time lies within [risk time - ``before``, risk time + ``after``]."""
    records, changes = _tables(spark, folder)
    band = ((F.col("doc_timestamp") >= F.col("timestamp") - F.expr(f"INTERVAL {before}"))
            & (F.col("doc_timestamp") <= F.col("timestamp") + F.expr(f"INTERVAL {after}")))
    joined = join_scores_to_documents(risk_rows(records), enrichment_documents(changes), condition=band)
    return joined.select("customer", "score", "email", "birthYear", F.col("timestamp").alias("risk_timestamp"),
                         "doc_timestamp")


def risk_with_birth_year_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment after removing producer retries and replayed envelopes, and
    collapsing identical documents, so duplicates do not multiply output."""
    records, changes = _tables(spark, folder)
    risk = risk_rows(first_copies(records).select("key", "value", "topic", "partition", "offset", "timestamp"))
    docs = (customer_documents(first_copies(changes)).where(any_document_field() & F.col("email").isNotNull())
            .select("customerName", "email", "phone", "birthDay").distinct()
            .select("email", F.year("birthDay").alias("birthYear")))
    joined = join_scores_to_documents(risk, docs)
    return joined.select("partition", "offset", "customer", "score", "email", "birthYear")


def risk_with_birth_year_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each risk record with the birth year from the customer profile current when it
    arrived: the last write (in write order) at or before the record's timestamp.

    Writes and scores are merged into one time line per e-mail, writes first on equal
    timestamps, and an ordered scan carries the last write forward. No pairs are built.
    """
    records, changes = _tables(spark, folder)
    risk = risk_rows(records).where(F.col("customer").isNotNull()).select(
        F.col("customer").alias("k"), "timestamp", F.lit(1).alias("kind"), "partition", "offset", "score",
        F.lit(None).cast("struct<birthYear:int,profile_partition:int,profile_offset:bigint>").alias("w"))
    writes = customer_writes(changes).select(
        F.col("email").alias("k"), "timestamp", F.lit(0).alias("kind"), "partition", "offset",
        F.lit(None).cast("float").alias("score"),
        F.struct(F.year("birthDay").alias("birthYear"), F.col("partition").alias("profile_partition"),
                 F.col("offset").alias("profile_offset")).alias("w"))
    line = risk.unionByName(writes)
    hot = risk_hot_plan(spark, folder)
    scanned = ordered_scan(line, "k", ["timestamp", "kind", "partition", "offset"], last_non_null=("w",), hot=hot)
    return scanned.where(F.col("kind") == 1).select(
        "partition", "offset", F.col("k").alias("customer"), "score",
        F.col("ffill_w.birthYear").alias("birthYear"), F.col("ffill_w.profile_partition").alias("profile_partition"),
        F.col("ffill_w.profile_offset").alias("profile_offset"))


def dimension_frame(spark: SparkSession, folder: str) -> DataFrame:
    writes = customer_writes(read_change_topic(spark, folder))
    return dimension_rows(writes, snapshot_with_email(read_snapshot(spark, folder)))


def dimension_enriched_rows(spark: SparkSession, folder: str) -> DataFrame:
    records = read_risk_topic(spark, folder)
    dim = dimension_frame(spark, folder).select("email", F.year("birthDay").alias("birthYear"))
    return join_scores_to_documents(risk_rows(records), dim)


def risk_with_dimension_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Risk records joined to the customer dimension (dump plus feed); each record
    matches at most one dimension row."""
    return dimension_enriched_rows(spark, folder).select(
        "partition", "offset", "customer", "score", "riskDate", "birthYear")


def stratified_score_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample of dimension-enriched scores: each row with a birth year and a
    score is kept with probability ``fraction``, so every birth year is sampled at the
    same rate. The draw is a hash of the record identity and ``seed``, so a retried
    task keeps the same rows."""
    pop = dimension_enriched_rows(spark, folder).where(F.col("birthYear").isNotNull() & F.col("score").isNotNull())
    u = F.xxhash64(F.lit(seed), F.col("partition"), F.col("offset")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) \
        / F.lit(float(2 ** 63))
    return pop.where(u < fraction).select("partition", "offset", "customer", "score", "birthYear")


# ---------------------------------------------------------------- ages

def age_rows(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Risk records joined to the current profile with the age in whole years on the
    risk date."""
    profiles = latest_profiles(customer_writes(changes)).select("email", "birthDay").where(
        F.col("birthDay").isNotNull())
    risk = risk_rows(records).where(F.col("riskDate").isNotNull())
    joined = join_scores_to_documents(risk, profiles)
    before_birthday = ((F.month("riskDate") * 100 + F.dayofmonth("riskDate"))
                       < (F.month("birthDay") * 100 + F.dayofmonth("birthDay"))).cast("int")
    age = F.year("riskDate") - F.year("birthDay") - before_birthday
    return joined.select("partition", "offset", "customer", "score", "riskDate", age.cast("int").alias("age"))


def customer_age_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each risk score with the customer's age in whole years on the risk date."""
    return age_rows(*_tables(spark, folder))


def risk_by_age_band_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Average risk per risk date and ten-year age band."""
    rows = age_rows(*_tables(spark, folder))
    return rows.groupBy("riskDate", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")).agg(
        F.count(F.lit(1)).alias("records"), F.count("score").alias("scored"), F.avg("score").alias("avg_score"))


def score_age_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of score against age at the risk date, with r squared."""
    rows = age_rows(*_tables(spark, folder)).where(F.col("score").isNotNull()).select(
        F.col("age").cast("double").alias("x"), F.col("score").cast("double").alias("y"))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("cov"), F.var_pop("x").alias("vx"),
                   F.var_pop("y").alias("vy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    ok = F.col("vx") > 0
    slope = F.when(ok, F.col("cov") / F.col("vx"))
    r2 = F.when(ok, F.when(F.col("vy") > 0, F.col("cov") * F.col("cov") / (F.col("vx") * F.col("vy")))
                .otherwise(F.lit(1.0)))
    return agg.select("n", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"),
                      r2.alias("r2"))


# ---------------------------------------------------------------- aggregates of the join

def _docs_per_year(changes: DataFrame) -> DataFrame:
    """Matching documents per (email, birthYear): how many times each e-mail's scores
    are repeated in the join for that birth year."""
    return (enrichment_documents(changes).where(F.col("birthYear").isNotNull())
            .groupBy("email", "birthYear").agg(F.count(F.lit(1)).alias("docs")))


def _join_counts(risk_agg: DataFrame, changes: DataFrame) -> DataFrame:
    return risk_agg.join(_docs_per_year(changes), risk_agg["customer"] == F.col("email"), "inner")


def risk_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Score statistics per birth year over the enriched scores (bag semantics)."""
    records, changes = _tables(spark, folder)
    per_customer = (risk_rows(records).where(F.col("customer").isNotNull() & F.col("score").isNotNull())
                    .groupBy("customer").agg(F.count(F.lit(1)).alias("n"),
                                             F.sum(F.col("score").cast("double")).alias("s"),
                                             F.min("score").alias("lo"), F.max("score").alias("hi")))
    j = _join_counts(per_customer, changes)
    agg = j.groupBy("birthYear").agg(F.sum(F.col("n") * F.col("docs")).alias("scores"),
                                     F.sum(F.col("s") * F.col("docs")).alias("_sum"),
                                     F.min("lo").alias("min_score"), F.max("hi").alias("max_score"))
    return agg.select("birthYear", "scores", (F.col("_sum") / F.col("scores")).alias("avg_score"),
                      "min_score", "max_score")


def daily_risk_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Score statistics per risk date and birth year over the enriched scores."""
    records, changes = _tables(spark, folder)
    per_day = (risk_rows(records).where(F.col("customer").isNotNull() & F.col("score").isNotNull()
                                        & F.col("riskDate").isNotNull())
               .groupBy("customer", "riskDate").agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum(F.col("score").cast("double")).alias("s"),
                                                    F.min("score").alias("lo"), F.max("score").alias("hi")))
    j = _join_counts(per_day, changes)
    agg = j.groupBy("riskDate", "birthYear").agg(F.sum(F.col("n") * F.col("docs")).alias("scores"),
                                                 F.sum(F.col("s") * F.col("docs")).alias("_sum"),
                                                 F.min("lo").alias("min_score"), F.max("hi").alias("max_score"))
    return agg.select("riskDate", "birthYear", "scores", (F.col("_sum") / F.col("scores")).alias("avg_score"),
                      "min_score", "max_score")


def score_histogram_by_year(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Weighted histogram (birthYear, score, weight) of the enriched scores: the join
    multiplies per-score counts by per-year document counts, so its size is the
    number of distinct (customer, score) pairs, not of joined rows."""
    per_score = (risk_rows(records).where(F.col("customer").isNotNull() & F.col("score").isNotNull())
                 .groupBy("customer", "score").agg(F.count(F.lit(1)).alias("n")))
    j = _join_counts(per_score, changes)
    return j.groupBy("birthYear", "score").agg(F.sum(F.col("n") * F.col("docs")).alias("weight"))


def _quantile_at(hist: DataFrame, qs: dict[str, float]) -> DataFrame:
    """Per birth year, for each q the smallest score whose cumulative weight reaches
    ceil(q * total): an exact lower quantile, always one of the group's scores."""
    w = Window.partitionBy("birthYear").orderBy("score")
    cum = hist.select("birthYear", "score", F.sum("weight").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("weight").over(Window.partitionBy("birthYear")).alias("total"))
    aggs = [F.first("total").alias("scores")]
    for name, q in qs.items():
        aggs.append(F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * q), F.col("score"))).alias(name))
    return cum.groupBy("birthYear").agg(*aggs)


def median_score_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest) score per birth year."""
    hist = score_histogram_by_year(*_tables(spark, folder))
    return _quantile_at(hist, {"median_score": 0.5}).select("birthYear", "scores", "median_score")


def approx_score_quantiles_by_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile score per birth year.

    Scores take few distinct values, so the weighted histogram is small and the
    quantiles are read off it exactly, which is within any estimate's tolerance."""
    hist = score_histogram_by_year(*_tables(spark, folder))
    return _quantile_at(hist, {"p50": 0.5, "p90": 0.9, "p99": 0.99}).select(
        "birthYear", "scores", "p50", "p90", "p99")


def peer_percentile_by_birth_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's average score placed among customers born in the same decade:
    percentile = (rank - 1) / (n - 1), rank = 1 + the number with a smaller average."""
    records, changes = _tables(spark, folder)
    avg = customer_stats_rows(records).select("customer", "avg_score").where(F.col("avg_score").isNotNull())
    prof = latest_profiles(customer_writes(changes)).select("email", "birthYear").where(
        F.col("birthYear").isNotNull())
    j = avg.join(prof, avg["customer"] == prof["email"], "inner").select(
        "customer", (F.floor(F.col("birthYear") / 10) * 10).cast("int").alias("birth_decade"), "avg_score")
    scanned = ordered_scan(j, "birth_decade", ["avg_score", "customer"])
    ties = scanned.groupBy("birth_decade", "avg_score").agg(F.min("seq").alias("rank"))
    ranked = scanned.join(ties, ["birth_decade", "avg_score"])
    pct = F.when(F.col("key_rows") > 1, (F.col("rank") - 1) / (F.col("key_rows") - 1)).otherwise(F.lit(0.0))
    return ranked.select("customer", "birth_decade", "avg_score", pct.cast("double").alias("percentile"))


def customer_risk_profile_export(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer of the dimension with its risk statistics and latest score,
    all reduced to one row per e-mail before the joins."""
    records = read_risk_topic(spark, folder)
    dim = dimension_frame(spark, folder)
    stats = customer_stats_rows(records).select("customer", "records", "scored", "avg_score")
    last = latest_score_rows(records).select(F.col("customer").alias("l_customer"),
                                             F.col("score").alias("last_score"), F.col("at").alias("last_at"))
    out = (dim.join(stats, dim["email"] == stats["customer"], "left")
           .join(last, dim["email"] == last["l_customer"], "left"))
    return out.select("email", "customerName", "phone", F.year("birthDay").alias("birthYear"),
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
                      "avg_score", "last_score", "last_at")


def write_profile_export(spark: SparkSession, folder: str, table_path: str) -> str:
    """Overwrite the customer-view export table as a whole with this run's rows."""
    from riskstream.streaming.jobs import replace_table
    return replace_table(customer_risk_profile_export(spark, folder), table_path)


# ---------------------------------------------------------------- matching gaps

def unmatched_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Risk customers that equal no customer document's e-mail, with their volume."""
    records, changes = _tables(spark, folder)
    per_customer = (risk_rows(records).where(F.col("customer").isNotNull()).groupBy("customer")
                    .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"),
                         F.max("timestamp").alias("last_seen")))
    emails = enrichment_documents(changes).select("email").distinct()
    return per_customer.join(emails, per_customer["customer"] == emails["email"], "left_anti")


def customers_without_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles whose e-mail has no risk record at all."""
    records, changes = _tables(spark, folder)
    profiles = latest_profiles(customer_writes(changes)).select("email", "updated_at")
    scored = risk_rows(records).where(F.col("customer").isNotNull()).select("customer").distinct()
    return profiles.join(scored, profiles["email"] == scored["customer"], "left_anti")


def near_miss_customer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Risk customers that match no profile exactly but match one after trimming white
    space and ignoring case."""
    records, changes = _tables(spark, folder)
    emails = latest_profiles(customer_writes(changes)).select("email")
    per_customer = (risk_rows(records).where(F.col("customer").isNotNull())
                    .groupBy("customer").agg(F.count(F.lit(1)).alias("records")))
    missed = per_customer.join(emails, per_customer["customer"] == emails["email"], "left_anti")
    normed = emails.select("email", normalized_email(F.col("email")).alias("_n"))
    return (missed.withColumn("_n", normalized_email(F.col("customer"))).join(normed, "_n")
            .select("customer", "email", "records"))


def customer_onboarding_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, seconds from the first profile write to the first risk record."""
    records, changes = _tables(spark, folder)
    first_write = customer_writes(changes).groupBy("email").agg(F.min("timestamp").alias("first_write_at"))
    first_score = (risk_rows(records).where(F.col("customer").isNotNull()).groupBy("customer")
                   .agg(F.min("timestamp").alias("first_score_at")))
    j = first_write.join(first_score, first_write["email"] == first_score["customer"], "left")
    return j.select("email", "first_write_at", "first_score_at",
                    whole_seconds_toward_zero(F.col("first_score_at"), F.col("first_write_at")).alias("gap_seconds"))


def scores_before_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Risk records that arrived before their customer's first profile write: the rows
    an unbounded stream join holds in state until the profile arrives."""
    records, changes = _tables(spark, folder)
    first_write = customer_writes(changes).groupBy("email").agg(F.min("timestamp").alias("first_write_at"))
    joined = join_scores_to_documents(risk_rows(records), first_write,
                                      condition=F.col("timestamp") < F.col("first_write_at"))
    return joined.select("partition", "offset", "customer", "timestamp", "first_write_at",
                         whole_seconds_floor(F.col("first_write_at"), F.col("timestamp")).alias("wait_seconds"))


# ---------------------------------------------------------------- DuckDB check SQL

RISK_WITH_BIRTH_YEAR_SQL = ENRICHMENT + "SELECT customer, score, email, birthYear FROM enriched"

RISK_RESULTS_KEYED_JSON_SQL = ENRICHMENT + """
SELECT customer AS key,
  '{"customer":' || to_json(customer) || coalesce(',"score":' || CAST(score AS VARCHAR), '')
  || ',"email":' || to_json(email) || coalesce(',"birthYear":' || CAST(birthYear AS VARCHAR), '') || '}' AS value
FROM enriched"""

ENRICHED_RISK_BY_DAY_FOLDERS_SQL = ENRICHMENT + "SELECT customer, score, email, birthYear, riskDate FROM enriched"

RISK_RESULTS_IDEMPOTENT_TABLE_SQL = ENRICHMENT + """
SELECT "partition" AS risk_partition, "offset" AS risk_offset, doc_partition, doc_offset, customer, score, email,
       birthYear
FROM enriched"""

RISK_WITH_BIRTH_YEAR_TIME_BOUNDED_SQL = ENRICHMENT + """
SELECT customer, score, email, birthYear, ts AS risk_timestamp, doc_ts AS doc_timestamp
FROM enriched WHERE doc_ts BETWEEN ts - INTERVAL 7 DAY AND ts + INTERVAL 1 HOUR"""

RISK_WITH_BIRTH_YEAR_DEDUPLICATED_SQL = RISK_AND_CHANGES + """
, risk_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "key", "value" ORDER BY ts, "partition", "offset") AS rn
                 FROM risk) WHERE rn = 1),
change_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "key", "value" ORDER BY ts, "partition", "offset") AS rn
                 FROM documents) WHERE rn = 1),
doc_versions AS (
  SELECT DISTINCT customerName, email, phone, birthDay FROM change_first WHERE email IS NOT NULL)
SELECT r."partition", r."offset", r.customer, r.score, d.email, CAST(year(d.birthDay) AS INTEGER) AS birthYear
FROM risk_first r JOIN doc_versions d ON r.customer = d.email"""

RISK_WITH_BIRTH_YEAR_AS_OF_SQL = RISK_AND_CHANGES + """
SELECT "partition", "offset", customer, score, CAST(year(m.b) AS INTEGER) AS birthYear,
       m.p AS profile_partition, m.o AS profile_offset
FROM (
  SELECT r."partition", r."offset", r.customer, r.score,
    arg_max({'b': w.birthDay, 'p': w."partition", 'o': w."offset"}, (w.ts, w."partition", w."offset")) AS m
  FROM risk r LEFT JOIN writes w ON w.email = r.customer AND w.ts <= r.ts
  WHERE r.customer IS NOT NULL
  GROUP BY r."partition", r."offset", r.customer, r.score, r.ts)"""

_DIMENSION = """
, snap AS (
  SELECT email, arg_max({'b': birthDay}, member).b AS birthDay
  FROM snapshot_docs WHERE email IS NOT NULL GROUP BY email),
dimension AS (
  SELECT coalesce(f.email, s.email) AS email,
         CASE WHEN f.email IS NOT NULL THEN f.birthDay ELSE s.birthDay END AS birthDay
  FROM latest_profile f FULL OUTER JOIN snap s ON f.email = s.email)"""

RISK_WITH_DIMENSION_BIRTH_YEAR_SQL = ALL_TABLES + _DIMENSION + """
SELECT r."partition", r."offset", r.customer, r.score, r.riskDate, CAST(year(d.birthDay) AS INTEGER) AS birthYear
FROM risk r JOIN dimension d ON r.customer = d.email"""

CUSTOMER_AGE_AT_RISK_SQL = RISK_AND_CHANGES + """
SELECT r."partition", r."offset", r.customer, r.score, r.riskDate,
  CAST(year(r.riskDate) - year(p.birthDay)
       - CASE WHEN month(r.riskDate) * 100 + day(r.riskDate) < month(p.birthDay) * 100 + day(p.birthDay)
              THEN 1 ELSE 0 END AS INTEGER) AS age
FROM risk r JOIN latest_profile p ON r.customer = p.email
WHERE r.riskDate IS NOT NULL AND p.birthDay IS NOT NULL"""

_AGES = """
, ages AS (
  SELECT r.riskDate, r.score,
    year(r.riskDate) - year(p.birthDay)
      - CASE WHEN month(r.riskDate) * 100 + day(r.riskDate) < month(p.birthDay) * 100 + day(p.birthDay)
             THEN 1 ELSE 0 END AS age
  FROM risk r JOIN latest_profile p ON r.customer = p.email
  WHERE r.riskDate IS NOT NULL AND p.birthDay IS NOT NULL)"""

RISK_BY_AGE_BAND_DAILY_SQL = RISK_AND_CHANGES + _AGES + """
SELECT riskDate, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS records, count(score) AS scored,
       avg(score) AS avg_score
FROM ages GROUP BY 1, 2"""

SCORE_AGE_REGRESSION_SQL = RISK_AND_CHANGES + _AGES + """
SELECT count(*) AS n, regr_intercept(score, age) AS intercept, regr_slope(score, age) AS slope,
       regr_r2(score, age) AS r2
FROM ages WHERE score IS NOT NULL"""

RISK_BY_BIRTH_YEAR_SQL = ENRICHMENT + """
SELECT birthYear, count(*) AS scores, avg(score) AS avg_score, min(score) AS min_score, max(score) AS max_score
FROM enriched WHERE birthYear IS NOT NULL AND score IS NOT NULL GROUP BY birthYear"""

DAILY_RISK_BY_BIRTH_YEAR_SQL = ENRICHMENT + """
SELECT riskDate, birthYear, count(*) AS scores, avg(score) AS avg_score, min(score) AS min_score,
       max(score) AS max_score
FROM enriched WHERE riskDate IS NOT NULL AND birthYear IS NOT NULL AND score IS NOT NULL
GROUP BY riskDate, birthYear"""

MEDIAN_SCORE_BY_BIRTH_YEAR_SQL = ENRICHMENT + """
SELECT birthYear, max(n) AS scores, min(score) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) AS median_score
FROM (SELECT birthYear, score, row_number() OVER (PARTITION BY birthYear ORDER BY score) AS rn,
             count(*) OVER (PARTITION BY birthYear) AS n
      FROM enriched WHERE birthYear IS NOT NULL AND score IS NOT NULL)
GROUP BY birthYear"""

PEER_PERCENTILE_BY_BIRTH_DECADE_SQL = RISK_AND_CHANGES + """
, avgs AS (SELECT customer, avg(score) AS avg_score FROM risk WHERE customer IS NOT NULL GROUP BY customer),
placed AS (
  SELECT a.customer, CAST(floor(p.birthYear / 10) * 10 AS INTEGER) AS birth_decade, a.avg_score
  FROM avgs a JOIN latest_profile p ON a.customer = p.email
  WHERE p.birthYear IS NOT NULL AND a.avg_score IS NOT NULL)
SELECT customer, birth_decade, avg_score,
  CASE WHEN count(*) OVER (PARTITION BY birth_decade) > 1
       THEN (rank() OVER (PARTITION BY birth_decade ORDER BY avg_score) - 1)
            / (count(*) OVER (PARTITION BY birth_decade) - 1)
       ELSE 0.0 END AS percentile
FROM placed"""

CUSTOMER_RISK_PROFILE_EXPORT_SQL = ALL_TABLES + """
, snap AS (
  SELECT email, arg_max({'n': customerName, 'p': phone, 'b': birthDay}, member) AS s
  FROM snapshot_docs WHERE email IS NOT NULL GROUP BY email),
dimension AS (
  SELECT coalesce(f.email, s.email) AS email,
    CASE WHEN f.email IS NOT NULL THEN f.customerName ELSE s.s.n END AS customerName,
    CASE WHEN f.email IS NOT NULL THEN f.phone ELSE s.s.p END AS phone,
    CASE WHEN f.email IS NOT NULL THEN f.birthDay ELSE s.s.b END AS birthDay
  FROM latest_profile f FULL OUTER JOIN snap s ON f.email = s.email),
stats AS (
  SELECT customer, count(*) AS records, count(score) AS scored, avg(score) AS avg_score
  FROM risk WHERE customer IS NOT NULL GROUP BY customer),
last AS (
  SELECT customer, arg_max(score, (ts, "partition", "offset")) AS last_score, max(ts) AS last_at
  FROM risk WHERE customer IS NOT NULL AND score IS NOT NULL GROUP BY customer)
SELECT d.email, d.customerName, d.phone, CAST(year(d.birthDay) AS INTEGER) AS birthYear,
       coalesce(s.records, 0) AS records, coalesce(s.scored, 0) AS scored, s.avg_score, l.last_score, l.last_at
FROM dimension d LEFT JOIN stats s ON d.email = s.customer LEFT JOIN last l ON d.email = l.customer"""

UNMATCHED_RISK_CUSTOMERS_SQL = RISK_AND_CHANGES + """
SELECT customer, count(*) AS records, min(ts) AS first_seen, max(ts) AS last_seen
FROM risk WHERE customer IS NOT NULL
  AND customer NOT IN (SELECT email FROM documents WHERE email IS NOT NULL)
GROUP BY customer"""

CUSTOMERS_WITHOUT_SCORES_SQL = RISK_AND_CHANGES + """
SELECT email, updated_at FROM latest_profile
WHERE email NOT IN (SELECT customer FROM risk WHERE customer IS NOT NULL)"""

NEAR_MISS_CUSTOMER_MATCHES_SQL = RISK_AND_CHANGES + """
, counts AS (SELECT customer, count(*) AS records FROM risk WHERE customer IS NOT NULL GROUP BY customer)
SELECT c.customer, p.email, c.records
FROM counts c JOIN latest_profile p
  ON lower(regexp_replace(c.customer, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))
     = lower(regexp_replace(p.email, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))
WHERE c.customer NOT IN (SELECT email FROM latest_profile)"""

CUSTOMER_ONBOARDING_GAP_SQL = RISK_AND_CHANGES + """
, fw AS (SELECT email, min(ts) AS first_write_at FROM writes GROUP BY email),
fs AS (SELECT customer, min(ts) AS first_score_at FROM risk WHERE customer IS NOT NULL GROUP BY customer)
SELECT fw.email, fw.first_write_at, fs.first_score_at,
  CAST(trunc((epoch_us(fs.first_score_at) - epoch_us(fw.first_write_at)) / 1e6) AS BIGINT) AS gap_seconds
FROM fw LEFT JOIN fs ON fw.email = fs.customer"""

SCORES_BEFORE_PROFILE_SQL = RISK_AND_CHANGES + """
, fw AS (SELECT email, min(ts) AS first_write_at FROM writes GROUP BY email)
SELECT r."partition", r."offset", r.customer, r.ts AS "timestamp", fw.first_write_at,
  CAST(floor((epoch_us(fw.first_write_at) - epoch_us(r.ts)) / 1e6) AS BIGINT) AS wait_seconds
FROM risk r JOIN fw ON r.customer = fw.email WHERE r.ts < fw.first_write_at"""
