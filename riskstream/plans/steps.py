"""Jobs that run each pipeline step over the landed tables, in the order the original
streaming jobs apply them; each returns the step's output as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import steps
from riskstream.plans import customers as customer_jobs
from riskstream.plans import enrichment as enrichment_jobs
from riskstream.plans import risk as risk_jobs
from riskstream.plans.duckdb_views import CHANGES, RISK, RISK_AND_CHANGES
from riskstream.session import scratch_path
from riskstream.sources.topics import CHANGE_TABLE, RISK_TABLE, read_change_topic, read_risk_topic, topic_table_stream
from riskstream.streaming.jobs import read_printed, run_until_done


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The risk topic's records as landed, every column."""
    return read_risk_topic(spark, folder)


def value_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each risk record's position and body as UTF-8 text."""
    return steps.value_as_text(read_risk_topic(spark, folder)).select("partition", "offset", "value")


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed risk events flattened to customer, score and riskDate."""
    parsed = steps.parse_risk_events(steps.value_as_text(read_risk_topic(spark, folder)))
    return steps.flatten_struct(parsed, "risk")


def project(spark: SparkSession, folder: str) -> DataFrame:
    """The (customer, score) projection of every risk event."""
    return steps.risk_scores_chain(read_risk_topic(spark, folder))


def query_view(spark: SparkSession, folder: str) -> DataFrame:
    """(customer, score) selected in SQL over a view of the parsed risk events."""
    return steps.query_view(flatten_struct(spark, folder), "customer_risk_view",
                            "SELECT customer, score FROM customer_risk_view")


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    raw = steps.value_as_text(read_change_topic(spark, folder))
    return steps.flatten_struct(steps.parse_change_envelopes(raw), "envelope")


def keep_sorted_set_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes carrying a sorted-set entry array, with their fields."""
    return steps.keep_sorted_set_changes(_envelopes(spark, folder))


def first_entry(spark: SparkSession, folder: str) -> DataFrame:
    """The base64 element of entry 0 of every kept envelope."""
    return steps.first_entry(steps.keep_sorted_set_changes(_envelopes(spark, folder)))


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Entry-0 elements decoded to text; payloads that are not valid base64 dropped."""
    return steps.decode_payloads(first_entry(spark, folder), "encodedCustomer")


def parse_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded documents parsed into customer fields (foreign documents give nulls)."""
    return steps.flatten_struct(steps.parse_customers(decode_payloads(spark, folder), "encodedCustomer"), "customer")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with all four fields set."""
    return steps.drop_incomplete(parse_customers(spark, folder))


def drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with at least one field set."""
    return steps.drop_empty(parse_customers(spark, folder))


def birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """(email, integer birth year) of every customer with at least one field set."""
    return steps.birth_year(drop_empty(spark, folder))


def birth_year_text(spark: SparkSession, folder: str) -> DataFrame:
    """(email, four-digit birth year text) of every complete customer."""
    return steps.birth_year_text(drop_incomplete(spark, folder))


def join_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Risk scores joined to customers' birth years on customer = email."""
    scores = steps.risk_scores_chain(read_risk_topic(spark, folder))
    return steps.join_streams(scores, birth_year(spark, folder), "customer", "email")


def to_keyed_json(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows as keyed JSON records."""
    return steps.to_keyed_json(join_streams(spark, folder))


def write_console(spark: SparkSession, folder: str) -> DataFrame:
    """Both console views run as streams over the landed topics until all input is printed:
    (customer, score) of every risk record, and e-mail and birth year of every complete
    customer. Returns each printed row with the view that it belongs to."""
    views = {"risk_scores": steps.risk_scores_chain(topic_table_stream(spark, folder, RISK_TABLE)),
             "customer_birth_years": steps.birth_years_chain(topic_table_stream(spark, folder, CHANGE_TABLE))}
    base, printed = scratch_path(spark, "console"), {}
    for view, rows in views.items():
        run_until_done(steps.write_console(rows, f"{base}/{view}", f"{base}/{view}-checkpoint", label=view, available_now=True))
        printed[view] = read_printed(spark, f"{base}/{view}", rows.schema)
    return printed["risk_scores"].select(
        F.lit("risk_scores").alias("view"), F.col("customer").alias("email"), "score", F.lit(None).cast("string").alias("birthYear")
    ).unionByName(printed["customer_birth_years"].select(
        F.lit("customer_birth_years").alias("view"), "email", F.lit(None).cast("float").alias("score"), "birthYear"))


def run_resumable(spark: SparkSession, folder: str) -> DataFrame:
    """The step chain run as a stream over the landed topic files into a fresh sink
    with a checkpoint, until all available input is processed; returns the sink."""
    base = scratch_path(spark, "run-resumable")
    risk = topic_table_stream(spark, folder, RISK_TABLE)
    changes = topic_table_stream(spark, folder, CHANGE_TABLE)
    query = steps.run_resumable(steps.enrichment_chain(risk, changes), f"{base}/out", f"{base}/checkpoint",
                                available_now=True)
    run_until_done(query)
    return spark.read.parquet(f"{base}/out")


def write_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed JSON records published by the file-backed topic sink, read back."""
    base = scratch_path(spark, "write-topic")
    risk = topic_table_stream(spark, folder, RISK_TABLE)
    changes = topic_table_stream(spark, folder, CHANGE_TABLE)
    query = steps.write_topic(steps.enrichment_chain(risk, changes), "risk-results", f"{base}/checkpoint",
                              path=f"{base}/topic", available_now=True)
    run_until_done(query)
    return spark.read.parquet(f"{base}/topic")


# ---------------------------------------------------------------- DuckDB check SQL

READ_TOPIC_SQL = """
SELECT "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM risk_topic"""

VALUE_AS_TEXT_SQL = 'SELECT "partition", "offset", decode("value") AS "value" FROM risk_topic'

FLATTEN_STRUCT_SQL = RISK + "SELECT customer, score, riskDate FROM risk"

PROJECT_SQL = risk_jobs.RISK_SCORES_SQL

QUERY_VIEW_SQL = risk_jobs.RISK_SCORES_SQL

FIRST_ENTRY_SQL = CHANGES + """
SELECT CASE WHEN json_type(e0) = 'OBJECT' AND json_type(e0, '$.element') = 'VARCHAR'
            THEN json_extract_string(e0, '$.element') END AS encodedCustomer
FROM entry0 WHERE entries IS NOT NULL"""

DECODE_PAYLOADS_SQL = CHANGES + "SELECT doc_text AS encodedCustomer FROM docs_text WHERE doc_text IS NOT NULL"

PARSE_CUSTOMERS_SQL = CHANGES + "SELECT customerName, email, phone, birthDay FROM documents"

DROP_INCOMPLETE_SQL = CHANGES + """
SELECT customerName, email, phone, birthDay FROM documents
WHERE customerName IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND birthDay IS NOT NULL"""

DROP_EMPTY_SQL = CHANGES + """
SELECT customerName, email, phone, birthDay FROM documents
WHERE customerName IS NOT NULL OR email IS NOT NULL OR phone IS NOT NULL OR birthDay IS NOT NULL"""

BIRTH_YEAR_SQL = CHANGES + """
SELECT email, CAST(year(birthDay) AS INTEGER) AS birthYear FROM documents
WHERE customerName IS NOT NULL OR email IS NOT NULL OR phone IS NOT NULL OR birthDay IS NOT NULL"""

BIRTH_YEAR_TEXT_SQL = customer_jobs.CUSTOMER_BIRTH_YEARS_SQL

JOIN_STREAMS_SQL = enrichment_jobs.RISK_WITH_BIRTH_YEAR_SQL

TO_KEYED_JSON_SQL = enrichment_jobs.RISK_RESULTS_KEYED_JSON_SQL

WRITE_CONSOLE_SQL = RISK_AND_CHANGES + """
SELECT 'risk_scores' AS view, customer AS email, score, CAST(NULL AS VARCHAR) AS birthYear FROM risk
UNION ALL
SELECT 'customer_birth_years', email, NULL, lpad(CAST(year(birthDay) AS VARCHAR), 4, '0') FROM documents
WHERE customerName IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND birthDay IS NOT NULL"""

RUN_RESUMABLE_SQL = enrichment_jobs.RISK_RESULTS_KEYED_JSON_SQL

WRITE_TOPIC_SQL = enrichment_jobs.RISK_RESULTS_KEYED_JSON_SQL

KEEP_SORTED_SET_CHANGES_SQL = CHANGES + """
SELECT env_key AS "key",
  CASE WHEN json_type(j, '$.existType') = 'VARCHAR' THEN json_extract_string(j, '$.existType') END AS existType,
  CASE WHEN json_type(j, '$.ch') = 'BOOLEAN' THEN CAST(json_extract(j, '$.ch') AS BOOLEAN) END AS ch,
  CASE WHEN json_type(j, '$.incr') = 'BOOLEAN' THEN CAST(json_extract(j, '$.incr') AS BOOLEAN) END AS incr,
  list_transform(CAST(entries AS JSON[]), lambda e: CASE WHEN json_type(e) = 'OBJECT'
    THEN {'element': CASE WHEN json_type(e, '$.element') = 'VARCHAR' THEN json_extract_string(e, '$.element') END,
          'score': CASE WHEN json_type(e, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                        THEN CAST(json_extract_string(e, '$.score') AS FLOAT) END} END) AS zSetEntries
FROM envelopes WHERE entries IS NOT NULL"""

