"""The pipeline steps as named DataFrame transforms.

Each step is one stage of the three original streaming jobs (risk scores to the
console, customer birth years to the console, enriched scores to the results topic),
usable on its own and chained in the same order. They work on batch and streaming
DataFrames alike. The jobs in :mod:`riskstream.plans` are built from the same
decoding functions; :func:`risk_scores_chain`, :func:`birth_years_chain` and
:func:`enrichment_chain` show the chains step by step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.functions.json import once, parse_object
from riskstream.functions.text import finite_or_null, is_padded_base64, strict_date, utf8_text
from riskstream.schemas import CHANGE_ENVELOPE, CUSTOMER_DOCUMENT_TEXT, RISK_EVENT_TEXT
from riskstream.sources.topics import kafka_topic_stream, topic_file_stream
from riskstream.streaming.jobs import start_console, start_file_sink, start_kafka_sink, start_recorded_console

CUSTOMER_FIELDS = ["customerName", "email", "phone", "birthDay"]


# ---------------------------------------------------------------- sources and sinks

def read_topic(spark: SparkSession, topic: str, servers: str | None = None, starting_offsets: str = "earliest",
               folder: str | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest retained record: Kafka when ``servers``
    is given, else the landed Parquet files of ``folder`` (the topic's files)."""
    if servers:
        return kafka_topic_stream(spark, servers, topic, starting_offsets=starting_offsets)
    return topic_file_stream(spark, folder)


def write_console(df: DataFrame, log: str | None = None, checkpoint: str | None = None, label: str = "",
                  **trigger) -> StreamingQuery:
    """Print each micro-batch's new rows in append mode, all of them. With a ``log`` folder and a
    ``checkpoint``, printed rows are kept and a restart goes on where it ended."""
    if log:
        return start_recorded_console(df, log, checkpoint, label=label, **trigger)
    return start_console(df, checkpoint=checkpoint)


def write_topic(df: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                path: str | None = None, **trigger) -> StreamingQuery:
    """Publish ``key``/``value`` rows: to a Kafka topic when ``servers`` is given,
    else to Parquet files under ``path``."""
    if servers:
        return start_kafka_sink(df, servers, topic, checkpoint, **trigger)
    return start_file_sink(df.select("key", "value"), path, checkpoint, **trigger)


def run_resumable(df: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Run a stream into files until stopped; after a restart on the same checkpoint it
    resumes from the saved offsets and state."""
    return start_file_sink(df, sink_path, checkpoint, available_now=available_now, processing_time=processing_time)


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name a DataFrame as a temporary view and query it in SQL; the result is still a
    stream when the input is. Use a distinct ``name`` per job, since views are
    session-wide."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


# ---------------------------------------------------------------- projections and filters

def value_as_text(df: DataFrame, col: str = "value") -> DataFrame:
    """Record bytes read as UTF-8 text, in place of the bytes."""
    return df.withColumn(col, utf8_text(F.col(col)))


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Promote a struct column's fields to columns and drop the rest. Wrapping it in a
    one-element ``inline`` keeps a costly struct (a JSON parse) from being copied into
    every later filter."""
    return df.select(F.inline(F.array(F.col(col))))


def keep_sorted_set_changes(df: DataFrame) -> DataFrame:
    """Envelopes that carry a ``zSetEntries`` array (an empty array passes)."""
    return df.where(F.col("zSetEntries").isNotNull())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop a row if any column is null."""
    return df.dropna(how="any")


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop a row only if every column is null."""
    return df.dropna(how="all")


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Select (and rename with ``Column.alias``) the given columns."""
    return df.select(*cols)


# ---------------------------------------------------------------- JSON, base64 and dates

def parse_change_envelopes(df: DataFrame, col: str = "value") -> DataFrame:
    """Parse capture-envelope JSON into a struct column ``envelope``."""
    return df.withColumn("envelope", parse_object(F.col(col), CHANGE_ENVELOPE))


def parse_customers(df: DataFrame, col: str) -> DataFrame:
    """Parse decoded customer JSON into a struct column ``customer``; birthDay is the
    date opening its text. Foreign documents give null fields."""
    return df.withColumn("customer", once(parse_object(F.col(col), CUSTOMER_DOCUMENT_TEXT), lambda parsed: F.struct(
        parsed["customerName"].alias("customerName"), parsed["email"].alias("email"), parsed["phone"].alias("phone"),
        strict_date(parsed["birthDay"]).alias("birthDay"))))


def parse_risk_events(df: DataFrame, col: str = "value") -> DataFrame:
    """Parse risk JSON into a struct column ``risk`` with a float score and a date."""
    return df.withColumn("risk", once(parse_object(F.col(col), RISK_EVENT_TEXT, ("riskDate",)), lambda parsed: F.struct(
        parsed["customer"].alias("customer"), finite_or_null(parsed["score"]).alias("score"),
        strict_date(parsed["riskDate"]).alias("riskDate"))))


def first_entry(df: DataFrame) -> DataFrame:
    """``element`` of sorted-set entry 0 as ``encodedCustomer``; later entries are
    ignored and an empty array gives null."""
    return df.select(F.get(F.col("zSetEntries"), 0).getField("element").alias("encodedCustomer"))


def decode_payloads(df: DataFrame, col: str) -> DataFrame:
    """Replace a base64 column by its UTF-8 text, dropping rows whose payload is not
    valid padded base64 instead of failing."""
    return (df.where(is_padded_base64(F.col(col)))
            .withColumn(col, F.unbase64(F.col(col)).cast("string")))


def birth_year(df: DataFrame) -> DataFrame:
    """``(email, birthYear)`` with the year of birthDay as an integer."""
    return df.select(F.col("email").cast("string"), F.year("birthDay").alias("birthYear"))


def birth_year_text(df: DataFrame) -> DataFrame:
    """``(email, birthYear)`` with the year of birthDay as four-digit text."""
    return df.select("email", F.lpad(F.year("birthDay").cast("string"), 4, "0").alias("birthYear"))


def to_keyed_json(df: DataFrame, key: str = "customer",
                  fields: tuple[str, ...] = ("customer", "score", "email", "birthYear")) -> DataFrame:
    """``(key, value)``: the key column as text and the fields as compact JSON in the
    given order, null fields left out."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def join_streams(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join keeping both key columns; on streams, unmatched rows of either
    side wait in state without a time limit."""
    return left.join(right, left[left_key] == right[right_key], "inner")


# ---------------------------------------------------------------- the chains

def risk_scores_chain(records: DataFrame) -> DataFrame:
    """Risk records to (customer, score), one step at a time."""
    parsed = parse_risk_events(value_as_text(records))
    return project(flatten_struct(parsed, "risk"), "customer", "score")


def _customers(records: DataFrame) -> DataFrame:
    envelopes = flatten_struct(parse_change_envelopes(value_as_text(records)), "envelope")
    encoded = first_entry(keep_sorted_set_changes(envelopes))
    decoded = decode_payloads(encoded, "encodedCustomer")
    return flatten_struct(parse_customers(decoded, "encodedCustomer"), "customer")


def birth_years_chain(records: DataFrame) -> DataFrame:
    """Change records to (email, birthYear text) of complete customers."""
    return birth_year_text(drop_incomplete(_customers(records)))


def enrichment_chain(risk_records: DataFrame, change_records: DataFrame) -> DataFrame:
    """Both topics to keyed JSON of every score joined with its customers' birth years."""
    customers = birth_year(drop_empty(_customers(change_records)))
    return to_keyed_json(join_streams(risk_scores_chain(risk_records), customers, "customer", "email"))
