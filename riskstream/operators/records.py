"""Decoding topic records into typed rows: risk events, change envelopes, customer
documents and customer writes. Every later job starts from these.

Parsing is permissive and never fails a job: a null, empty, malformed or non-object
body gives null fields, a mistyped field alone is null, and a payload that is not
valid padded base64 yields no document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.functions.json import expand_parsed
from riskstream.functions.text import finite_or_null, is_padded_base64, strict_base64_text, strict_date, utf8_text
from riskstream.schemas import CHANGE_ENVELOPE, CUSTOMER_DOCUMENT_TEXT, RISK_EVENT_TEXT

# Store key under which customer documents are written.
CUSTOMER_STORE_KEY = "Customer"
# Total order of records within a topic: record time, then position.
RECORD_ORDER = ("timestamp", "partition", "offset")
DOCUMENT_FIELDS = ("customerName", "email", "phone", "birthDay")


def record_order_key() -> Column:
    """A struct that sorts records by (timestamp, partition, offset)."""
    return F.struct(*[F.col(c) for c in RECORD_ORDER])


def risk_events(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                with_date_text: bool = False) -> DataFrame:
    """One row per risk record: ``keep`` columns plus customer (text exactly as written),
    score (32-bit float) and riskDate (the date opening the riskDate text); on request
    also risk_date_text, the raw riskDate value as text."""
    parsed = expand_parsed(records, utf8_text(F.col("value")), RISK_EVENT_TEXT, list(keep), ("riskDate",))
    cols = [*keep, "customer", finite_or_null(F.col("score")).alias("score"),
            strict_date(F.col("riskDate")).alias("riskDate")]
    if with_date_text:
        cols.append(F.col("riskDate").alias("risk_date_text"))
    return parsed.select(*cols)


def change_envelopes(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """One row per change record with the envelope's typed fields; key stays base64."""
    return expand_parsed(records, utf8_text(F.col("value")), CHANGE_ENVELOPE, list(keep))


def customer_documents(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                       with_birth_text: bool = False) -> DataFrame:
    """One row per change record whose first sorted-set entry holds valid padded base64.

    Only entry 0 is read and the envelope key is not tested, so foreign documents come
    through with null fields. Columns: ``keep``, store_key (decoded envelope key),
    customerName, email, phone, birthDay (strict date) and, on request, birth_text.
    """
    env = change_envelopes(records, keep)
    element = F.get(F.col("zSetEntries"), 0).getField("element")
    carried = env.select(*keep, strict_base64_text(F.col("key")).alias("store_key"),
                         element.alias("_element")).where(is_padded_base64(F.col("_element")))
    docs = expand_parsed(carried, F.unbase64(F.col("_element")).cast("string"), CUSTOMER_DOCUMENT_TEXT,
                         list(keep) + ["store_key"])
    cols = [*keep, "store_key", "customerName", "email", "phone",
            strict_date(F.col("birthDay")).alias("birthDay")]
    if with_birth_text:
        cols.append(F.col("birthDay").alias("birth_text"))
    return docs.select(*cols)


def any_document_field() -> Column:
    return F.coalesce(*[F.col(c).cast("string") for c in DOCUMENT_FIELDS]).isNotNull()


def all_document_fields() -> Column:
    cond = F.lit(True)
    for c in DOCUMENT_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def customer_writes(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                    with_birth_text: bool = False) -> DataFrame:
    """Customer writes: documents under the ``Customer`` store key with a non-null
    e-mail. Ordered by (timestamp, partition, offset) wherever order matters."""
    docs = customer_documents(records, keep, with_birth_text)
    return docs.where((F.col("store_key") == CUSTOMER_STORE_KEY) & F.col("email").isNotNull())


def snapshot_documents(snapshot: DataFrame) -> DataFrame:
    """Sorted-set dump members parsed as plain JSON customer documents."""
    parsed = expand_parsed(snapshot, F.col("member"), CUSTOMER_DOCUMENT_TEXT, ["member", "score"])
    return parsed.select("member", "customerName", "email", "phone",
                         strict_date(F.col("birthDay")).alias("birthDay"), "score")
