"""Jobs over customer documents: decoding, the current profile, version history, the
dimension built from the dump plus the feed, and profile quality checks.

A customer write is a change record whose envelope key decodes to ``Customer`` and
whose document has an e-mail; writes are ordered by (timestamp, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.json import is_json_object
from riskstream.functions.text import is_padded_base64, phone_digits, strict_base64_text, strict_date, utf8_text
from riskstream.operators.components import connected_components
from riskstream.operators.ordered import ordered_scan
from riskstream.operators.records import (CUSTOMER_STORE_KEY, all_document_fields, change_envelopes,
                                          customer_documents, customer_writes, record_order_key,
                                          snapshot_documents)
from riskstream.plans.duckdb_views import CHANGES, CHANGES_AND_SNAPSHOT, SNAPSHOT_DOCS_VIEW, with_views
from riskstream.schemas import CUSTOMER_DOCUMENT_TEXT
from riskstream.sources.topics import read_change_topic, read_snapshot

PROFILE_FIELDS = ("customerName", "phone", "birthDay")


def birth_year_text(c: Column) -> Column:
    """Four-digit, zero-padded year of a date as text (987 gives "0987")."""
    return F.lpad(F.year(c).cast("string"), 4, "0")


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


# ---------------------------------------------------------------- decoding

def complete_customer_rows(changes: DataFrame) -> DataFrame:
    """E-mail and birth year (text) of every document whose four fields are all set."""
    docs = customer_documents(changes, keep=())
    return docs.where(all_document_fields()).select("email", birth_year_text(F.col("birthDay")).alias("birthYear"))


def customer_birth_years(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and birth year (text) of every complete customer document in the feed."""
    return complete_customer_rows(read_change_topic(spark, folder))


def decode_customer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer document carried by the feed, complete or not, with its record's
    position and time and the decoded store key."""
    return customer_documents(read_change_topic(spark, folder)).select(
        "partition", "offset", "timestamp", "store_key", "customerName", "email", "phone", "birthDay")


def decode_snapshot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted-set dump's members parsed into customer documents."""
    return snapshot_documents(read_snapshot(spark, folder))


# ---------------------------------------------------------------- current profile

def latest_profiles(writes: DataFrame) -> DataFrame:
    """One row per e-mail: the last write wins as a whole (its nulls included).

    ``max_by`` over the record order is a partial aggregation, so a customer written
    many times still costs one combined row per input partition.
    """
    winner = F.max_by(F.struct("customerName", "phone", "birthDay", "timestamp", "partition", "offset"),
                      record_order_key())
    agg = writes.groupBy("email").agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
    return agg.select("email", "w.customerName", "w.phone", "w.birthDay",
                      F.year("w.birthDay").alias("birthYear"), F.col("w.timestamp").alias("updated_at"),
                      "versions", F.col("w.partition").alias("partition"), F.col("w.offset").alias("offset"))


def latest_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile of each customer: the change feed upserted by e-mail."""
    return latest_profiles(customer_writes(read_change_topic(spark, folder))).select(
        "email", "customerName", "phone", "birthDay", "birthYear", "updated_at", "versions")


def profile_history_rows(writes: DataFrame) -> DataFrame:
    """Versions of each profile with validity intervals.

    A write opens a version when its (name, phone, birthday) differ from the previous
    write's. Versions are numbered by a second ordered scan and each is closed by the
    next one's start through an equi-join on (email, number), which spreads a heavily
    written customer over many tasks.
    """
    scanned = ordered_scan(writes, "email", ["timestamp", "partition", "offset"], previous=PROFILE_FIELDS)
    changed = F.col("seq") == 1
    for c in PROFILE_FIELDS:
        changed = changed | null_safe_differs(F.col(c), F.col(f"prev_{c}"))
    opened = scanned.where(changed).select("email", "partition", "offset", "timestamp", *PROFILE_FIELDS, "_slice")
    numbered = ordered_scan(opened, "email", ["timestamp", "partition", "offset"])
    nxt = numbered.select("email", (F.col("seq") - 1).alias("seq"), F.col("timestamp").alias("valid_to"))
    out = numbered.join(nxt, ["email", "seq"], "left")
    return out.select("partition", "offset", "email", *PROFILE_FIELDS, F.col("timestamp").alias("valid_from"),
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))


def customer_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full version history of each customer profile with validity intervals."""
    return profile_history_rows(customer_writes(read_change_topic(spark, folder)))


def write_profile_history(spark: SparkSession, folder: str, table_path: str) -> str:
    """Rebuild the profile-history table from the feed. Every version's closing
    (``valid_to``, ``is_current``) and the next version's opening land in the same
    table version, published in one step."""
    from riskstream.streaming.jobs import replace_table
    return replace_table(customer_profile_history(spark, folder), table_path)


def customer_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: writes, distinct versions, and how often phone and birthday changed
    between consecutive writes."""
    writes = customer_writes(read_change_topic(spark, folder))
    scanned = ordered_scan(writes, "email", ["timestamp", "partition", "offset"], previous=("phone", "birthDay"))
    later = F.col("seq") > 1
    return scanned.groupBy("email").agg(
        F.count(F.lit(1)).alias("writes"),
        F.countDistinct(F.struct(*PROFILE_FIELDS)).alias("versions"),
        F.count(F.when(later & null_safe_differs(F.col("phone"), F.col("prev_phone")), 1)).alias("phone_changes"),
        F.count(F.when(later & null_safe_differs(F.col("birthDay"), F.col("prev_birthDay")), 1))
        .alias("birthday_changes"),
        F.min("timestamp").alias("first_write"), F.max("timestamp").alias("last_write"))


# ---------------------------------------------------------------- dump plus feed

def snapshot_with_email(snapshot: DataFrame) -> DataFrame:
    return snapshot_documents(snapshot).where(F.col("email").isNotNull())


def dimension_rows(writes: DataFrame, snapshot_docs: DataFrame) -> DataFrame:
    """The customer dimension: the dump as the starting state, the feed merged on top.

    An e-mail with feed writes takes its last write; otherwise its dump member
    greatest in code-point order. Both sides are reduced to one row per e-mail
    before the full outer join, so the join has no skew.
    """
    feed = latest_profiles(writes).select(
        "email", F.struct("customerName", "phone", "birthDay").alias("f"), F.col("updated_at"))
    snap = snapshot_docs.groupBy("email").agg(
        F.max_by(F.struct("customerName", "phone", "birthDay"), F.col("member")).alias("s"))
    both = feed.join(snap, "email", "full_outer")
    from_feed = F.col("f").isNotNull()
    pick = F.when(from_feed, F.col("f")).otherwise(F.col("s"))
    return both.select("email", pick.getField("customerName").alias("customerName"),
                       pick.getField("phone").alias("phone"), pick.getField("birthDay").alias("birthDay"),
                       F.when(from_feed, F.lit("feed")).otherwise(F.lit("snapshot")).alias("source"),
                       F.when(from_feed, F.col("updated_at")).alias("updated_at"))


def customer_dimension_with_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension built from the dump, with the change feed applied."""
    writes = customer_writes(read_change_topic(spark, folder))
    return dimension_rows(writes, snapshot_with_email(read_snapshot(spark, folder)))


def snapshot_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers are only in the dump, only in the feed, or changed since the dump."""
    writes = customer_writes(read_change_topic(spark, folder))
    last = latest_profiles(writes).select("email", F.struct(*PROFILE_FIELDS).alias("last"))
    snap = snapshot_with_email(read_snapshot(spark, folder)).select(
        "email", F.struct(*PROFILE_FIELDS).alias("doc"))
    # Reduce the dump to one flag per e-mail before comparing with the feed.
    snap_versions = snap.groupBy("email").agg(F.collect_set("doc").alias("docs"))
    both = last.join(snap_versions, "email", "full_outer")
    same = F.exists(F.col("docs"), lambda d: d.eqNullSafe(F.col("last")))
    status = (F.when(F.col("last").isNull(), F.lit("snapshot_only"))
              .when(F.col("docs").isNull(), F.lit("feed_only"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return both.select("email", status.alias("status"))


# ---------------------------------------------------------------- quality checks

def conflicting_birthdays(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose writes and dump documents disagree on the birthday."""
    writes = customer_writes(read_change_topic(spark, folder)).select("email", "birthDay")
    snap = snapshot_with_email(read_snapshot(spark, folder)).select("email", "birthDay")
    both = writes.unionByName(snap)
    agg = both.groupBy("email").agg(F.array_sort(F.collect_set("birthDay")).alias("birthdays"),
                                    F.count(F.lit(1)).alias("documents"))
    return agg.where(F.size("birthdays") >= 2).select("email", "birthdays", "documents")


def implausible_birthdays(spark: SparkSession, folder: str, min_year: int = 1900) -> DataFrame:
    """Customer writes whose birthday text is present but unreadable, or a date before
    ``min_year``."""
    writes = customer_writes(read_change_topic(spark, folder), with_birth_text=True)
    reason = (F.when(F.col("birthDay").isNull(), F.lit("unreadable"))
              .when(F.year("birthDay") < min_year, F.lit("before_1900")))
    return (writes.where(F.col("birth_text").isNotNull()).select(
        "partition", "offset", "email", "birth_text", reason.alias("reason"))
        .where(F.col("reason").isNotNull()))


def shared_phone_households(spark: SparkSession, folder: str) -> DataFrame:
    """Current profiles sharing a phone number however it is formatted."""
    profiles = latest_profiles(customer_writes(read_change_topic(spark, folder)))
    digits = profiles.select("email", phone_digits(F.col("phone")).alias("phone_digits")).where(
        F.col("phone_digits").isNotNull() & (F.col("phone_digits") != ""))
    agg = digits.groupBy("phone_digits").agg(F.array_sort(F.collect_set("email")).alias("emails"))
    return agg.select("phone_digits", "emails", F.size("emails").alias("members")).where(F.col("members") >= 2)


def shared_phone_members(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (phone_digits, email) of current profiles whose phone number is
    shared by two or more e-mails, with the household size. Row-per-member output
    stays bounded however widely a number is shared."""
    profiles = latest_profiles(customer_writes(read_change_topic(spark, folder)))
    digits = profiles.select("email", phone_digits(F.col("phone")).alias("phone_digits")).where(
        F.col("phone_digits").isNotNull() & (F.col("phone_digits") != ""))
    sizes = digits.groupBy("phone_digits").agg(F.count(F.lit(1)).cast("int").alias("members"))
    return digits.join(sizes.where(F.col("members") >= 2), "phone_digits").select("phone_digits", "email", "members")


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails connected, transitively, by ever sharing a phone number."""
    writes = customer_writes(read_change_topic(spark, folder)).select("email", "phone")
    snap = snapshot_with_email(read_snapshot(spark, folder)).select("email", "phone")
    docs = writes.unionByName(snap)
    edges = docs.select("email", phone_digits(F.col("phone")).alias("phone_digits")).where(
        F.col("phone_digits").isNotNull() & (F.col("phone_digits") != ""))
    return connected_components(docs.select("email"), edges, "email", "phone_digits")


def validate_change_rows(changes: DataFrame) -> DataFrame:
    """Each considered change record with ``reason``: the first failed check, or null.

    Records whose envelope key names another store key are other data and are left
    out; records without a readable key are checked.
    """
    text = utf8_text(F.col("value"))
    env = change_envelopes(changes.select("*", text.alias("body"), is_json_object(text).alias("_object")),
                           keep=("partition", "offset", "body", "_object"))
    entry = F.get(F.col("zSetEntries"), 0)
    element = entry.getField("element")
    staged = env.select("partition", "offset", "body", "_object",
                        strict_base64_text(F.col("key")).alias("store_key"),
                        entry.isNull().alias("_no_entry"), element.alias("_element"))
    staged = staged.where(F.col("store_key").isNull() | (F.col("store_key") == CUSTOMER_STORE_KEY))
    decoded = F.when(is_padded_base64(F.col("_element")), F.unbase64(F.col("_element")).cast("string"))
    staged = staged.withColumn("_doc_text", decoded)
    docs = staged.select("*", F.inline(F.array(F.from_json(F.col("_doc_text"), CUSTOMER_DOCUMENT_TEXT))))
    docs = docs.withColumn("birthDay", strict_date(F.col("birthDay")))
    fields = [F.col(c) for c in ("customerName", "email", "phone", "birthDay")]
    none_set = F.coalesce(*[c.cast("string") for c in fields]).isNull()
    any_missing = F.lit(False)
    for c in fields:
        any_missing = any_missing | c.isNull()
    reason = (F.when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("not_json"))
              .when(F.col("_no_entry"), F.lit("no_entries"))
              .when(F.col("_doc_text").isNull(), F.lit("bad_base64"))
              .when(~is_json_object(F.col("_doc_text")) | none_set, F.lit("not_customer"))
              .when(any_missing, F.lit("incomplete")))
    return docs.select("partition", "offset", "body", "customerName", "email", "phone", "birthDay",
                       reason.alias("reason"))


def change_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Customer writes in the feed that fail validation, with the reason."""
    checked = validate_change_rows(read_change_topic(spark, folder))
    return checked.where(F.col("reason").isNotNull()).select("partition", "offset", "body", "reason")


# ---------------------------------------------------------------- DuckDB check SQL

CUSTOMER_BIRTH_YEARS_SQL = CHANGES + """
SELECT email, lpad(CAST(year(birthDay) AS VARCHAR), 4, '0') AS birthYear FROM documents
WHERE customerName IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AND birthDay IS NOT NULL"""

DECODE_CUSTOMER_DOCUMENTS_SQL = CHANGES + """
SELECT "partition", "offset", ts AS "timestamp", store_key, customerName, email, phone, birthDay FROM documents"""

DECODE_SNAPSHOT_CUSTOMERS_SQL = with_views(SNAPSHOT_DOCS_VIEW) + """
SELECT member, customerName, email, phone, birthDay, score FROM snapshot_docs"""

LATEST_CUSTOMER_PROFILE_SQL = CHANGES + """
SELECT email, customerName, phone, birthDay, birthYear, updated_at, versions FROM latest_profile"""

CUSTOMER_PROFILE_HISTORY_SQL = CHANGES + """
SELECT "partition", "offset", email, customerName, phone, birthDay, ts AS valid_from,
       lead(ts) OVER (PARTITION BY email ORDER BY ts, "partition", "offset") AS valid_to,
       lead(ts) OVER (PARTITION BY email ORDER BY ts, "partition", "offset") IS NULL AS is_current
FROM (
  SELECT *, lag({'n': customerName, 'p': phone, 'b': birthDay})
              OVER (PARTITION BY email ORDER BY ts, "partition", "offset") AS prev,
            row_number() OVER (PARTITION BY email ORDER BY ts, "partition", "offset") AS rn
  FROM writes)
WHERE rn = 1 OR prev IS DISTINCT FROM {'n': customerName, 'p': phone, 'b': birthDay}"""

CUSTOMER_CHANGE_COUNTS_SQL = CHANGES + """
SELECT email, count(*) AS writes, count(DISTINCT {'n': customerName, 'p': phone, 'b': birthDay}) AS versions,
       count(*) FILTER (WHERE rn > 1 AND phone IS DISTINCT FROM prev_phone) AS phone_changes,
       count(*) FILTER (WHERE rn > 1 AND birthDay IS DISTINCT FROM prev_birthDay) AS birthday_changes,
       min(ts) AS first_write, max(ts) AS last_write
FROM (
  SELECT *, lag(phone) OVER w AS prev_phone, lag(birthDay) OVER w AS prev_birthDay, row_number() OVER w AS rn
  FROM writes WINDOW w AS (PARTITION BY email ORDER BY ts, "partition", "offset"))
GROUP BY email"""

CUSTOMER_DIMENSION_WITH_SNAPSHOT_SQL = CHANGES_AND_SNAPSHOT + """
, snap AS (
  SELECT email, arg_max({'n': customerName, 'p': phone, 'b': birthDay}, member) AS s
  FROM snapshot_docs WHERE email IS NOT NULL GROUP BY email)
SELECT coalesce(f.email, s.email) AS email,
  CASE WHEN f.email IS NOT NULL THEN f.customerName ELSE s.s.n END AS customerName,
  CASE WHEN f.email IS NOT NULL THEN f.phone ELSE s.s.p END AS phone,
  CASE WHEN f.email IS NOT NULL THEN f.birthDay ELSE s.s.b END AS birthDay,
  CASE WHEN f.email IS NOT NULL THEN 'feed' ELSE 'snapshot' END AS source,
  f.updated_at AS updated_at
FROM latest_profile f FULL OUTER JOIN snap s ON f.email = s.email"""

SNAPSHOT_FEED_RECONCILIATION_SQL = CHANGES_AND_SNAPSHOT + """
, snap AS (SELECT DISTINCT email, customerName, phone, birthDay FROM snapshot_docs WHERE email IS NOT NULL),
emails AS (SELECT email FROM latest_profile UNION SELECT email FROM snap)
SELECT e.email,
  CASE WHEN f.email IS NULL THEN 'snapshot_only'
       WHEN NOT EXISTS (SELECT 1 FROM snap s WHERE s.email = e.email) THEN 'feed_only'
       WHEN EXISTS (SELECT 1 FROM snap s WHERE s.email = e.email AND s.customerName IS NOT DISTINCT FROM f.customerName
                    AND s.phone IS NOT DISTINCT FROM f.phone AND s.birthDay IS NOT DISTINCT FROM f.birthDay)
         THEN 'unchanged' ELSE 'changed' END AS status
FROM emails e LEFT JOIN latest_profile f ON e.email = f.email"""

CONFLICTING_BIRTHDAYS_SQL = CHANGES_AND_SNAPSHOT + """
, both_docs AS (
  SELECT email, birthDay FROM writes
  UNION ALL SELECT email, birthDay FROM snapshot_docs WHERE email IS NOT NULL)
SELECT email, list_sort(list_distinct(list(birthDay) FILTER (WHERE birthDay IS NOT NULL))) AS birthdays,
       count(*) AS documents
FROM both_docs GROUP BY email
HAVING count(DISTINCT birthDay) >= 2"""

IMPLAUSIBLE_BIRTHDAYS_SQL = CHANGES + """
SELECT "partition", "offset", email, birth_text,
  CASE WHEN birthDay IS NULL THEN 'unreadable' ELSE 'before_1900' END AS reason
FROM writes WHERE birth_text IS NOT NULL AND (birthDay IS NULL OR year(birthDay) < 1900)"""

SHARED_PHONE_HOUSEHOLDS_SQL = CHANGES + """
, digits AS (
  SELECT email, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM latest_profile),
norm AS (
  SELECT email, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS phone_digits FROM digits)
SELECT phone_digits, list_sort(list_distinct(list(email))) AS emails, CAST(count(DISTINCT email) AS INTEGER) AS members
FROM norm WHERE phone_digits IS NOT NULL AND phone_digits <> ''
GROUP BY phone_digits HAVING count(DISTINCT email) >= 2"""

SHARED_PHONE_MEMBERS_SQL = CHANGES + """
, digits AS (SELECT email, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM latest_profile),
norm AS (SELECT email, CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END AS phone_digits
         FROM digits WHERE d IS NOT NULL AND d <> ''),
sized AS (SELECT phone_digits, CAST(count(*) AS INTEGER) AS members FROM norm GROUP BY phone_digits)
SELECT n.phone_digits, n.email, s.members FROM norm n JOIN sized s USING (phone_digits) WHERE s.members >= 2"""

CHANGE_RECORD_QUARANTINE_SQL = CHANGES + """
SELECT * FROM (
  SELECT "partition", "offset", body,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN entries IS NULL OR json_array_length(entries) = 0 OR e0 IS NULL OR json_type(e0) = 'NULL'
           THEN 'no_entries'
         WHEN doc_text IS NULL THEN 'bad_base64'
         WHEN NOT doc_is_object
              OR (customerName IS NULL AND email IS NULL AND phone IS NULL AND birthDay IS NULL) THEN 'not_customer'
         WHEN customerName IS NULL OR email IS NULL OR phone IS NULL OR birthDay IS NULL THEN 'incomplete'
    END AS reason
  FROM change_docs WHERE store_key IS NULL OR store_key = 'Customer')
WHERE reason IS NOT NULL"""
