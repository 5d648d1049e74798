"""DuckDB views that decode the topic tables by the same rules as the Spark jobs.

The DuckDB check SQL of each job (the ``*_SQL`` constants beside the jobs) starts with
``WITH`` plus the views it needs from here, over tables registered as ``risk_topic``,
``change_topic`` and ``customer_zset``. DuckDB decodes independently of Spark: JSON
types are checked with ``json_type``, so a quoted or mistyped value is null; a date is
the valid ``yyyy-MM-dd`` opening its text; base64 must be padded and well formed.
Timestamps are returned in UTC without a time zone.
"""

from __future__ import annotations

# Risk records: identity, UTC time and parsed fields.
RISK_EVENTS_VIEW = r"""
risk_text AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, "key", "value", topic,
         CASE WHEN "value" IS NOT NULL THEN decode("value") END AS body
  FROM risk_topic
), risk_json AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN body::JSON END AS j
  FROM risk_text
), risk_events AS (
  SELECT "partition", "offset", ts, "key", "value", topic, body, j, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.customer') = 'VARCHAR' THEN json_extract_string(j, '$.customer') END AS customer,
    CASE WHEN json_type(j, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract_string(j, '$.score') AS FLOAT) END AS score,
    CASE WHEN json_type(j, '$.riskDate') = 'VARCHAR'
         THEN json_extract_string(j, '$.riskDate') END AS risk_date_text
  FROM risk_json
), risk AS (
  SELECT *, CASE WHEN regexp_matches(risk_date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(substr(risk_date_text, 1, 10) AS DATE) END AS riskDate
  FROM risk_events
)"""

# Change records: envelope, entry 0, decoded store key and customer document.
CHANGE_DOCS_VIEW = r"""
change_text AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, "key", "value",
         CASE WHEN "value" IS NOT NULL THEN decode("value") END AS body
  FROM change_topic
), change_json AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN body::JSON END AS j
  FROM change_text
), envelopes AS (
  SELECT *, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.key') = 'VARCHAR' THEN json_extract_string(j, '$.key') END AS env_key,
    CASE WHEN json_type(j, '$.zSetEntries') = 'ARRAY' THEN json_extract(j, '$.zSetEntries') END AS entries
  FROM change_json
), entry0 AS (
  SELECT *,
    CASE WHEN entries IS NOT NULL AND json_array_length(entries) > 0 THEN json_extract(entries, '$[0]') END AS e0
  FROM envelopes
), elements AS (
  SELECT *,
    CASE WHEN json_type(e0) = 'OBJECT' AND json_type(e0, '$.element') = 'VARCHAR'
         THEN json_extract_string(e0, '$.element') END AS element,
    CASE WHEN env_key IS NOT NULL AND length(env_key) % 4 = 0
              AND regexp_full_match(env_key, '[A-Za-z0-9+/]*={0,2}')
         THEN decode(from_base64(env_key)) END AS store_key
  FROM entry0
), docs_text AS (
  SELECT *,
    CASE WHEN element IS NOT NULL AND length(element) % 4 = 0
              AND regexp_full_match(element, '[A-Za-z0-9+/]*={0,2}')
         THEN decode(from_base64(element)) END AS doc_text
  FROM elements
), docs_json AS (
  SELECT *, CASE WHEN doc_text IS NOT NULL AND json_valid(doc_text) AND json_type(doc_text) = 'OBJECT'
                 THEN doc_text::JSON END AS dj
  FROM docs_text
), docs_fields AS (
  SELECT "partition", "offset", ts, "key", "value", body, is_object, entries, e0, element, store_key, doc_text,
    dj IS NOT NULL AS doc_is_object,
    CASE WHEN json_type(dj, '$.customerName') = 'VARCHAR' THEN json_extract_string(dj, '$.customerName') END
      AS customerName,
    CASE WHEN json_type(dj, '$.email') = 'VARCHAR' THEN json_extract_string(dj, '$.email') END AS email,
    CASE WHEN json_type(dj, '$.phone') = 'VARCHAR' THEN json_extract_string(dj, '$.phone') END AS phone,
    CASE WHEN json_type(dj, '$.birthDay') = 'VARCHAR' THEN json_extract_string(dj, '$.birthDay') END AS birth_text
  FROM docs_json
), change_docs AS (
  SELECT *, CASE WHEN regexp_matches(birth_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(substr(birth_text, 1, 10) AS DATE) END AS birthDay
  FROM docs_fields
), documents AS (
  SELECT * FROM change_docs WHERE doc_text IS NOT NULL
), writes AS (
  SELECT * FROM documents WHERE store_key = 'Customer' AND email IS NOT NULL
), latest_agg AS (
  SELECT email,
    arg_max({'customerName': customerName, 'phone': phone, 'birthDay': birthDay, 'ts': ts,
             'partition': "partition", 'offset': "offset"}, (ts, "partition", "offset")) AS w,
    count(*) AS versions
  FROM writes GROUP BY email
), latest_profile AS (
  SELECT email, w.customerName AS customerName, w.phone AS phone, w.birthDay AS birthDay,
    CAST(year(w.birthDay) AS INTEGER) AS birthYear, w.ts AS updated_at, versions,
    w."partition" AS "partition", w."offset" AS "offset"
  FROM latest_agg
)"""

# Sorted-set dump members parsed as plain JSON documents.
SNAPSHOT_DOCS_VIEW = r"""
snap_json AS (
  SELECT member, score, CASE WHEN json_valid(member) AND json_type(member) = 'OBJECT' THEN member::JSON END AS sj
  FROM customer_zset
), snap_fields AS (
  SELECT member, score,
    CASE WHEN json_type(sj, '$.customerName') = 'VARCHAR' THEN json_extract_string(sj, '$.customerName') END
      AS customerName,
    CASE WHEN json_type(sj, '$.email') = 'VARCHAR' THEN json_extract_string(sj, '$.email') END AS email,
    CASE WHEN json_type(sj, '$.phone') = 'VARCHAR' THEN json_extract_string(sj, '$.phone') END AS phone,
    CASE WHEN json_type(sj, '$.birthDay') = 'VARCHAR' THEN json_extract_string(sj, '$.birthDay') END AS birth_text
  FROM snap_json
), snapshot_docs AS (
  SELECT member, customerName, email, phone,
    CASE WHEN regexp_matches(birth_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(substr(birth_text, 1, 10) AS DATE) END AS birthDay, score
  FROM snap_fields
)"""

# Enrichment join: risk rows paired with every document of the same e-mail.
ENRICHED_VIEW = r"""
enrich_docs AS (
  SELECT "partition" AS doc_partition, "offset" AS doc_offset, ts AS doc_ts, email, birthDay,
         CAST(year(birthDay) AS INTEGER) AS birthYear
  FROM documents
  WHERE email IS NOT NULL
), enriched AS (
  SELECT r."partition", r."offset", r.ts, r.customer, r.score, r.riskDate, d.*
  FROM risk r JOIN enrich_docs d ON r.customer = d.email
)"""


def with_views(*views: str) -> str:
    """``WITH`` followed by the given views, ready for a final SELECT."""
    return "WITH " + ",\n".join(v.strip() for v in views) + "\n"


RISK = with_views(RISK_EVENTS_VIEW)
CHANGES = with_views(CHANGE_DOCS_VIEW)
CHANGES_AND_SNAPSHOT = with_views(CHANGE_DOCS_VIEW, SNAPSHOT_DOCS_VIEW)
RISK_AND_CHANGES = with_views(RISK_EVENTS_VIEW, CHANGE_DOCS_VIEW)
ENRICHMENT = with_views(RISK_EVENTS_VIEW, CHANGE_DOCS_VIEW, ENRICHED_VIEW)
ALL_TABLES = with_views(RISK_EVENTS_VIEW, CHANGE_DOCS_VIEW, SNAPSHOT_DOCS_VIEW)
