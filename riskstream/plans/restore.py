"""Rebuilding the key-value store's sorted sets after a loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.json import expand_parsed
from riskstream.functions.text import strict_base64_text, utf8_text
from riskstream.operators.records import CUSTOMER_STORE_KEY
from riskstream.plans.duckdb_views import CHANGES
from riskstream.schemas import SORTED_SET_WRITES
from riskstream.sources.topics import read_change_topic, read_snapshot


def _field(entry: Column, name: str) -> Column:
    return F.try_variant_get(entry, f"$.{name}", "variant")


def _number(value: Column) -> Column:
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))


def sorted_set_writes(changes: DataFrame) -> DataFrame:
    """Every write of a member in every envelope: timestamp, partition, offset, place (in the
    envelope's array), store_key, member and score. Entries without ``score`` may spell it
    ``Score``. Unreadable envelopes, and keys or members that aren't padded base64, give none."""
    record = ["timestamp", "partition", "offset"]
    envelopes = expand_parsed(changes, utf8_text(F.col("value")), SORTED_SET_WRITES, record)
    entries = envelopes.select(*record, strict_base64_text(F.col("key")).alias("store_key"),
                               F.posexplode("zSetEntries").alias("place", "entry")).where("store_key is not null")
    element = _field(F.col("entry"), "element")
    score = F.coalesce(_field(F.col("entry"), "score"), _field(F.col("entry"), "Score"))
    text = F.when(F.schema_of_variant(element) == "STRING", element.cast("string"))
    return entries.select(*record, "place", "store_key", strict_base64_text(text).alias("member"),
                          _number(score).alias("score")).where("member is not null")


def restored_sorted_sets(spark: SparkSession, folder: str) -> DataFrame:
    """The members of every sorted set with their scores: the dump of the customers' set, and all
    later writes on top of it. A member's last write wins, by record time, position and place
    in the envelope; ``written_at`` is its time, null for members only in the dump."""
    writes = sorted_set_writes(read_change_topic(spark, folder))
    # The dump comes before every record: a null time sorts first.
    dump = read_snapshot(spark, folder).select(
        *[F.lit(None).cast(writes.schema[c].dataType).alias(c) for c in ("timestamp", "partition", "offset", "place")],
        F.lit(CUSTOMER_STORE_KEY).alias("store_key"), "member", "score")
    last = F.max_by(F.struct("score", "timestamp"), F.struct("timestamp", "partition", "offset", "place"))
    return (writes.unionByName(dump).groupBy("store_key", "member").agg(last.alias("last"))
            .select("store_key", "member", "last.score", F.col("last.timestamp").alias("written_at")))


# ---------------------------------------------------------------- DuckDB check SQL

RESTORED_SORTED_SETS_SQL = CHANGES + """
, entries_of AS (
  SELECT ts, "partition", "offset", store_key, unnest(range(json_array_length(entries)::BIGINT)) AS place, entries
  FROM elements WHERE entries IS NOT NULL AND store_key IS NOT NULL
), entry AS (
  SELECT *, json_extract(entries, '$[' || place || ']') AS e FROM entries_of
), fields AS (
  SELECT *, CASE WHEN json_type(e, '$.element') = 'VARCHAR' THEN json_extract_string(e, '$.element') END AS text,
         CASE WHEN json_exists(e, '$.score') THEN json_extract(e, '$.score') ELSE json_extract(e, '$.Score') END AS s
  FROM entry
), all_writes AS (
  SELECT ts, "partition", "offset", place, store_key, decode(from_base64(text)) AS member,
         CASE WHEN json_type(s) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(s AS DOUBLE) END AS score
  FROM fields
  WHERE text IS NOT NULL AND length(text) % 4 = 0 AND regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}')
  UNION ALL
  SELECT TIMESTAMP '0001-01-01', 0, 0, 0, 'Customer', member, score FROM customer_zset
), last AS (
  SELECT store_key, member, arg_max({'score': score, 'ts': ts}, (ts, "partition", "offset", place)) AS w
  FROM all_writes GROUP BY ALL
)
SELECT store_key, member, w.score AS score, CASE WHEN year(w.ts) > 1 THEN w.ts END AS written_at FROM last"""
