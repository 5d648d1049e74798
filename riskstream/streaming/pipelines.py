"""The risk jobs as Structured Streaming queries.

Sources are any streaming DataFrames in the topic record layout: Kafka through
:func:`riskstream.sources.kafka_topic_stream`, or landed Parquet files through
:func:`riskstream.sources.topic_file_stream`. The transforms are the batch ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.operators.skew import salted_inner_join
from riskstream.plans.customers import (complete_customer_rows, dimension_rows, latest_profiles, snapshot_with_email,
                                        validate_change_rows)
from riskstream.plans.enrichment import enrichment_documents, keyed_json, risk_rows
from riskstream.plans.risk import risk_score_rows, validate_risk_rows
from riskstream.plans.streams import risk_event_times
from riskstream.operators.records import customer_writes
from riskstream.plans.topics import archive_rows
from riskstream.schemas import TOPIC_RECORD
from riskstream.streaming.jobs import (keyed_append_merge, latest_wins_merge, path_exists, read_versioned,
                                       start_batch_handler, start_console, start_file_sink, start_kafka_sink,
                                       write_versioned)


# ---------------------------------------------------------------- console views

def console_risk_scores(risk_stream: DataFrame) -> StreamingQuery:
    """Print every risk record's (customer, score) as it arrives; no checkpoint, so
    each start replays the topic from its starting offsets."""
    return start_console(risk_score_rows(risk_stream))


def console_customer_birth_years(change_stream: DataFrame) -> StreamingQuery:
    """Print (email, birthYear) of every complete customer document as it arrives."""
    return start_console(complete_customer_rows(change_stream))


# ---------------------------------------------------------------- the enrichment publisher

def enriched_stream(risk_stream: DataFrame, change_stream: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Stream-stream inner join of risk rows and customer documents on e-mail.

    No watermark and no time bound: a score waits in state for its customer and a
    customer for its scores, across restarts, as long as the checkpoint lives. With a
    static ``hot`` list (hot_key, hot_rows), hot customers are salted so their state
    and probes are spread over several state-store partitions.
    """
    risk = risk_rows(risk_stream)
    docs = enrichment_documents(change_stream)
    if hot is None:
        return risk.join(docs, risk["customer"] == docs["email"], "inner")
    return salted_inner_join(risk, docs, "customer", "email", ["partition", "offset"], hot)


def start_keyed_json_to_kafka(risk_stream: DataFrame, change_stream: DataFrame, servers: str, topic: str,
                              checkpoint: str, hot: DataFrame | None = None, **trigger) -> StreamingQuery:
    """Publish every enriched score as a keyed JSON record to a Kafka topic."""
    return start_kafka_sink(keyed_json(enriched_stream(risk_stream, change_stream, hot)), servers, topic,
                            checkpoint, **trigger)


def start_keyed_json_to_files(risk_stream: DataFrame, change_stream: DataFrame, path: str, checkpoint: str,
                              hot: DataFrame | None = None, **trigger) -> StreamingQuery:
    """The same publisher writing (key, value) rows to Parquet files."""
    return start_file_sink(keyed_json(enriched_stream(risk_stream, change_stream, hot)), path, checkpoint,
                           **trigger)


def start_enriched_by_day(risk_stream: DataFrame, change_stream: DataFrame, path: str, checkpoint: str,
                          **trigger) -> StreamingQuery:
    """Append enriched scores to files in one folder per risk date (null dates in the
    default partition folder)."""
    rows = enriched_stream(risk_stream, change_stream).select("customer", "score", "email", "birthYear", "riskDate")
    return start_file_sink(rows, path, checkpoint, partition_by=["riskDate"], **trigger)


def start_idempotent_results(risk_stream: DataFrame, change_stream: DataFrame, table_path: str, checkpoint: str,
                             **trigger) -> StreamingQuery:
    """Merge enriched scores into a table keyed by both source records' identities;
    replays and re-runs leave it unchanged."""
    rows = enriched_stream(risk_stream, change_stream).select(
        F.col("partition").alias("risk_partition"), F.col("offset").alias("risk_offset"),
        "doc_partition", "doc_offset", "customer", "score", "email", "birthYear")
    key = ["risk_partition", "risk_offset", "doc_partition", "doc_offset"]
    return start_batch_handler(rows, keyed_append_merge(table_path, key), checkpoint, **trigger)


# ---------------------------------------------------------------- tables maintained by merges

def start_profile_upserts(change_stream: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the profile dimension keyed by e-mail current as the change feed arrives.

    Each micro-batch's customer writes are added, by record identity, to a write log
    beside the table (re-running a batch or replaying records adds nothing); the
    dimension is then re-derived from the log: the last write per e-mail in
    (timestamp, partition, offset) order wins whole, so a late-arriving older write
    never overwrites a newer one, and ``versions`` counts every write.
    """
    writes_path = f"{table_path}/_writes"
    add_writes = keyed_append_merge(writes_path, ["partition", "offset"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        writes = customer_writes(batch).select("email", "customerName", "phone", "birthDay", "timestamp",
                                               "partition", "offset")
        add_writes(writes, batch_id)
        all_writes = read_versioned(batch.sparkSession, writes_path)[1]
        profiles = latest_profiles(all_writes).select("email", "customerName", "phone", "birthDay", "birthYear",
                                                      "updated_at", "versions")
        write_versioned(profiles, table_path)

    return start_batch_handler(change_stream, merge, checkpoint, **trigger)


def start_risk_validation(risk_stream: DataFrame, clean_path: str, quarantine_path: str,
                          checkpoint: str, **trigger) -> tuple[StreamingQuery, StreamingQuery]:
    """Split risk records into a clean table and a quarantine table with the reason;
    a bad record never stops the stream. Two file-sink queries (checkpoints under
    ``checkpoint``) give each table exactly-once output across restarts."""
    checked = validate_risk_rows(risk_stream)
    clean = checked.where(F.col("reason").isNull()).drop("reason", "body")
    bad = checked.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "body", "reason")
    return (start_file_sink(clean, clean_path, f"{checkpoint}/clean", **trigger),
            start_file_sink(bad, quarantine_path, f"{checkpoint}/quarantine", **trigger))


# ---------------------------------------------------------------- event-time streams

def hourly_windows_stream(risk_stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Counts and mean scores in tumbling one-hour windows of record time, emitted once
    when the watermark passes the window's end (append mode)."""
    ev = risk_rows(risk_stream).withWatermark("timestamp", lateness)
    agg = ev.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count("score").alias("scored"), F.avg("score").alias("avg_score"),
        F.size(F.collect_set("customer")).cast("bigint").alias("customers"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records", "scored", "avg_score", "customers")


def watermarked_counts_stream(risk_stream: DataFrame, window: str = "1 hour", lateness: str = "2 hours") -> DataFrame:
    """Risk records per event-time window; records older than the watermark (the
    largest event time seen, minus ``lateness``) are dropped."""
    ev = risk_event_times(risk_stream, ()).where(F.col("event_time").isNotNull())
    agg = ev.withWatermark("event_time", lateness).groupBy(F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("records"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")


def dedup_within_watermark_stream(risk_stream: DataFrame, bound: str = "10 minutes") -> DataFrame:
    """Drop repeated (key, value) records, remembering each body for ``bound`` of
    record time; state older than the watermark is evicted."""
    return (risk_stream.withWatermark("timestamp", bound)
            .dropDuplicatesWithinWatermark(["key", "value"])
            .select("partition", "offset", "timestamp", "key", "value"))


# ---------------------------------------------------------------- more tables fed by streams

def start_raw_archive(topic_stream: DataFrame, path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Land raw records unchanged in a table partitioned by UTC day.

    Each micro-batch keeps only record identities (topic, partition, offset) not yet
    in the archive, comparing against the archive's partitions for the batch's days
    only, so re-running from an older checkpoint or replaying input adds nothing.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = archive_rows(batch).dropDuplicates(["topic", "partition", "offset"])
        days = [r[0] for r in rows.select("day").distinct().collect()]
        if not days:
            return
        if path_exists(spark, path):
            existing = spark.read.parquet(path).where(F.col("day").isin(days)).select("topic", "partition", "offset")
            rows = rows.join(existing, ["topic", "partition", "offset"], "left_anti")
        rows.write.mode("append").partitionBy("day").parquet(path)

    return start_batch_handler(topic_stream, land, checkpoint, **trigger)


def seed_dimension(snapshot: DataFrame, table_path: str) -> None:
    """Write the customer dimension's starting state from the sorted-set dump."""
    no_changes = snapshot.sparkSession.createDataFrame([], TOPIC_RECORD)
    rows = dimension_rows(customer_writes(no_changes), snapshot_with_email(snapshot))
    write_versioned(rows.withColumn("partition", F.lit(None).cast("int")).withColumn("offset", F.lit(None).cast("long")),
                    table_path, "seeded from the dump")


def start_dimension_upserts(change_stream: DataFrame, table_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge the change feed into a dimension seeded by :func:`seed_dimension`: the
    last write per e-mail replaces the dump's member (source 'feed')."""
    order = ["updated_at", "partition", "offset"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_profiles(customer_writes(batch)).select(
            "email", "customerName", "phone", "birthDay", F.lit("feed").alias("source"), "updated_at",
            "partition", "offset")
        latest_wins_merge(table_path, ["email"], order)(latest, batch_id)

    return start_batch_handler(change_stream, merge, checkpoint, **trigger)


def time_bounded_stream(risk_stream: DataFrame, change_stream: DataFrame, before: str = "7 days",
                        after: str = "1 hour") -> DataFrame:
    """Stream-stream join limited to documents written within [risk time - ``before``,
    risk time + ``after``]. Both sides carry watermarks, so Spark drops join state
    once no future row can fall in the band."""
    risk = risk_rows(risk_stream).withWatermark("timestamp", after)
    docs = enrichment_documents(change_stream).withWatermark("doc_timestamp", before)
    band = ((risk["customer"] == docs["email"])
            & (docs["doc_timestamp"] >= risk["timestamp"] - F.expr(f"INTERVAL {before}"))
            & (docs["doc_timestamp"] <= risk["timestamp"] + F.expr(f"INTERVAL {after}")))
    return risk.join(docs, band, "inner").select(
        "customer", "score", "email", "birthYear", F.col("timestamp").alias("risk_timestamp"), "doc_timestamp")


def dimension_enriched_stream(risk_stream: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stream-static join of risk records to a static dimension table (one row per
    e-mail); the dimension is re-read at each micro-batch's planning."""
    risk = risk_rows(risk_stream)
    dim = dimension.select("email", F.year("birthDay").alias("birthYear"))
    return risk.join(dim, risk["customer"] == dim["email"], "inner").select(
        "partition", "offset", "customer", "score", "riskDate", "birthYear")


def start_birth_year_stats(risk_stream: DataFrame, change_stream: DataFrame, table_path: str, checkpoint: str,
                           **trigger) -> StreamingQuery:
    """Keep per-birth-year score statistics current as enriched rows arrive.

    Each micro-batch's new joined rows are reduced to (count, sum, min, max) per
    birth year and added to the stored totals. The table records the checkpoint and
    batch it last applied, so a batch re-run after a failure is not added twice.
    """
    joined = enriched_stream(risk_stream, change_stream).where(
        F.col("birthYear").isNotNull() & F.col("score").isNotNull())

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, current, marker = read_versioned(spark, table_path)
        applied = f"{checkpoint}#{batch_id}"
        if marker == applied:
            # Already added before a restart; the batch is still consumed in full, as
            # a stateful query requires, but adds nothing.
            batch.write.format("noop").mode("overwrite").save()
            return
        part = batch.groupBy("birthYear").agg(
            F.count(F.lit(1)).alias("scores"), F.sum(F.col("score").cast("double")).alias("score_sum"),
            F.min("score").alias("min_score"), F.max("score").alias("max_score"))
        rows = part if current is None else current.select(part.columns).unionByName(part)
        merged = rows.groupBy("birthYear").agg(
            F.sum("scores").alias("scores"), F.sum("score_sum").alias("score_sum"),
            F.min("min_score").alias("min_score"), F.max("max_score").alias("max_score"))
        write_versioned(merged.withColumn("avg_score", F.col("score_sum") / F.col("scores")), table_path, applied)

    return start_batch_handler(joined, add, checkpoint, **trigger)


def start_change_validation(change_stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                            **trigger) -> tuple[StreamingQuery, StreamingQuery]:
    """Split customer writes into a clean table and a quarantine table with the
    reason, as two exactly-once file-sink queries."""
    checked = validate_change_rows(change_stream)
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select("partition", "offset", "body", "reason")
    return (start_file_sink(clean, clean_path, f"{checkpoint}/clean", **trigger),
            start_file_sink(bad, quarantine_path, f"{checkpoint}/quarantine", **trigger))


# ---------------------------------------------------------------- current-state views

EWMA_STATE = "ewma double, scored long, last_at timestamp, last_partition int, last_offset long"
EWMA_OUTPUT = "customer string, scored long, ewma double, last_at timestamp"


def _ewma_fold(alpha: float):
    def fold(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            ewma, scored, last_at, last_partition, last_offset = state.get
        else:
            ewma, scored, last_at, last_partition, last_offset = None, 0, None, None, None
        pdf = pdf.sort_values(["timestamp", "partition", "offset"], kind="stable")
        for score, at, part, off in zip(pdf["score"], pdf["timestamp"], pdf["partition"], pdf["offset"]):
            ewma = float(score) if ewma is None else alpha * float(score) + (1.0 - alpha) * ewma
            scored += 1
            last_at, last_partition, last_offset = at, int(part), int(off)
        state.update((ewma, scored, last_at, last_partition, last_offset))
        yield pd.DataFrame({"customer": [key[0]], "scored": [scored], "ewma": [ewma], "last_at": [last_at]})
    return fold


def ewma_stream(risk_stream: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Each customer's exponentially weighted moving average, updated as scores
    arrive (update mode). The state per customer is the smoothed value, the count
    and the last record; each micro-batch's scores of a customer are folded in in
    (timestamp, partition, offset) order, so the result equals the batch job when
    records arrive in that order. One customer's rows of one micro-batch meet in one
    group, a size bounded by the trigger's rate limit, not by the topic."""
    scored = risk_rows(risk_stream).where(F.col("customer").isNotNull() & F.col("score").isNotNull())
    return (scored.select("customer", "score", "timestamp", "partition", "offset").groupBy("customer")
            .applyInPandasWithState(_ewma_fold(alpha), EWMA_OUTPUT, EWMA_STATE, "Update", "NoTimeout"))


def latest_scores_stream(risk_stream: DataFrame) -> DataFrame:
    """Each customer's most recent score (by record order) and score count, kept in
    aggregation state and emitted for the customers a micro-batch changed (update
    mode). ``max_by`` over (timestamp, partition, offset) makes late-arriving older
    records harmless."""
    scored = risk_rows(risk_stream).where(F.col("customer").isNotNull() & F.col("score").isNotNull())
    last = F.max_by(F.struct("score", "riskDate", "timestamp"), F.struct("timestamp", "partition", "offset"))
    agg = scored.groupBy("customer").agg(last.alias("l"), F.count(F.lit(1)).alias("scored"))
    return agg.select("customer", "l.score", "l.riskDate", F.col("l.timestamp").alias("at"), "scored")


def start_current_state_table(view: DataFrame, table_path: str, key: list[str], order: list[str], checkpoint: str,
                              **trigger) -> StreamingQuery:
    """Keep an update-mode view's latest row per key in a versioned table."""
    return start_batch_handler(view, latest_wins_merge(table_path, key, order), checkpoint, output_mode="update",
                               **trigger)
