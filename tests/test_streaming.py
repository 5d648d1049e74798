"""Streaming jobs: the same rows as batch however input is cut into micro-batches,
resumption from a checkpoint, and idempotent table merges."""

import datetime as dt
import json
import subprocess
import sys

from pyspark.sql import functions as F

from riskstream.plans.customers import complete_customer_rows
from riskstream.plans.enrichment import enriched_rows, keyed_json
from riskstream.plans.risk import risk_score_rows
from riskstream.plans.streams import hourly_window_rows
from riskstream.sources.topics import topic_file_stream
from riskstream.operators.steps import risk_scores_chain
from riskstream.streaming.jobs import kafka_sink_options, read_printed, read_table, run_until_done, start_file_sink
from riskstream.plans.customers import (change_record_quarantine, customer_dimension_with_snapshot,
                                        customer_profile_history, write_profile_history)
from riskstream.plans.enrichment import (customer_risk_profile_export, enriched_risk_by_day_folders,
                                         risk_by_birth_year, risk_results_idempotent_table,
                                         risk_with_birth_year_time_bounded, risk_with_dimension_birth_year,
                                         write_profile_export)
from riskstream.plans.topics import archive_rows
from riskstream.streaming.pipelines import (dedup_within_watermark_stream,
                                            dimension_enriched_stream, hourly_windows_stream, seed_dimension,
                                            start_birth_year_stats, start_change_validation,
                                            start_dimension_upserts, start_enriched_by_day,
                                            start_idempotent_results, start_keyed_json_to_files,
                                            start_profile_upserts, start_raw_archive, start_risk_validation,
                                            time_bounded_stream)


def raw_topic_archive_rows(records):
    return archive_rows(records).dropDuplicates(["topic", "partition", "offset"])
from tests.compare import multiset_diff
from tests.conftest import scale_folder
from tests.records import b64, customer_doc, envelope, risk_body, topic_frame, topic_rows


def land_in_chunks(df, folder, chunks, order=("partition", "offset")):
    """Append a small table to a folder as ``chunks`` files, earliest first by the
    leading ``order`` column (equal ranges of its values)."""
    lead = F.col(order[0])
    pos = F.unix_micros(lead) if order[0] == "timestamp" else lead.cast("long")
    lo, hi = df.select(F.min(pos), F.max(pos)).first()
    width = (hi - lo + 1) / float(chunks)
    ranked = df.withColumn("_chunk", (F.floor((pos - F.lit(lo)) / F.lit(width)) + 1).cast("int"))
    for i in range(1, chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_equals_batch_for_core_jobs(spark, tmp_path):
    src = scale_folder("sf0.001")
    risk = spark.read.parquet(f"{src}/risk_topic.parquet")
    changes = spark.read.parquet(f"{src}/change_topic.parquet")
    land_in_chunks(risk, str(tmp_path / "risk"), 4)
    land_in_chunks(changes, str(tmp_path / "changes"), 3)

    risk_stream = topic_file_stream(spark, str(tmp_path / "risk"), max_files_per_trigger=1)
    change_stream = topic_file_stream(spark, str(tmp_path / "changes"), max_files_per_trigger=1)

    out = tmp_path / "out"
    q1 = start_file_sink(risk_score_rows(risk_stream), str(out / "scores"), str(tmp_path / "ck1"), available_now=True)
    q2 = start_file_sink(complete_customer_rows(change_stream), str(out / "years"), str(tmp_path / "ck2"),
                         available_now=True)
    q3 = start_keyed_json_to_files(risk_stream, change_stream, str(out / "json"), str(tmp_path / "ck3"),
                                   available_now=True)
    for q in (q1, q2, q3):
        run_until_done(q)

    for name, batch in (("scores", risk_score_rows(risk)), ("years", complete_customer_rows(changes)),
                        ("json", keyed_json(enriched_rows(risk, changes)))):
        extra, missing = multiset_diff(rows(spark.read.parquet(str(out / name))), rows(batch))
        assert not extra and not missing, name


def test_join_resumes_after_restart(spark, tmp_path):
    t0 = dt.datetime(2026, 2, 1)
    risk_dir, change_dir = str(tmp_path / "risk"), str(tmp_path / "changes")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")

    def land(bodies, folder, topic, first_offset):
        recs = topic_rows(bodies, topic, start=t0 + dt.timedelta(hours=first_offset))
        recs = [r[:4] + (r[4] + first_offset,) + r[5:] for r in recs]
        topic_frame(spark, recs).coalesce(1).write.mode("append").parquet(folder)

    def run():
        q = start_keyed_json_to_files(topic_file_stream(spark, risk_dir), topic_file_stream(spark, change_dir),
                                      sink, ck, available_now=True)
        run_until_done(q)
        return sorted(r.key for r in spark.read.parquet(sink).collect())

    doc_a = envelope(b64(customer_doc("A", "a@x.test", "1", "1950-01-01")))
    doc_b = envelope(b64(customer_doc("B", "b@x.test", "2", "1960-01-01")))
    land([risk_body("a@x.test", 1.0), risk_body("b@x.test", 2.0)], risk_dir, "risk-events", 0)
    land([doc_a], change_dir, "store-changes", 0)
    assert run() == ["a@x.test"]
    land([doc_b, doc_a], change_dir, "store-changes", 1)
    assert run() == ["a@x.test", "a@x.test", "b@x.test"]
    assert run() == ["a@x.test", "a@x.test", "b@x.test"]


def test_profile_upserts_are_idempotent(spark, tmp_path):
    src, table = str(tmp_path / "changes"), str(tmp_path / "profiles")
    bodies = [envelope(b64(customer_doc("A", "a@x.test", "1", "1950-01-01"))),
              envelope(b64(customer_doc("A2", "a@x.test", "9", "1950-01-01"))),
              envelope(b64(customer_doc("B", "b@x.test", "2", None)))]
    recs = topic_rows(bodies, "store-changes")
    topic_frame(spark, recs[:2]).coalesce(1).write.mode("append").parquet(src)
    run_until_done(start_profile_upserts(topic_file_stream(spark, src), table, str(tmp_path / "ck"),
                                         available_now=True))
    topic_frame(spark, recs[2:]).coalesce(1).write.mode("append").parquet(src)
    # An older write replayed later must not overwrite the newer one.
    topic_frame(spark, recs[:1]).coalesce(1).write.mode("append").parquet(src)
    run_until_done(start_profile_upserts(topic_file_stream(spark, src), table, str(tmp_path / "ck"),
                                         available_now=True))
    got = {r.email: (r.customerName, r.phone, r.versions) for r in read_table(spark, table).collect()}
    assert got == {"a@x.test": ("A2", "9", 2), "b@x.test": ("B", "2", 1)}


def test_profile_upserts_equal_batch_over_many_batches(spark, tmp_path):
    from riskstream.plans.customers import latest_customer_profile
    src = scale_folder("sf0.001")
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 4)
    table = str(tmp_path / "profiles")
    run_until_done(start_profile_upserts(topic_file_stream(spark, str(tmp_path / "changes"), max_files_per_trigger=1),
                                         table, str(tmp_path / "ck"), available_now=True))
    extra, missing = multiset_diff(rows(read_table(spark, table)), rows(latest_customer_profile(spark, src)))
    assert not extra and not missing


def test_risk_validation_routes_every_record(spark, tmp_path):
    src = str(tmp_path / "risk")
    bodies = [risk_body("a@x.test", 1.0), "not json", None, risk_body("a@x.test", "x"), risk_body("b@x.test", 2.0)]
    topic_frame(spark, topic_rows(bodies, "risk-events")).coalesce(1).write.parquet(src)
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    for q in start_risk_validation(topic_file_stream(spark, src), clean, bad, str(tmp_path / "ck"),
                                   available_now=True):
        run_until_done(q)
    assert sorted(r.offset for r in spark.read.parquet(clean).collect()) == [0, 4]
    assert sorted((r.offset, r.reason) for r in spark.read.parquet(bad).collect()) == [
        (1, "not_json"), (2, "not_json"), (3, "bad_score")]


def test_hourly_windows_emit_closed_windows_once(spark, tmp_path):
    src = scale_folder("sf0.001")
    risk = spark.read.parquet(f"{src}/risk_topic.parquet")
    # Records arrive in time order here, so none is later than the lateness bound.
    land_in_chunks(risk, str(tmp_path / "risk"), 3, order=("timestamp", "partition", "offset"))
    out = str(tmp_path / "windows")
    run_until_done(start_file_sink(hourly_windows_stream(topic_file_stream(spark, str(tmp_path / "risk"),
                                                                           max_files_per_trigger=1)),
                                   out, str(tmp_path / "ck"), available_now=True))
    streamed = rows(spark.read.parquet(out))
    batch = {r[0]: r for r in rows(hourly_window_rows(risk))}
    starts = [r[0] for r in streamed]
    assert streamed and len(starts) == len(set(starts))
    extra, _ = multiset_diff(streamed, [batch[s] for s in starts])
    assert not extra


def test_dedup_within_watermark(spark, tmp_path):
    src = str(tmp_path / "risk")
    body = risk_body("a@x.test", 1.0)
    recs = topic_rows([body, body, risk_body("b@x.test", 2.0)], "risk-events", keys=["a", "a", "b"])
    topic_frame(spark, recs).coalesce(1).write.parquet(src)
    out = str(tmp_path / "dedup")
    run_until_done(start_file_sink(dedup_within_watermark_stream(topic_file_stream(spark, src)), out,
                                   str(tmp_path / "ck"), available_now=True))
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [0, 2]


CONSOLE = """
import sys, time
from riskstream.operators.steps import risk_scores_chain, write_console
from riskstream.session import build_session
from riskstream.sources.topics import topic_file_stream
from riskstream.streaming.jobs import run_until_done, start_console

spark = build_session("local[4]", shuffle_partitions=2, extra={"spark.driver.maxResultSize": "200k"})
spark.sparkContext.setLogLevel("OFF")
folder, log, *checkpoints = sys.argv[1:]
for number, checkpoint in enumerate(checkpoints):
    view = risk_scores_chain(topic_file_stream(spark, folder, max_files_per_trigger=1))
    run_until_done(write_console(view, log, checkpoint, label=f"run{number}", available_now=True))
query = start_console(risk_scores_chain(topic_file_stream(spark, folder)))
query.processAllAvailable()
query.stop()
time.sleep(2)  # for the last lines to arrive
spark.stop()
"""


def test_console_prints_and_keeps_every_row_once(spark, tmp_path):
    # More rows than may be sent to the process that starts the stream.
    bodies = [risk_body(f"c{i % 7000}@x.test", i / 2) for i in range(20_000)] + [None, "no json"]
    records = topic_frame(spark, topic_rows(bodies, "risk-events"))
    land_in_chunks(records, str(tmp_path / "risk"), 3)
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "ck")
    # Going on from the checkpoint prints nothing more, nor do batches that are run again.
    out = subprocess.run([sys.executable, "-c", CONSOLE, str(tmp_path / "risk"), log, checkpoint, checkpoint, str(tmp_path / "before any commit")],
                         stdout=subprocess.PIPE, stderr=subprocess.STDOUT, text=True, check=True, timeout=300).stdout.splitlines()
    view = risk_scores_chain(records)
    want = rows(view)
    lines = sorted(json.dumps(dict(zip(view.columns, r)), separators=(",", ":")) for r in want)
    assert sorted(line.split("] ", 1)[1] for line in out if line.startswith("run0[")) == lines
    assert not [line for line in out if line.startswith(("run1[", "run2["))]
    assert sorted(line.split("] ", 1)[1] for line in out if line.startswith("[0] ")) == lines
    extra, missing = multiset_diff(rows(read_printed(spark, log, view.schema)), want)
    assert not extra and not missing


def test_kafka_sink_options():
    assert kafka_sink_options("broker:9092", "risk-results", "/shared/ck") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "risk-results", "checkpointLocation": "/shared/ck"}


def test_raw_archive_never_stores_a_record_twice(spark, tmp_path):
    src = scale_folder("sf0.001")
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 2)
    archive = str(tmp_path / "archive")
    for run in range(2):  # the second run starts from a fresh checkpoint and replays everything
        run_until_done(start_raw_archive(topic_file_stream(spark, str(tmp_path / "changes")), archive,
                                         str(tmp_path / f"ck{run}"), available_now=True))
    stored = spark.read.parquet(archive)
    batch = raw_topic_archive_rows(spark.read.parquet(f"{src}/change_topic.parquet"))
    extra, missing = multiset_diff(rows(stored.select(*batch.columns)), rows(batch))
    assert not extra and not missing


def test_dimension_seeded_from_dump_then_fed(spark, tmp_path):
    src = scale_folder("sf0.001")
    table = str(tmp_path / "dimension")
    seed_dimension(spark.read.parquet(f"{src}/customer_zset.parquet"), table)
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 3,
                   order=("timestamp", "partition", "offset"))
    run_until_done(start_dimension_upserts(topic_file_stream(spark, str(tmp_path / "changes"),
                                                             max_files_per_trigger=1),
                                           table, str(tmp_path / "ck"), available_now=True))
    got = read_table(spark, table).select("email", "customerName", "phone", "birthDay", "source", "updated_at")
    want = customer_dimension_with_snapshot(spark, src)
    extra, missing = multiset_diff(rows(got), rows(want))
    assert not extra and not missing


def test_time_bounded_stream_equals_batch(spark, tmp_path):
    src = scale_folder("sf0.001")
    order = ("timestamp", "partition", "offset")
    land_in_chunks(spark.read.parquet(f"{src}/risk_topic.parquet"), str(tmp_path / "risk"), 2, order=order)
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 2, order=order)
    out = str(tmp_path / "out")
    run_until_done(start_file_sink(time_bounded_stream(topic_file_stream(spark, str(tmp_path / "risk")),
                                                       topic_file_stream(spark, str(tmp_path / "changes"))),
                                   out, str(tmp_path / "ck"), available_now=True))
    extra, missing = multiset_diff(rows(spark.read.parquet(out)),
                                   rows(risk_with_birth_year_time_bounded(spark, src)))
    assert not extra and not missing


def test_birth_year_stats_stream_equals_batch(spark, tmp_path):
    src = scale_folder("sf0.001")
    land_in_chunks(spark.read.parquet(f"{src}/risk_topic.parquet"), str(tmp_path / "risk"), 3)
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 2)
    table = str(tmp_path / "stats")
    run_until_done(start_birth_year_stats(topic_file_stream(spark, str(tmp_path / "risk"), max_files_per_trigger=1),
                                          topic_file_stream(spark, str(tmp_path / "changes"), max_files_per_trigger=1),
                                          table, str(tmp_path / "ck"), available_now=True))
    got = read_table(spark, table).select("birthYear", "scores", "avg_score", "min_score", "max_score")
    extra, missing = multiset_diff(rows(got), rows(risk_by_birth_year(spark, src)))
    assert not extra and not missing


def test_day_folders_idempotent_table_and_static_dimension(spark, tmp_path):
    src = scale_folder("sf0.001")
    land_in_chunks(spark.read.parquet(f"{src}/risk_topic.parquet"), str(tmp_path / "risk"), 2)
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 2)

    def streams():
        return topic_file_stream(spark, str(tmp_path / "risk")), topic_file_stream(spark, str(tmp_path / "changes"))

    days = str(tmp_path / "days")
    run_until_done(start_enriched_by_day(*streams(), days, str(tmp_path / "ck1"), available_now=True))
    by_day = spark.read.parquet(days)
    extra, missing = multiset_diff(rows(by_day.select("customer", "score", "email", "birthYear", "riskDate")),
                                   rows(enriched_risk_by_day_folders(spark, src)))
    assert not extra and not missing
    assert any(p.name == "riskDate=__HIVE_DEFAULT_PARTITION__" for p in (tmp_path / "days").iterdir())

    table = str(tmp_path / "results")
    for run in range(2):  # a second run from a fresh checkpoint replays every record
        run_until_done(start_idempotent_results(*streams(), table, str(tmp_path / f"ck2-{run}"), available_now=True))
    extra, missing = multiset_diff(rows(read_table(spark, table)), rows(risk_results_idempotent_table(spark, src)))
    assert not extra and not missing

    dim = customer_dimension_with_snapshot(spark, src)
    out = str(tmp_path / "dim")
    run_until_done(start_file_sink(dimension_enriched_stream(streams()[0], dim), out, str(tmp_path / "ck3"),
                                   available_now=True))
    extra, missing = multiset_diff(rows(spark.read.parquet(out)), rows(risk_with_dimension_birth_year(spark, src)))
    assert not extra and not missing


def test_change_validation_routes_every_customer_write(spark, tmp_path):
    src = scale_folder("sf0.001")
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 2)
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    for q in start_change_validation(topic_file_stream(spark, str(tmp_path / "changes")), clean, bad,
                                     str(tmp_path / "ck"), available_now=True):
        run_until_done(q)
    extra, missing = multiset_diff(rows(spark.read.parquet(bad).select("partition", "offset", "body", "reason")),
                                   rows(change_record_quarantine(spark, src)))
    assert not extra and not missing


def test_table_writers_publish_whole_versions(spark, tmp_path):
    src = scale_folder("sf0.001")
    table = str(tmp_path / "history")
    assert write_profile_history(spark, src, table).startswith("v000000000000-")
    assert write_profile_history(spark, src, table).startswith("v000000000001-")
    extra, missing = multiset_diff(rows(read_table(spark, table)), rows(customer_profile_history(spark, src)))
    assert not extra and not missing
    export = str(tmp_path / "export")
    write_profile_export(spark, src, export)
    assert read_table(spark, export).count() == customer_risk_profile_export(spark, src).count()


def test_salted_stream_join_equals_batch(spark, tmp_path):
    from riskstream.operators.skew import hot_keys
    src = scale_folder("sf0.001")
    risk = spark.read.parquet(f"{src}/risk_topic.parquet")
    land_in_chunks(risk, str(tmp_path / "risk"), 3)
    land_in_chunks(spark.read.parquet(f"{src}/change_topic.parquet"), str(tmp_path / "changes"), 2)
    # Every customer with 20 or more records counts as hot here, split 4 ways.
    hot = hot_keys(F.col("key").cast("string"), risk, min_rows=20).withColumn(
        "hot_rows", F.lit(4 * 2_000_000).cast("long"))
    assert hot.count() > 0
    out = str(tmp_path / "out")
    run_until_done(start_keyed_json_to_files(topic_file_stream(spark, str(tmp_path / "risk"), max_files_per_trigger=1),
                                             topic_file_stream(spark, str(tmp_path / "changes")), out,
                                             str(tmp_path / "ck"), hot=hot, available_now=True))
    changes = spark.read.parquet(f"{src}/change_topic.parquet")
    extra, missing = multiset_diff(rows(spark.read.parquet(out)), rows(keyed_json(enriched_rows(risk, changes))))
    assert not extra and not missing


def test_current_state_views_equal_batch(spark, tmp_path):
    from riskstream.plans.series import ewma_risk_per_customer, latest_score_per_customer
    from riskstream.streaming.pipelines import ewma_stream, latest_scores_stream, start_current_state_table
    src = scale_folder("sf0.001")
    land_in_chunks(spark.read.parquet(f"{src}/risk_topic.parquet"), str(tmp_path / "risk"), 3,
                   order=("timestamp", "partition", "offset"))

    def stream():
        return topic_file_stream(spark, str(tmp_path / "risk"), max_files_per_trigger=1)

    ewma_table, latest_table = str(tmp_path / "ewma"), str(tmp_path / "latest")
    run_until_done(start_current_state_table(ewma_stream(stream()), ewma_table, ["customer"], ["scored"],
                                             str(tmp_path / "ck1"), available_now=True))
    run_until_done(start_current_state_table(latest_scores_stream(stream()), latest_table, ["customer"],
                                             ["scored"], str(tmp_path / "ck2"), available_now=True))
    extra, missing = multiset_diff(rows(read_table(spark, ewma_table).select("customer", "scored", "ewma", "last_at")),
                                   rows(ewma_risk_per_customer(spark, src)))
    assert not extra and not missing
    extra, missing = multiset_diff(
        rows(read_table(spark, latest_table).select("customer", "score", "riskDate", "at", "scored")),
        rows(latest_score_per_customer(spark, src)))
    assert not extra and not missing


def test_watermarked_counts_drop_records_beyond_lateness(spark, tmp_path):
    from riskstream.streaming.pipelines import watermarked_counts_stream
    src = str(tmp_path / "risk")

    def land(event_times, first_offset):
        bodies = [risk_body("a@x.test", 1.0, risk_date=t) for t in event_times]
        recs = [r[:4] + (r[4] + first_offset,) + r[5:] for r in topic_rows(bodies, "risk-events")]
        topic_frame(spark, recs).coalesce(1).write.mode("append").parquet(src)

    land(["2026-02-01T10:05:00Z", "2026-02-01T10:40:00Z", "2026-02-01T12:10:00Z"], 0)
    # The watermark becomes 10:10 (12:10 minus two hours); Spark drops rows older than
    # the watermark that was in force before the current micro-batch.
    land(["2026-02-01T11:30:00Z"], 10)   # late, but within the bound: counted
    land(["2026-02-01T07:00:00Z"], 20)   # beyond the bound: dropped
    land(["2026-02-01T20:00:00Z"], 30)   # moves the watermark past the earlier windows
    out = str(tmp_path / "counts")
    run_until_done(start_file_sink(watermarked_counts_stream(topic_file_stream(spark, src, max_files_per_trigger=1)),
                                   out, str(tmp_path / "ck"), available_now=True))
    got = {r.window_start.hour: r.records for r in spark.read.parquet(out).collect()}
    assert got == {10: 2, 11: 1, 12: 1}
