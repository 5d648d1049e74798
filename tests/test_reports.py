"""Alerts, forecasts, releases and restored sets on small, made-up topics, and what the jobs
promise beyond their rows."""

import datetime as dt
import hashlib
import hmac
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskstream.operators.smoothing import smoothed
from riskstream.plans import releases, reports, restore
from tests.conftest import scale_folder
from tests.records import T0, b64, customer_doc, envelope, risk_body, topic_frame, topic_rows


@pytest.fixture
def landed(spark, tmp_path):
    """Writes topic rows as the tables of a fresh folder."""
    def write(risk=(), changes=(), dump=()):
        topic_frame(spark, list(risk)).write.parquet(f"{tmp_path}/risk_topic.parquet")
        topic_frame(spark, list(changes)).write.parquet(f"{tmp_path}/change_topic.parquet")
        spark.createDataFrame(list(dump), "member string, score double").write.parquet(f"{tmp_path}/customer_zset.parquet")
        return str(tmp_path)
    return write


@pytest.mark.parametrize("rows_per_slice", [3, 50, 1_000_000])
def test_smoothing_does_not_depend_on_slices(spark, rows_per_slice):
    rng, series = random.Random(2), {"heavy": 400, "light": 5, "once": 1}
    rows = [(k, i, T0 + dt.timedelta(seconds=i // 2), rng.choice([None, 1e6, rng.random() * 20])) for k, n in series.items() for i in range(n)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 0, T0, 1.0)], "k string, i int, at timestamp, v double")
    got = {(r.k, r.i): r for r in smoothed(df, "k", ["at", "i"], "v", 0.3, rows_per_slice=rows_per_slice).collect()}
    seen = 0
    for k in series:
        last = None
        for _, i, _, v in sorted(r for r in rows if r[0] == k and r[3] is not None):
            row, seen = got[k, i], seen + 1
            assert row.previous == (None if last is None else pytest.approx(last))
            last = v if last is None else 0.3 * v + 0.7 * last
            assert row.smoothed == pytest.approx(last)
    assert seen == len(got)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_own_mean(spark, name):
    rows = reports.customer_score_forecast(spark, scale_folder(name)).collect()
    past = {r.customer: r.m for r in reports.scored_records(reports.read_risk_topic(spark, scale_folder(name)))
            .where(F.col("timestamp") < F.lit(reports.CUTOFF)).groupBy("customer").agg(F.avg("score").alias("m")).collect()}
    assert {r.customer for r in rows} == set(past) and all(np.isfinite(r.predicted) for r in rows)
    known = [r for r in rows if r.actual is not None]
    own = np.sqrt(np.mean([(past[r.customer] - r.actual) ** 2 for r in known]))
    assert np.sqrt(np.mean([(r.predicted - r.actual) ** 2 for r in known])) < own


def test_forecast_learns_nothing_from_later_records(spark, landed, tmp_path):
    rng = random.Random(5)
    early = [risk_body(f"c{rng.randrange(9)}@x.y", round(rng.random() * 20, 2)) for _ in range(500)]
    # Every 58 minutes from the first of February: the records stop just before the cutoff.
    rows = topic_rows(early, "risk-events", step_seconds=3480)
    later = topic_rows([risk_body(f"c{i % 9}@x.y", 1000.0) for i in range(20)], "risk-events", start=dt.datetime(2026, 2, 22), partition=1)
    plain = {r.customer: r for r in reports.customer_score_forecast(spark, landed(rows)).collect()}
    topic_frame(spark, later).write.mode("append").parquet(f"{tmp_path}/risk_topic.parquet")
    got = {r.customer: r for r in reports.customer_score_forecast(spark, str(tmp_path)).collect()}
    assert len(got) == 9 and all(got[c].predicted == pytest.approx(plain[c].predicted, rel=1e-9) for c in got)
    assert all(r.actual is None for r in plain.values()) and all(r.actual == 1000 for r in got.values())


def test_research_export_hides_people(spark, landed):
    years = {**{f"a{i}@x.y": 1940 + i for i in range(6)}, **{f"b{i}@x.y": 1950 + i for i in range(4)}, "c@x.y": None}
    changes = topic_rows([envelope(b64(customer_doc("N", e, "1", f"{y}-01-01" if y else None))) for e, y in years.items()], "store-changes")
    risk = topic_rows([risk_body(e, 1.5) for e in years for _ in range(2)] + [risk_body("b1@x.y", None), "no"], "risk-events")
    folder = landed(risk, changes)
    got = releases.risk_research_export(spark, folder, secret="made-up secret").collect()
    want = sorted(hmac.new(b"made-up secret", f"a{i}@x.y".encode(), hashlib.sha256).hexdigest() for i in range(6) for _ in range(2))
    assert sorted(r.pseudonym for r in got) == want and {r.birth_decade for r in got} == {1940}
    other = releases.risk_research_export(spark, folder, secret="another" * 20).collect()
    assert not {r.pseudonym for r in other} & set(want)
    # Without a secret of the caller's the session keeps one.
    names = [{r.pseudonym for r in releases.risk_research_export(spark, folder).collect()} for _ in range(2)]
    assert names[0] == names[1] and len(names[0]) == 6


def test_restored_sets_take_the_last_write(spark, landed):
    entry = lambda member, **score: {"element": b64(member), **score}
    body = lambda key, *entries: json.dumps({"key": b64(key), "zSetEntries": list(entries)})
    changes = topic_rows([
        body("Customer", entry("m", Score=2), None, entry("m", score=3.5), {"element": "%%"}, {"score": 1}, {"element": 7}, 5),
        body("Board", entry("m", score="4"), entry("n", score=None, Score=9), entry("", score=1e3)),
        json.dumps({"key": "abcde", "zSetEntries": [entry("x", score=1)]}), '{"key": "Qm9hcmQ="}', None, "no",
        body("Customer", entry("old"))], "store-changes")
    got = {(r.store_key, r.member): (r.score, r.written_at) for r in restore.restored_sorted_sets(
        spark, landed(changes=changes, dump=[("m", 0.0), ("old", 1.0), ("kept", 2.0)])).collect()}
    minute = lambda n: T0 + dt.timedelta(minutes=n)
    assert got == {("Customer", "m"): (3.5, minute(0)), ("Customer", "old"): (None, minute(6)), ("Customer", "kept"): (2.0, None),
                   ("Board", "m"): (None, minute(1)), ("Board", "n"): (None, minute(1)), ("Board", ""): (1000.0, minute(1))}
