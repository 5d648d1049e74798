"""Plan shape: decoding stays in the JVM, each body is parsed once, filters reach the
scan, and the Kafka options the jobs build."""

import json

import pytest

from riskstream.plans import customers, enrichment, risk, series, steps, streams, topics
from riskstream.plans.risk import starting_offsets_json
from riskstream.sources.topics import kafka_options
from tests.compare import multiset_diff
from tests.conftest import scale_folder


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [risk.risk_scores, customers.customer_birth_years, enrichment.risk_with_birth_year,
                                 enrichment.risk_results_keyed_json, series.score_deltas])
def test_no_python_in_core_jobs(spark, job):
    plan = executed(job(spark, scale_folder("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_filters_do_not_copy_the_json_parse(spark):
    # A null filter over two nested parses would otherwise copy from_json per field.
    plan = executed(customers.customer_birth_years(spark, scale_folder("sf0.001")))
    assert plan.count("from_json") == 2


@pytest.mark.parametrize("job, parses", [(steps.flatten_struct, 1), (steps.keep_sorted_set_changes, 1), (steps.first_entry, 1),
                                         (steps.parse_customers, 2), (steps.drop_incomplete, 2), (steps.birth_year_text, 2),
                                         (steps.join_streams, 3), (steps.to_keyed_json, 3)])
def test_steps_parse_each_body_once(spark, job, parses):
    plan = job(spark, scale_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == parses


def test_start_offsets_reach_the_scan(spark):
    df = risk.risk_scores_from_offsets(spark, scale_folder("sf0.001"), {0: 10, 1: 20})
    scan = [line for line in executed(df).splitlines() if "FileScan" in line][0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(offset,10)" in scan
    with pytest.raises(ValueError):
        risk.risk_scores_from_offsets(spark, scale_folder("sf0.001"), {999: 0})


def test_kafka_options():
    opts = kafka_options("broker:9092", "risk-events", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "risk-events" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    start = json.loads(starting_offsets_json("risk-events", {1: 42}, [0, 1, 2]))
    assert start == {"risk-events": {"0": -2, "1": 42, "2": -2}}
    with pytest.raises(ValueError):
        starting_offsets_json("risk-events", {7: 1}, [0, 1])


def test_hot_customer_partition_is_split_at_run_time(spark):
    # With broadcasts off and small thresholds, the partition holding the hot
    # customer stands out from the median as it does at scale, and adaptive
    # execution splits it.
    folder = scale_folder("sf0.01")
    plain = [tuple(r) for r in enrichment.risk_with_birth_year(spark, folder).collect()]
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = enrichment.risk_with_birth_year(spark, folder)
        split = [tuple(r) for r in df.collect()]
        plan = executed(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    extra, missing = multiset_diff(split, plain)
    assert not extra and not missing


@pytest.mark.parametrize("job", [risk.ingest_lag_by_hour, risk.late_risk_events, streams.watermarked_window_counts,
                                 streams.hourly_risk_windows, topics.hourly_topic_volume,
                                 enrichment.customer_age_at_risk])
def test_results_do_not_depend_on_the_session_time_zone(spark, job):
    folder = scale_folder("sf0.001")
    utc = [tuple(r) for r in job(spark, folder).collect()]
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = [tuple(r) for r in job(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    extra, missing = multiset_diff(other, utc)
    assert not extra and not missing
