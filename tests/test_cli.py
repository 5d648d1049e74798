"""The command line runs a batch job into a new Parquet folder."""

from riskstream import cli
from riskstream.plans.risk import risk_scores
from tests.compare import multiset_diff
from tests.conftest import scale_folder


def test_batch_command_writes_job_rows(spark, tmp_path):
    out = str(tmp_path / "scores")
    cli.main(["batch", "risk_scores", scale_folder("sf0.001"), out])
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = [tuple(r) for r in risk_scores(spark, scale_folder("sf0.001")).collect()]
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing


def test_unknown_job_is_refused():
    try:
        cli.find_job("no_such_job")
    except SystemExit as err:
        assert "no_such_job" in str(err)
    else:
        raise AssertionError("expected a refusal")


def test_publish_command_backfills_landed_files(spark, tmp_path):
    from riskstream.plans.enrichment import risk_results_keyed_json
    folder = scale_folder("sf0.001")
    out, ck = str(tmp_path / "results"), str(tmp_path / "ck")
    cli.main(["publish", "--folder", folder, "--results-path", out, "--checkpoint", ck, "--available-now"])
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = [tuple(r) for r in risk_results_keyed_json(spark, folder).collect()]
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing
