"""Stream jobs over tables that are folders of part files."""

import os

import pytest

from riskstream.plans import enrichment, steps


@pytest.mark.parametrize("job", [steps.run_resumable, steps.write_topic])
def test_part_files_give_the_batch_result(spark, tmp_path, job):
    for name in ("risk_topic", "change_topic"):
        table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = enrichment.risk_results_keyed_json(spark, str(tmp_path))
    got = job(spark, str(tmp_path)).select(*expected.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()
