"""Every job that has a ``*_SQL`` DuckDB constant returns the same bag of rows as
that DuckDB SQL over the same tables."""

import os

import pytest

from riskstream.plans import (alerts, customers, enrichment, releases, reports, restore, risk, series, steps, streams,
                              topics)
from tests.compare import duck, multiset_diff, rows_of_duck, rows_of_spark
from tests.conftest import scale_folder

MODULES = (risk, customers, series, enrichment, topics, streams, steps, alerts, restore, reports, releases)


def sql_pairs():
    for module in MODULES:
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, name), id=name[:-4].lower())


def folders():
    names = ["sf0.01"]
    odd = os.path.join(os.path.dirname(scale_folder("sf0.01")), "odd")
    if os.path.isdir(odd):
        names.append("odd")
    return names


@pytest.mark.parametrize("folder_name", folders())
@pytest.mark.parametrize("job,sql", list(sql_pairs()))
def test_job_matches_duckdb_sql(spark, job, sql, folder_name):
    folder = scale_folder(folder_name) if folder_name != "odd" else \
        os.path.join(os.path.dirname(scale_folder("sf0.01")), "odd")
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    extra, missing = multiset_diff(got, want, digits=5)
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(want)}; extra {list(extra.items())[:3]}; missing {list(missing.items())[:3]}")
