"""Jobs whose output is an estimate or a sample, checked against exact answers
computed with DuckDB over the same tables."""

import math

import pytest

from riskstream.plans import analytics, customers, enrichment, risk
from riskstream.plans.duckdb_views import ALL_TABLES, ENRICHMENT, RISK
from tests.compare import duck
from tests.conftest import scale_folder


@pytest.fixture(scope="module")
def folder():
    return scale_folder("sf0.01")


def test_approx_distinct_customers_daily(spark, folder):
    exact = dict(duck(folder).execute(RISK + """
        SELECT riskDate, count(DISTINCT customer) FROM risk WHERE riskDate IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.riskDate: r.customers_est for r in risk.approx_distinct_customers_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n), (d, got[d], n)


def test_approx_heavy_hitters(spark, folder):
    con = duck(folder)
    total = con.execute("SELECT count(*) FROM risk_topic").fetchone()[0]
    exact = dict(con.execute(RISK + "SELECT customer, count(*) FROM risk WHERE customer IS NOT NULL GROUP BY 1")
                 .fetchall())
    got = {r.customer: r.est_records for r in risk.approx_heavy_hitters(spark, folder).collect()}
    for c, f in exact.items():
        if f >= 0.01 * total:
            assert c in got
        if f < 0.009 * total:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.001 * total


def test_approx_score_quantiles(spark, folder):
    rows = duck(folder).execute(ENRICHMENT + """
        SELECT birthYear, list(score) FROM enriched WHERE birthYear IS NOT NULL AND score IS NOT NULL
        GROUP BY 1""").fetchall()
    groups = {y: sorted(s) for y, s in rows}
    got = {r.birthYear: r for r in enrichment.approx_score_quantiles_by_birth_year(spark, folder).collect()}
    assert set(got) == set(groups)
    for y, scores in groups.items():
        n = len(scores)
        assert got[y].scores == n
        for q, v in ((0.5, got[y].p50), (0.9, got[y].p90), (0.99, got[y].p99)):
            assert any(math.isclose(v, s, rel_tol=1e-6) for s in scores)
            below = sum(1 for s in scores if s < v - 1e-6) / n
            at_most = sum(1 for s in scores if s <= v + 1e-6) / n
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_stratified_sample(spark, folder):
    pop = dict(duck(folder).execute(ALL_TABLES + """
        , snap AS (SELECT email, arg_max({'b': birthDay}, member).b AS birthDay
                   FROM snapshot_docs WHERE email IS NOT NULL GROUP BY email),
        dim AS (SELECT coalesce(f.email, s.email) AS email,
                       CASE WHEN f.email IS NOT NULL THEN f.birthDay ELSE s.birthDay END AS birthDay
                FROM latest_profile f FULL OUTER JOIN snap s ON f.email = s.email)
        SELECT CAST(year(d.birthDay) AS INTEGER), count(*) FROM risk r JOIN dim d ON r.customer = d.email
        WHERE d.birthDay IS NOT NULL AND r.score IS NOT NULL GROUP BY 1""").fetchall())
    sample = enrichment.stratified_score_sample(spark, folder).collect()
    keys = [(r.partition, r.offset) for r in sample]
    assert len(keys) == len(set(keys))
    counts = {}
    for r in sample:
        counts[r.birthYear] = counts.get(r.birthYear, 0) + 1
    for y, n in pop.items():
        k = counts.get(y, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1, (y, k, n)


def test_linked_accounts_against_union_find(spark, folder):
    con = duck(folder)
    docs = con.execute(ALL_TABLES + """
        , both_docs AS (SELECT email, phone FROM writes UNION ALL
                        SELECT email, phone FROM snapshot_docs WHERE email IS NOT NULL)
        SELECT email, regexp_replace(phone, '[^0-9]', '', 'g') FROM both_docs""").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_phone = {}
    for email, digits in docs:
        parent.setdefault(email, email)
        if digits:
            if len(digits) == 11 and digits.startswith("1"):
                digits = digits[1:]
            by_phone.setdefault(digits, []).append(email)
    for members in by_phone.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for e in parent:
        comps.setdefault(find(e), []).append(e)
    want = {e: (min(ms), len(ms)) for ms in comps.values() for e in ms}
    got = {r.email: (r.component, r.component_size) for r in customers.linked_accounts(spark, folder).collect()}
    assert got == want


def test_customer_risk_clusters_cover_profiles(spark, folder):
    out = analytics.customer_risk_clusters(spark, folder, k=4).collect()
    assert out and len({r.customer for r in out}) == len(out)
    assert {r.cluster for r in out} <= set(range(4))
