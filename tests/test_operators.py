"""Operators against brute-force versions on small built rows, with hot keys forced
through the skew paths by tiny thresholds."""

import datetime as dt
import random

import pandas as pd

from riskstream.operators.components import connected_components
from riskstream.operators.ordered import ordered_scan
from riskstream.operators.sketches import heavy_hitters
from riskstream.operators.skew import salted_inner_join


def skewed_rows(n_hot=400, n_cold=60, seed=3):
    """One hot key with most rows, a few cold keys, ties in time and null values."""
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 2, 1)
    rows = []
    for i in range(n_hot + n_cold):
        key = "hot" if i < n_hot else f"k{rng.randrange(7)}"
        ts = t0 + dt.timedelta(seconds=rng.randrange(5000))
        val = None if rng.random() < 0.1 else float(rng.randrange(-5, 30))
        rows.append((key, ts, rng.randrange(3), i, val))
    rows.append((None, t0, 0, 10_000, 1.0))  # a null key is dropped by the scan
    return rows


def test_ordered_scan_matches_brute_force(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "k string, ts timestamp, p int, o long, v double")
    got = ordered_scan(df, "k", ["ts", "p", "o"], previous=("v", "ts"), running_sums=("v",),
                       last_non_null=("v",), running_max=("v",), rows_per_slice=25).toPandas()
    assert got["_slice"].max() > 5, "the hot key must be cut into slices"

    pdf = pd.DataFrame([r for r in rows if r[0] is not None], columns=["k", "ts", "p", "o", "v"])
    pdf = pdf.sort_values(["k", "ts", "p", "o"]).reset_index(drop=True)
    g = pdf.groupby("k", sort=False)
    pdf["seq"] = g.cumcount() + 1
    pdf["key_rows"] = g["o"].transform("size")
    pdf["prev_v"] = g["v"].shift(1)
    pdf["run_v"] = g["v"].transform(lambda s: s.fillna(0).cumsum())
    pdf["ffill_v"] = g["v"].transform(lambda s: s.ffill())
    pdf["max_v"] = g["v"].transform(lambda s: s.cummax())
    pdf["max_v"] = pdf.groupby("k")["max_v"].transform(lambda s: s.ffill())
    merged = pdf.merge(got, on="o", suffixes=("", "_got"))
    assert len(merged) == len(pdf) == len(got)
    for col in ["seq", "key_rows"]:
        assert (merged[col] == merged[f"{col}_got"]).all(), col
    for col in ["prev_v", "run_v", "ffill_v", "max_v"]:
        a, b = merged[col], merged[f"{col}_got"]
        assert ((a.isna() & b.isna()) | ((a - b).abs() < 1e-9)).all(), col


def test_salted_join_equals_plain_join(spark):
    rows = skewed_rows()
    big = spark.createDataFrame(rows, "k string, ts timestamp, p int, o long, v double")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("zz", 4), (None, 5)], "sk string, w int")
    hot = spark.createDataFrame([("hot", 400)], "hot_key string, hot_rows long")
    salted = salted_inner_join(big, small, "k", "sk", ["p", "o"], hot, rows_per_task=50)
    plain = big.join(small, big["k"] == small["sk"])
    cols = ["k", "o", "w"]
    assert sorted(map(tuple, salted.select(cols).collect())) == sorted(map(tuple, plain.select(cols).collect()))


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    keys = ["big"] * 3000 + ["mid"] * 150 + ["edge"] * 95 + [f"c{rng.randrange(4000)}" for _ in range(6755)]
    keys += [None] * 500
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "customer string").repartition(4)
    total = len(keys)
    got = {r.customer: r.est_records for r in heavy_hitters(df, "customer", 0.01, counters=200).collect()}
    exact = pd.Series([k for k in keys if k is not None]).value_counts()
    for k, f in exact.items():
        if f >= 0.01 * total:
            assert k in got
        if f < 0.009 * total:
            assert k not in got
    for k, est in got.items():
        assert est <= exact[k] and exact[k] - est <= total / 201


def test_connected_components_against_union_find(spark):
    edges = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "4"), ("f", "4"), ("c", "5")]
    nodes = ["a", "b", "c", "d", "e", "f", "g"]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_phone = {}
    for n, p in edges:
        by_phone.setdefault(p, []).append(n)
    for members in by_phone.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for n in nodes:
        comp = min(m for m in nodes if find(m) == find(n))
        want[n] = (comp, sum(1 for m in nodes if find(m) == find(n)))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "email string"),
                               spark.createDataFrame(edges, "email string, phone_digits string"),
                               "email", "phone_digits").collect()
    assert {r.email: (r.component, r.component_size) for r in got} == want


def test_gap_sessions_match_brute_force(spark):
    from riskstream.operators.ordered import gap_sessions
    rng = random.Random(11)
    t0 = dt.datetime(2026, 2, 1)
    rows = []
    for i in range(600):
        key = "hot" if i < 500 else f"k{rng.randrange(5)}"
        # Bursts with gaps of varying length, so sessions span slice boundaries.
        ts = t0 + dt.timedelta(minutes=rng.choice([rng.randrange(0, 300), rng.randrange(2000, 2600),
                                                   rng.randrange(5000, 5100)]))
        rows.append((key, ts, rng.randrange(2), i))
    df = spark.createDataFrame(rows, "k string, ts timestamp, p int, o long")
    got = gap_sessions(df, "k", ["ts", "p", "o"], "ts", 30 * 60 * 1_000_000, rows_per_slice=20).toPandas()
    assert got["_slice"].max() > 5
    pdf = pd.DataFrame(rows, columns=["k", "ts", "p", "o"]).sort_values(["k", "ts", "p", "o"])
    want = {}
    for _, g in pdf.groupby("k"):
        start, prev = None, None
        for r in g.itertuples():
            if prev is None or (r.ts - prev).total_seconds() > 1800:
                start = r.ts
            want[r.o] = start
            prev = r.ts
    assert {r.o: r.session_start for r in got.itertuples()} == want


def test_ordered_scan_slices_on_a_numeric_order(spark):
    rng = random.Random(17)
    rows = [("d1950" if i < 300 else "d1960", float(rng.randrange(0, 40)) / 2, f"c{i:04d}") for i in range(360)]
    df = spark.createDataFrame(rows, "decade string, avg_score double, customer string")
    got = ordered_scan(df, "decade", ["avg_score", "customer"], rows_per_slice=15).toPandas()
    assert got["_slice"].max() > 5
    pdf = pd.DataFrame(rows, columns=["decade", "avg_score", "customer"]).sort_values(
        ["decade", "avg_score", "customer"])
    pdf["seq"] = pdf.groupby("decade").cumcount() + 1
    merged = pdf.merge(got, on="customer", suffixes=("", "_got"))
    assert len(merged) == len(rows) and (merged["seq"] == merged["seq_got"]).all()


def test_connected_components_on_a_long_chain(spark):
    n = 40  # a chain a00 - p0 - a01 - p1 - ... joined through shared phones
    nodes = [f"a{i:02d}" for i in range(n)]
    edges = [(nodes[i], f"p{i}") for i in range(n - 1)] + [(nodes[i + 1], f"p{i}") for i in range(n - 1)]
    got = connected_components(spark.createDataFrame([(x,) for x in nodes], "email string"),
                               spark.createDataFrame(edges, "email string, phone_digits string"),
                               "email", "phone_digits").collect()
    assert {(r.component, r.component_size) for r in got} == {("a00", n)}
