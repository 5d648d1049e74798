"""The strict text rules against independent Python implementations, on generated
strings (batched into one DataFrame per property)."""

import base64
import binascii
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskstream.functions.text import is_padded_base64, phone_digits, strict_base64_text, strict_date

B64_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/="


def python_padded_base64(s: str) -> bool:
    if len(s) % 4:
        return False
    try:
        base64.b64decode(s, validate=True)
    except (binascii.Error, ValueError):
        return False
    return "=" not in s.rstrip("=") and len(s) - len(s.rstrip("=")) <= 2


def python_strict_date(s: str):
    if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def python_phone_digits(s: str) -> str:
    d = "".join(ch for ch in s if "0" <= ch <= "9")
    return d[1:] if len(d) == 11 and d.startswith("1") else d


texts_b64 = st.lists(st.text(alphabet=B64_CHARS + " -_", max_size=12) |
                     st.binary(max_size=9).map(lambda b: base64.b64encode(b).decode()), min_size=50, max_size=200)
dates = st.lists(st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.isoformat()) |
                 st.text(alphabet="0123456789-T:.Z/ ", max_size=24), min_size=50, max_size=200)
phones = st.lists(st.text(alphabet="0123456789()-+. x", max_size=18), min_size=20, max_size=100)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts_b64)
def test_base64_rule_matches_python(spark, values):
    assert run(spark, values, is_padded_base64) == [python_padded_base64(v) for v in values]
    decoded = run(spark, values, strict_base64_text)
    for v, d in zip(values, decoded):
        if python_padded_base64(v):
            raw = base64.b64decode(v)
            try:
                assert d == raw.decode("utf-8")
            except UnicodeDecodeError:
                pass
        else:
            assert d is None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(dates)
def test_date_rule_matches_python(spark, values):
    assert run(spark, values, strict_date) == [python_strict_date(v) for v in values]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(phones)
def test_phone_rule_matches_python(spark, values):
    assert run(spark, values, phone_digits) == [python_phone_digits(v) for v in values]
