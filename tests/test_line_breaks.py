"""A final line break is part of a text, so it makes strict formats invalid."""

from riskstream.functions.text import is_padded_base64
from riskstream.functions.time import iso_instant


def test_final_line_break_is_not_ignored(spark):
    rows = [("YWJj", "2026-02-03T07:54:06.417Z"), ("abc\n", "2026-02-03T07:54:06.417Z\n")]
    df = spark.createDataFrame(rows, "payload string, at string")
    got = df.select(is_padded_base64(df.payload).alias("ok"), iso_instant(df["at"]).isNotNull().alias("instant")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
