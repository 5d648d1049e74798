"""String fields that hold other JSON types, and anything besides one object (all made up for the test)."""

import pytest
from pyspark.sql import functions as F

from riskstream.functions.json import field_names, is_json_object, parse_object
from riskstream.schemas import CHANGE_ENVELOPE, CUSTOMER_DOCUMENT_TEXT, RISK_EVENT_TEXT


@pytest.mark.parametrize("value", ["123", "true", '{"a": 1}', '["a"]', "null"])
def test_other_types_are_null_in_string_fields(spark, value):
    rows = spark.createDataFrame([(value,)], "v string")
    document = F.format_string('{"customerName": "Ann", "email": %s, "phone": %s, "birthDay": %s}', "v", "v", "v")
    envelope = F.format_string('{"key": %s, "ch": true, "zSetEntries": [{"element": %s, "score": 1.5}, null]}', "v", "v")
    event = F.format_string('{"customer": %s, "score": 2.5, "riskDate": 17}', "v")
    got = rows.select(parse_object(document, CUSTOMER_DOCUMENT_TEXT).alias("d"), parse_object(envelope, CHANGE_ENVELOPE).alias("e"),
                      parse_object(event, RISK_EVENT_TEXT, ("riskDate",)).alias("r")).first()
    assert tuple(got.d) == ("Ann", None, None, None)
    assert (got.e.key, got.e.ch, got.e.zSetEntries) == (None, True, [(None, 1.5), None])
    assert tuple(got.r) == (None, 2.5, "17")


OBJECT = '{"email": "a@b.c"}'


@pytest.mark.parametrize("text", [f"{OBJECT} more", f"{OBJECT} {{}}", f"{OBJECT}}}", f"{OBJECT}]", f"{OBJECT}, {OBJECT}",
                                  f'{OBJECT}], "end": 1}}', f"[{OBJECT}]", OBJECT[:-1], "{'email': 'a@b.c'}", '{"email": NaN}',
                                  "", " ", "null", "5", '"text"', "[]", None])
def test_anything_but_one_object_gives_nulls(spark, text):
    rows = spark.createDataFrame([(text,)], "v string")
    got = rows.select(parse_object(F.col("v"), CUSTOMER_DOCUMENT_TEXT), is_json_object(F.col("v")), field_names(F.col("v"))).first()
    assert tuple(got) == (None, False, None)


@pytest.mark.parametrize("text", [OBJECT, f" \n{OBJECT}\t\r\n ", '{"email": "a@b.c", "more": {"a": [1, {"b": "}"}]}}'])
def test_one_object_is_read(spark, text):
    rows = spark.createDataFrame([(text,)], "v string")
    got = rows.select(parse_object(F.col("v"), CUSTOMER_DOCUMENT_TEXT)["email"], is_json_object(F.col("v"))).first()
    assert tuple(got) == ("a@b.c", True)
