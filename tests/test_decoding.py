"""Decoding rules on hand-built records, one case per rule, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from riskstream.functions.text import is_padded_base64, phone_digits, strict_base64_text, strict_date
from riskstream.operators.records import customer_documents, customer_writes, risk_events
from riskstream.plans.customers import complete_customer_rows, latest_profiles
from riskstream.plans.enrichment import enriched_rows, keyed_json
from riskstream.plans.risk import validate_risk_rows
from tests.records import b64, customer_doc, envelope, risk_body, topic_frame, topic_rows


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date(spark):
    got = one_column(spark, ["2026-02-03T07:54:06.417Z", "2026-02-01", "19460712", "03/04/1948", "1951-02-30",
                             "2026-13-01", "2026", "2026-2-3", "", "N/A", "1770000380470", "1051-07-02", None],
                     strict_date)
    assert got == [dt.date(2026, 2, 3), dt.date(2026, 2, 1), None, None, None, None, None, None, None, None,
                   None, dt.date(1051, 7, 2), None]


def test_base64_is_strict(spark):
    values = ["YWJj", "YWI=", "YQ==", "YWI", "abcde", "%%not-base64%%", "YW Jj", "eyJ", "", "Y===", "Y=Jj", None]
    assert one_column(spark, values, is_padded_base64) == [True, True, True, False, False, False, False, False,
                                                           True, False, False, None]
    assert one_column(spark, ["YWJj", "abcde", None], strict_base64_text) == ["abc", None, None]


def test_phone_digits(spark):
    got = one_column(spark, ["(801) 555-1212", "801.555.1212", "+1 801 555 1212", "18015551212", "12345", None],
                     phone_digits)
    assert got == ["8015551212", "8015551212", "8015551212", "8015551212", "12345", None]


def test_risk_parsing_rules(spark):
    bodies = [
        risk_body("a@x.test", -1.4),                       # plain
        risk_body("a@x.test", "28.5"),                     # quoted score is not a number
        risk_body("a@x.test", 7, risk_date="yesterday"),   # whole number, junk date
        '{"score": 2.5, "customer": "B@x.test ", "riskDate": "2026-02-01"}',  # field order, case and space kept
        '{"customer":"c@x.test","score"',                  # cut off
        "not json", "", None,
        '[{"customer":"d@x.test"}]',                       # not an object
        '{"Customer":"e@x.test","Score":1.0}',             # other spellings are other fields
        risk_body("f@x.test", "NaN"),                      # quoted NaN is not a number
        '{"customer":"g@x.test","score":3.0,"riskDate":1770000380470}',  # epoch number is no date
    ]
    rows = risk_events(topic_frame(spark, topic_rows(bodies, "risk-events"))).orderBy("offset").collect()
    got = [(r.customer, r.score, r.riskDate) for r in rows]
    d = dt.date(2026, 2, 3)
    assert got[0][0] == "a@x.test" and abs(got[0][1] + 1.4) < 1e-6 and got[0][2] == d
    assert got[1] == ("a@x.test", None, d)
    assert got[2] == ("a@x.test", 7.0, None)
    assert got[3] == ("B@x.test ", 2.5, dt.date(2026, 2, 1))
    assert got[4:9] == [(None, None, None)] * 5
    assert got[9] == (None, None, None)
    assert got[10] == ("f@x.test", None, d)
    assert got[11] == ("g@x.test", 3.0, None)


def test_risk_validation_reasons(spark):
    bodies = ["not json", risk_body("", 1.0), risk_body("a@x.test", "1.0"), risk_body("a@x.test", 1.0, "N/A"),
              risk_body("a@x.test", 1.0), None, '{"score":1.0}']
    rows = validate_risk_rows(topic_frame(spark, topic_rows(bodies, "risk-events"))).orderBy("offset").collect()
    assert [r.reason for r in rows] == ["not_json", "no_customer", "bad_score", "bad_date", None, "not_json",
                                        "no_customer"]


COMPLETE = customer_doc("Sam Test", "sam@x.test", "8015551212", "2001-01-03")


def change_table(spark, bodies, **kw):
    return topic_frame(spark, topic_rows(bodies, "store-changes", **kw))


def test_customer_document_rules(spark):
    bodies = [
        envelope(b64(COMPLETE)),                                   # complete, camel-case flags
        envelope(b64(COMPLETE), spelling="lower"),                 # lower-case flags
        envelope(b64(COMPLETE), spelling="twin_only"),             # only the twin array: no document
        envelope(b64(COMPLETE), store_key="SortedSet"),            # another store key still decodes
        envelope(b64('{"other":1}')),                              # foreign document: all fields null
        envelope(b64("plain text")),                               # not JSON: all fields null
        envelope(b64(COMPLETE), second=b64(customer_doc(email="user0@x.test"))),  # only entry 0 counts
        envelope(None, entries=[]),                                # empty array
        envelope(None, entries=[None]),                            # null entry
        envelope("abcde"),                                         # bad base64
        envelope(b64(customer_doc("No Phone", "np@x.test", None, "1950-05-05"))),
        envelope(b64(customer_doc("Bad Day", "bd@x.test", "1", "1951-02-30"))),
        envelope(b64(customer_doc("Old", "old@x.test", "1", "0987-02-03"))),
        None, "", "not json",
    ]
    docs = customer_documents(change_table(spark, bodies)).orderBy("offset").collect()
    offsets = [r.offset for r in docs]
    assert offsets == [0, 1, 3, 4, 5, 6, 10, 11, 12]
    by_offset = {r.offset: r for r in docs}
    assert by_offset[3].store_key == "SortedSet" and by_offset[3].email == "sam@x.test"
    assert by_offset[4].email is None and by_offset[4].customerName is None
    assert by_offset[6].email == "sam@x.test"
    assert by_offset[11].birthDay is None

    complete = complete_customer_rows(change_table(spark, bodies)).collect()
    assert sorted((r.email, r.birthYear) for r in complete) == [
        ("old@x.test", "0987"), ("sam@x.test", "2001"), ("sam@x.test", "2001"), ("sam@x.test", "2001"),
        ("sam@x.test", "2001")]

    writes = customer_writes(change_table(spark, bodies)).select("offset").collect()
    assert sorted(r.offset for r in writes) == [0, 1, 6, 10, 11, 12]


def test_join_bag_semantics_and_keyed_json(spark):
    changes = change_table(spark, [envelope(b64(COMPLETE)), envelope(b64(COMPLETE)),
                                   envelope(b64(customer_doc("Nb", "nb@x.test", "1", "unknown")))])
    risks = topic_frame(spark, topic_rows([risk_body("sam@x.test", -1.4), risk_body("SAM@x.test", 2.0),
                                           risk_body("sam@x.test", "28.5"), risk_body("nb@x.test", 7),
                                           risk_body(None, 1.0), "not json"], "risk-events"))
    rows = keyed_json(enriched_rows(risks, changes)).collect()
    values = sorted(r.value for r in rows)
    assert values == sorted([
        '{"customer":"nb@x.test","score":7.0,"email":"nb@x.test"}',
        '{"customer":"sam@x.test","email":"sam@x.test","birthYear":2001}',
        '{"customer":"sam@x.test","email":"sam@x.test","birthYear":2001}',
        '{"customer":"sam@x.test","score":-1.4,"email":"sam@x.test","birthYear":2001}',
        '{"customer":"sam@x.test","score":-1.4,"email":"sam@x.test","birthYear":2001}',
    ])
    assert {r.key for r in rows} == {"sam@x.test", "nb@x.test"}


def test_latest_profile_last_write_wins_whole(spark):
    t0 = dt.datetime(2026, 2, 1)
    rows = topic_rows([envelope(b64(customer_doc("A", "a@x.test", "1", "1950-01-01"))),
                       envelope(b64(customer_doc("A", "a@x.test", None, "1950-01-01")))], "store-changes")
    # The second write carries an earlier timestamp, so it is older in record order.
    rows[1] = rows[1][:5] + (t0 - dt.timedelta(days=1),) + rows[1][6:]
    prof = latest_profiles(customer_writes(topic_frame(spark, rows))).collect()
    assert len(prof) == 1 and prof[0].phone == "1" and prof[0].versions == 2
