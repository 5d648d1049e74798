"""Builders for small topic tables in the landed Kafka layout.

All people, e-mails, phones and dates here are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

from riskstream.schemas import TOPIC_RECORD

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def customer_doc(name=None, email=None, phone=None, birth=None, **extra) -> str:
    doc = {}
    for k, v in (("customerName", name), ("email", email), ("phone", phone), ("birthDay", birth)):
        if v is not None:
            doc[k] = v
    doc.update(extra)
    return json.dumps(doc)


def envelope(element: str | None, store_key: str = "Customer", entries=None, spelling: str = "camel",
             second: str | None = None) -> str:
    """A capture envelope whose first sorted-set entry holds ``element``."""
    if entries is None:
        entries = [{"element": element, "Score": 0.0}]
        if second is not None:
            entries.append({"element": second, "Score": 0.0})
    body = {"key": b64(store_key), "existType": "NONE"}
    if spelling == "camel":
        body.update({"Ch": False, "Incr": False, "zSetEntries": entries, "zsetEntries": entries})
    elif spelling == "lower":
        body.update({"ch": False, "incr": False, "zSetEntries": entries})
    elif spelling == "twin_only":
        body.update({"ch": False, "incr": False, "zsetEntries": entries})
    return json.dumps(body)


def risk_body(customer, score, risk_date="2026-02-03T07:54:06.417Z", **extra) -> str:
    body = {"customer": customer, "score": score, "riskDate": risk_date}
    body.update(extra)
    return json.dumps(body)


def topic_rows(bodies, topic: str, start: dt.datetime = T0, step_seconds: int = 60, partition: int = 0,
               keys=None):
    """Topic records for the given bodies (text, bytes or None), one per offset."""
    rows = []
    for i, body in enumerate(bodies):
        value = body.encode("utf-8") if isinstance(body, str) else body
        key = None if keys is None else (keys[i].encode("utf-8") if keys[i] is not None else None)
        rows.append((key, value, topic, partition, i, start + dt.timedelta(seconds=i * step_seconds), 0))
    return rows


def topic_frame(spark, rows):
    return spark.createDataFrame(rows, TOPIC_RECORD)
