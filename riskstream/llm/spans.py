"""Locating pattern matches in text and replacing them, with column functions only.

A span is a struct (kind, start, end, value); positions count code points from 0, the
end is exclusive. Patterns must match at least one character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None,
               offset: Column | int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` whose value passes ``keep``.

    The text between matches and the matches themselves alternate, so running lengths
    give the positions. Null text has no spans.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("value")))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = offset if isinstance(offset, Column) else F.lit(offset)
    spans = F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()),
                        F.struct(start.cast("int").alias("at"), no_spans().alias("spans")), add,
                        lambda state: state["spans"])
    if keep:
        spans = F.filter(spans, lambda s: keep(s["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(no_spans())


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def by_position(spans: Column, kinds: list[str]) -> Column:
    """Spans ordered by start, then by the place of their kind in ``kinds``."""
    order = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.array_position(order, s["kind"])
                                                  .alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the
    first is named and the others' remaining characters go with it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                 s["kind"].alias("kind"))))

    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        part = F.when(fresh, F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                                      F.lit("["), s["kind"], F.lit("]"))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["parts"], F.array(part)).alias("parts"))

    masked = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), cut,
                         lambda state: F.concat(F.array_join(state["parts"], ""),
                                                F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
