"""UTC calendar arithmetic on timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double (may be negative)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(MICROS_PER_SECOND)


def whole_seconds_toward_zero(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(diff >= 0, F.floor(diff / MICROS_PER_SECOND)).otherwise(
        F.ceil(diff / MICROS_PER_SECOND)).cast("bigint")


def whole_seconds_floor(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / MICROS_PER_SECOND).cast("bigint")


def iso_instant(c: Column) -> Column:
    """The UTC instant of a ``yyyy-MM-ddTHH:mm:ss(.fraction)Z`` string, else null."""
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z")
    # Normalise the fraction to microseconds so one fixed pattern parses every form.
    base = F.substring(c, 1, 19)
    frac = F.regexp_extract(c, r"\.([0-9]+)Z\z", 1)
    micros = F.rpad(F.substring(frac, 1, 6), 6, "0")
    # The zone is parsed from the text, so the instant does not depend on the
    # session time zone.
    text = F.concat(base, F.lit("."), micros, F.lit("Z"))
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")))


def utc_midnight(day: Column) -> Column:
    """The instant a date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)
