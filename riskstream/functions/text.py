"""Column rules for text, base64, dates and phone numbers.

All are built-in Spark expressions, evaluated in the JVM inside whole-stage code
generation; none moves rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of the standard base64 alphabet, then at most two '=' of end padding.
_BASE64_CHARS = r"^[A-Za-z0-9+/]*={0,2}\z"
# A date opening the text: four-digit year, two-digit month and day.
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def utf8_text(c: Column) -> Column:
    """Record bytes read as UTF-8 text (null stays null)."""
    return c.cast("string")


def is_padded_base64(c: Column) -> Column:
    """True for valid padded base64: standard alphabet, length a multiple of 4 and '='
    only as end padding. Spark's own decoder also accepts unpadded text and skips
    stray characters, so strictness is checked first."""
    return (F.length(c) % 4 == 0) & c.rlike(_BASE64_CHARS)


def strict_base64_text(c: Column) -> Column:
    """Decode padded base64 to UTF-8 text; null when the input is null or not valid,
    so that one bad payload never stops a job."""
    return F.when(is_padded_base64(c), F.unbase64(c).cast("string"))


def strict_date(c: Column) -> Column:
    """The valid ``yyyy-MM-dd`` date opening the text, any time part ignored, else null.

    ``2026-02-03T07:54:06.417Z`` gives 2026-02-03; ``19460712``, ``03/04/1948``,
    ``1951-02-30``, ``2026-13-01``, ``2026`` and epoch numbers give null.
    """
    return F.when(c.rlike(_ISO_DATE_PREFIX),
                  F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def finite_or_null(c: Column) -> Column:
    """A float score, or null when it is NaN or infinite. A JSON number can be neither;
    such values come from quoted "NaN"/"Infinity" text or from overflow."""
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def phone_digits(c: Column) -> Column:
    """The ASCII digits of a phone number, with a leading 1 dropped when eleven remain,
    so that ``(801) 555-1212``, ``801.555.1212`` and ``+1 801 555 1212`` agree."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("1"),
                  F.substring(digits, 2, 10)).otherwise(digits)


def normalized_email(c: Column) -> Column:
    """E-mail with surrounding white space (Unicode, not only ASCII) removed and
    letters lower-cased by Unicode rules."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
