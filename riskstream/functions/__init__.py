"""Column-level rules: strict base64 and dates, UTC time arithmetic, JSON helpers."""

from riskstream.functions.json import expand_parsed, field_names, is_json_object
from riskstream.functions.text import (finite_or_null, is_padded_base64, normalized_email, phone_digits,
                                       strict_base64_text, strict_date, utf8_text)
from riskstream.functions.time import (iso_instant, seconds_between, utc_date, utc_hour,
                                       whole_seconds_floor, whole_seconds_toward_zero)

__all__ = [
    "expand_parsed", "field_names", "is_json_object",
    "finite_or_null", "is_padded_base64", "normalized_email", "phone_digits",
    "strict_base64_text", "strict_date", "utf8_text",
    "iso_instant", "seconds_between", "utc_date", "utc_hour",
    "whole_seconds_floor", "whole_seconds_toward_zero",
]
