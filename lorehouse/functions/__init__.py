"""Column functions: every helper returns a Spark ``Column`` built from built-ins."""

from .dates import iso_date, iso_timestamp, with_audit, years_before
from .json import array_total, id_array, json_array, json_length, json_path, pick_element, strict_json
from .keys import NULL_PART, hashed_id, surrogate_key
from .numbers import (
    MEASURE,
    decimal_number,
    digits,
    digits_commas_dots,
    ends_in_digit,
    extract_digits,
    guarded_number,
    haversine,
    humanize,
    ratio,
    safe_add,
    safe_subtract,
    weighted_score,
    whole_or_null,
    width_bucket,
)
from .rules import bucket, classify, lookup
from .text import (
    in_list,
    like_any,
    optional_match,
    regex_capture,
    text_to_flag,
    token_count,
    url_host,
    url_parameter,
    url_path,
)

__all__ = [
    "MEASURE", "NULL_PART", "bucket", "classify", "decimal_number", "digits", "digits_commas_dots",
    "ends_in_digit", "extract_digits", "guarded_number", "hashed_id", "haversine", "humanize",
    "id_array", "in_list", "iso_date", "iso_timestamp", "json_array", "json_length", "json_path", "strict_json",
    "like_any", "lookup", "ratio", "regex_capture", "safe_add", "safe_subtract", "surrogate_key",
    "text_to_flag", "token_count", "url_host", "url_parameter", "url_path", "weighted_score",
    "whole_or_null", "width_bucket", "years_before", "with_audit", "pick_element", "array_total",
    "optional_match",
]
