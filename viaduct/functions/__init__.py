"""Column-level functions: parsers, derived measures, text helpers and predicates."""

from viaduct.functions.derive import duration_days, net_total, net_total_overflows
from viaduct.functions.parse import Parsed, parse_dayfirst_date, parse_int, parse_locale_decimal
from viaduct.functions.predicates import (
    STRICT_DATE_SHAPE,
    contains_any,
    equals_ignoring_case_accents,
    has_bad_shape,
    is_before,
    is_below,
    is_missing,
    is_null,
)
from viaduct.functions.text import blank_to_null, byte_length, char_length, fold, place_label

__all__ = [
    "STRICT_DATE_SHAPE",
    "Parsed",
    "blank_to_null",
    "byte_length",
    "char_length",
    "contains_any",
    "duration_days",
    "equals_ignoring_case_accents",
    "fold",
    "has_bad_shape",
    "is_before",
    "is_below",
    "is_missing",
    "is_null",
    "net_total",
    "net_total_overflows",
    "parse_dayfirst_date",
    "parse_int",
    "parse_locale_decimal",
    "place_label",
]
