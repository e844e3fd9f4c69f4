"""Parsers for locale-formatted export text.

Each parser returns a ``Parsed`` pair of Columns: the converted ``value`` and
``valid``. A NULL or blank input is valid and converts to NULL; a non-blank
input that cannot be converted is invalid and also converts to NULL, so callers
can tell a missing value from a broken one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from viaduct.functions.text import col_of

# Shape of a comma-decimal number once thousands dots are removed and the
# decimal comma became a dot: optional minus, digits, at most one dot.
_NUMBER_SHAPE = r"^-?[0-9]*\.?[0-9]*\z"
# Day-first date: 1-2 digit day, 1-2 digit month, 4 digit year.
_DAYFIRST_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_INT_SHAPE = r"^-?[0-9]+\z"


class Parsed(NamedTuple):
    value: Column
    valid: Column
    blank: Column


def _trimmed(c: Column | str) -> tuple[Column, Column]:
    t = F.trim(col_of(c))
    return t, t.isNull() | (t == F.lit(""))


def parse_locale_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Parsed:
    """'1.234,50' -> 1234.50: every '.' is a thousands mark, ',' the decimal mark.

    Rounds half away from zero to ``scale`` digits; a value with more integer
    digits than ``precision - scale`` after rounding is invalid.
    """
    t, blank = _trimmed(c)
    plain = F.translate(t, ",.", ".")
    shaped = plain.rlike(_NUMBER_SHAPE) & plain.rlike("[0-9]")
    value = F.when(~blank & shaped, plain.try_cast(f"decimal({precision},{scale})"))
    return Parsed(value, blank | value.isNotNull(), blank)


def parse_dayfirst_date(c: Column | str) -> Parsed:
    """'30/06/2025' or '1/2/2025' -> date; the day must exist in the calendar."""
    t, blank = _trimmed(c)
    shaped = t.rlike(_DAYFIRST_SHAPE) & (F.regexp_extract(t, _DAYFIRST_SHAPE, 3) != F.lit("0000"))
    value = F.when(~blank & shaped, F.try_to_date(t, "d/M/yyyy"))
    return Parsed(value, blank | value.isNotNull(), blank)


def parse_int(c: Column | str) -> Parsed:
    """'01' -> 1, '-1' -> -1; blank, '1a' or out-of-range text is invalid."""
    t, blank = _trimmed(c)
    value = F.when(t.rlike(_INT_SHAPE), t.try_cast("int"))
    return Parsed(value, value.isNotNull(), blank)
