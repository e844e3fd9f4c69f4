"""Row predicates used by filters, constraints and audit rules.

A predicate never matches NULL input: each returns false, not NULL, so it can
feed ``count_if`` and ``where`` alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from viaduct.functions.text import blank_to_null, col_of, fold

# Date text written exactly as two digits, slash, two digits, slash, four digits.
STRICT_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _false_if_null(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def is_null(c: Column | str) -> Column:
    return col_of(c).isNull()


def is_missing(c: Column | str) -> Column:
    """NULL, or empty after trimming spaces."""
    return blank_to_null(c).isNull()


def is_below(c: Column | str, bound) -> Column:
    """c < bound; NULL never matches."""
    return _false_if_null(col_of(c) < (bound if isinstance(bound, Column) else F.lit(bound)))


def is_before(c: Column | str, other: Column | str) -> Column:
    """c earlier than other; NULL on either side never matches."""
    return _false_if_null(col_of(c) < col_of(other))


def equals_ignoring_case_accents(c: Column | str, marker: str) -> Column:
    """Trimmed value equals ``marker`` when case and accents are ignored."""
    return _false_if_null(fold(F.trim(col_of(c))) == fold(F.lit(marker)))


def has_bad_shape(c: Column | str, pattern: str = STRICT_DATE_SHAPE) -> Column:
    """Not blank, and the untrimmed text does not match ``pattern``."""
    c = col_of(c)
    return _false_if_null(~is_missing(c) & ~c.rlike(pattern))


def contains_any(c: Column | str, terms: Iterable[str]) -> Column:
    """Contains at least one term as a substring, ignoring case and accents."""
    key = fold(c)
    hits = [key.contains(fold(F.lit(t))) for t in terms]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return _false_if_null(out)
