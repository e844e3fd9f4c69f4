"""Text helpers: cleaning, case- and accent-insensitive keys, labels and lengths.

Every function maps Columns to a Column built from Spark's own expressions, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Pairs every accented Latin letter with its base letter.

    Derived from Unicode canonical decomposition (NFD) over the Latin-1 and
    Latin Extended-A/B blocks: a letter whose decomposition is one base letter
    plus combining marks maps to that base letter.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trims surrounding spaces (U+0020 only); an empty result becomes NULL."""
    return F.nullif(F.trim(col_of(c)), F.lit(""))


def fold(c: Column | str) -> Column:
    """Comparison key that ignores case and accents: lower-cased, diacritics stripped.

    Spaces and every other character are kept, so ' Paris' and 'Paris' differ.
    """
    return F.translate(F.lower(col_of(c)), ACCENTED, UNACCENTED)


def place_label(city: Column | str, state: Column | str) -> Column:
    """'city/state' exactly as written; NULL when either part is NULL."""
    return F.concat(col_of(city), F.lit("/"), col_of(state))


def byte_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes (an accented Latin letter counts 2)."""
    return F.octet_length(col_of(c))


def char_length(c: Column | str) -> Column:
    """Length in characters (code points)."""
    return F.char_length(col_of(c))
