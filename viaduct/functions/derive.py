"""Derived measures computed from already converted columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viaduct.functions.text import col_of


def net_total(per_diem, fares, other_costs, refund, precision: int = 10, scale: int = 2) -> Column:
    """per diem + fares + other costs - refund, exact.

    NULL when any part is NULL (a missing part is never taken as zero) or when
    the exact result does not fit ``decimal(precision, scale)``.
    """
    exact = col_of(per_diem) + col_of(fares) + col_of(other_costs) - col_of(refund)
    return exact.try_cast(f"decimal({precision},{scale})")


def net_total_overflows(per_diem, fares, other_costs, refund, precision: int = 10, scale: int = 2) -> Column:
    """True when every part is present but the exact total does not fit."""
    parts = [col_of(p) for p in (per_diem, fares, other_costs, refund)]
    present = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull() & parts[3].isNotNull()
    return present & net_total(*parts, precision=precision, scale=scale).isNull()


def duration_days(start, end) -> Column:
    """Calendar days from start to end; 0 for a same-day trip, negative if reversed."""
    return F.datediff(col_of(end), col_of(start))
