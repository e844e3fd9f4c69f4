"""Declared-constraint checks that return or count violating rows.

Parquet tables cannot enforce keys or checks, so each constraint is a query:
primary and composite keys aggregate by key (map-side combine, hot keys
collapse before the shuffle), and column checks are counting aggregates in a
single scan. Foreign keys are joins: see ``joins.count_orphans``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.functions import blank_to_null, char_length


def key_violations(df: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """Key values that are NULL or carried by more than one row: key, copies."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(copies))
    return counts.where(F.col(key).isNull() | (F.col(copies) > 1))


def unique_violations(df: DataFrame, columns: Sequence[str], copies: str = "copies") -> DataFrame:
    """Combinations of non-NULL values carried by more than one row."""
    present = df
    for c in columns:
        present = present.where(F.col(c).isNotNull())
    counts = present.groupBy(*columns).agg(F.count(F.lit(1)).alias(copies))
    return counts.where(F.col(copies) > 1)


def count_violations(df: DataFrame, table: str, checks: Sequence[tuple[str, Column]], extra: dict | None = None) -> DataFrame:
    """One row per (column_name, predicate): table_name, column_name, violations."""
    names = [name for name, _ in checks]
    one_row = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).cast("bigint").alias(n) for n, p in checks])
    long = one_row.unpivot([], names, "column_name", "violations")
    cols = [F.lit(table).alias("table_name"), "column_name", "violations"]
    for field in sorted({k for v in (extra or {}).values() for k in v}):
        lookup = F.create_map(*[x for n in names for x in (F.lit(n), F.lit((extra or {}).get(n, {}).get(field)))])
        cols.append(lookup[F.col("column_name")].alias(field))
    return long.select(*cols)


def text_too_long(c: Column | str, width: int, clean: bool = False) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    value = blank_to_null(col) if clean else col
    return char_length(value) > F.lit(width)
