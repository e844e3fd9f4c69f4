"""Grouping, exact averages and ranked results.

``folded_aggregate`` groups rows by keys compared without case and accents and
labels each group with its smallest spelling. It aggregates twice: first a hash
aggregate on the exact spellings (map-side combine, no string ``min`` in the
hot path), then a merge of that small per-spelling result by folded key. Sums,
row counts and non-NULL counts merge exactly across the two levels, so exact
means come out of the second level as sum / count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaduct.functions import fold


@dataclass(frozen=True)
class Measure:
    """An output measure: ``rows`` (group size), ``sum``, ``count`` or ``mean`` of a column."""

    name: str
    kind: str
    column: str | None = None
    decimal_type: str | None = None


def rows(name: str) -> Measure:
    return Measure(name, "rows")


def total(name: str, column: str, decimal_type: str = "decimal(20,2)") -> Measure:
    return Measure(name, "sum", column, decimal_type)


def mean(name: str, column: str, decimal_type: str = "decimal(14,6)") -> Measure:
    return Measure(name, "mean", column, decimal_type)


def counted(name: str, column: str) -> Measure:
    return Measure(name, "count", column)


def exact_mean(sum_col: Column, count_col: Column, decimal_type: str = "decimal(14,6)") -> Column:
    """sum / count rounded half away from zero to the type's scale; NULL when count is 0.

    The sum is widened to decimal(38, 2) so Spark's division result keeps the
    target scale of 6 and rounds exactly once.
    """
    scale = int(decimal_type.split(",")[1].rstrip(")"))
    q = F.try_divide(sum_col.cast("decimal(38,2)"), count_col.cast("decimal(20,0)"))
    return F.when(count_col > 0, F.round(q, scale).cast(decimal_type))


def _partials(measures: Sequence[Measure]) -> list[Column]:
    out = [F.count(F.lit(1)).alias("_rows")]
    for m in measures:
        if m.kind in ("sum", "mean"):
            out.append(F.sum(m.column).alias(f"_sum_{m.name}"))
        if m.kind in ("count", "mean"):
            out.append(F.count(m.column).alias(f"_cnt_{m.name}"))
    return out


def _merged(measures: Sequence[Measure]) -> list[Column]:
    out = [F.sum("_rows").alias("_rows")]
    for m in measures:
        if m.kind in ("sum", "mean"):
            out.append(F.sum(f"_sum_{m.name}").alias(f"_sum_{m.name}"))
        if m.kind in ("count", "mean"):
            out.append(F.sum(f"_cnt_{m.name}").alias(f"_cnt_{m.name}"))
    return out


def _final(measures: Sequence[Measure]) -> list[Column]:
    out = []
    for m in measures:
        if m.kind == "rows":
            out.append(F.col("_rows").cast("bigint").alias(m.name))
        elif m.kind == "sum":
            out.append(F.col(f"_sum_{m.name}").cast(m.decimal_type).alias(m.name))
        elif m.kind == "count":
            out.append(F.col(f"_cnt_{m.name}").cast("bigint").alias(m.name))
        elif m.kind == "mean":
            out.append(exact_mean(F.col(f"_sum_{m.name}"), F.col(f"_cnt_{m.name}"), m.decimal_type).alias(m.name))
        else:
            raise ValueError(m.kind)
    return out


def folded_aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure], folded: Sequence[str] | None = None) -> DataFrame:
    """Group by ``keys``; keys listed in ``folded`` (default: all) ignore case and accents.

    Output: one column per key holding the group's smallest spelling (code
    point order; NULL forms its own group), then the measures.
    """
    folded = list(keys) if folded is None else list(folded)
    exact = df.groupBy(*keys).agg(*_partials(measures))
    group_keys = [fold(k).alias(f"_fold_{k}") if k in folded else F.col(k).alias(f"_fold_{k}") for k in keys]
    labels = [F.min(k).alias(k) for k in keys]
    merged = exact.groupBy(*group_keys).agg(*labels, *_merged(measures))
    return merged.select(*[F.col(k) for k in keys], *_final(measures))


def exact_aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
    """Group by keys compared byte for byte (NULL is a group)."""
    return df.groupBy(*keys).agg(*_partials(measures)).select(*keys, *_final(measures))


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None, rank_column: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank`` column by ``order``; keeps the first ``k`` rows when given.

    With ``k`` the sort is a top-k (``TakeOrderedAndProject``) and the window
    sees at most k rows. Without ``k`` the window numbers every row of ``df`` in
    one task, so use it only on aggregated results over a bounded dimension
    (transports, payment types); ``global_rank`` numbers results that can grow.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    numbered = df.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_column, *[c for c in df.columns])


def global_rank(df: DataFrame, order: Sequence[Column], rank_column: str = "rank") -> DataFrame:
    """Adds a 1-based ``rank`` by ``order`` without gathering the rows in one task.

    Rows are range-partitioned and sorted by ``order``; each row's position in
    its partition is fixed by a reliable checkpoint (so a rerun task cannot
    renumber it), partition sizes (one row per partition) become offsets, and
    the offsets are broadcast back. ``order`` must be total (no ties), as it is
    when it ends in a unique key.
    """
    from viaduct.sources.catalog import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    parts = max(1, spark.sparkContext.defaultParallelism)
    pid = F.spark_partition_id()
    placed = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked_rows = placed.join(F.broadcast(offsets), "_part")
    return ranked_rows.select((F.col("_off") + F.col("_pos") + 1).cast("int").alias(rank_column), *df.columns)
