"""Counting rules fused into one aggregate per table.

A rule is a name and a boolean Column. ``count_rules`` evaluates every rule of
a table in a single ``agg`` (one scan, map-side partial counts) and turns the
one-row result into one row per rule with ``unpivot``. Zero counts are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule_id: str
    table: str
    predicate: Column | None = None
    # A rule may instead give its own aggregate expression (e.g. rows minus
    # distinct keys); it must return a bigint.
    aggregate: Column | None = None

    def measure(self) -> Column:
        if self.aggregate is not None:
            return self.aggregate.cast("bigint")
        return F.count_if(F.coalesce(self.predicate, F.lit(False))).cast("bigint")


def count_rules(df: DataFrame, rules: Sequence[Rule], with_table: bool = False) -> DataFrame:
    """One row per rule: rule, [table_name,] n, alert (n > 0)."""
    one_row = df.agg(*[r.measure().alias(r.rule_id) for r in rules])
    long = one_row.unpivot([], [r.rule_id for r in rules], "rule", "n")
    if with_table:
        tables = F.create_map(*[x for r in rules for x in (F.lit(r.rule_id), F.lit(r.table))])
        long = long.withColumn("table_name", tables[F.col("rule")])
        return long.select("rule", "table_name", F.col("n").cast("bigint").alias("n"), (F.col("n") > 0).alias("alert"))
    return long.select("rule", F.col("n").cast("bigint").alias("n"), (F.col("n") > 0).alias("alert"))


def surplus_over_distinct(key: str) -> Column:
    """Rows minus distinct non-NULL keys, so a NULL key counts as surplus."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(key))


def row_count(df: DataFrame, label: str, label_column: str = "table_name") -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(label).alias(label_column), "rows")
