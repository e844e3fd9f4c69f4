"""The audit trail of the raw to silver conversion: what became of every raw value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.operators.conform import conversions
from viaduct.operators.keys import number_rows
from viaduct.spec import CLEAN, DROP, INT, PARSED_KINDS, ColumnSpec, TableSpec
from viaduct.travel.model import ALL
from viaduct.travel.silver import RawTables

LOG_TABLE = "transformation_log"


def _outcome(column: ColumnSpec, raw: Column, silver: Column, blank: Column | None) -> Column:
    """What the conversion did: invalid, converted, blanked, trimmed or unchanged."""
    if column.kind in PARSED_KINDS:
        # A leg number must be there; other numbers and dates may be blank.
        invalid = silver.isNull() if column.kind == INT else silver.isNull() & ~blank
        return F.when(invalid, "invalid").when(silver.isNotNull(), "converted").when(raw.isNotNull(), "blanked").otherwise("unchanged")
    if column.kind == CLEAN:
        return F.when(raw.isNotNull() & silver.isNull(), "blanked").when(raw != silver, "trimmed").otherwise("unchanged")
    return F.lit("unchanged")


def logged_values(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per raw row and carried column: table_name, row_id, column_name, raw_value, silver_value and outcome.

    ``row_id`` numbers the table's rows by their content, repeated rows one by one, so a later run over the same
    rows gives the same numbers.
    """
    found = conversions(spec)
    parsed = number_rows(raw, "row_id").select(
        "row_id", *[F.col(c.name).alias(f"raw_{c.name}") for c in found], *[c.value.alias(f"silver_{c.name}") for c in found],
        *[c.blank.alias(f"blank_{c.name}") for c in found if c.blank is not None],
    )
    entries = []
    for c in found:
        value, silver = F.col(f"raw_{c.name}"), F.col(f"silver_{c.name}")
        outcome = _outcome(spec.column(c.name), value, silver, F.col(f"blank_{c.name}") if c.blank is not None else None)
        entries.append(F.struct(F.lit(c.name).alias("column_name"), value.alias("raw_value"), silver.cast("string").alias("silver_value"), outcome.alias("outcome")))
    return parsed.select(F.lit(spec.raw_name).alias("table_name"), "row_id", F.inline(F.array(*entries)))


def transformation_log(raw: RawTables) -> DataFrame:
    return reduce(DataFrame.unionByName, [logged_values(raw.of(spec), spec) for spec in ALL])


def outcome_counts(log: DataFrame, raw: RawTables) -> DataFrame:
    """Values per raw table, column and outcome: table_name, column_name, outcome and n. Columns that silver leaves out are 'dropped'."""
    counts = log.groupBy("table_name", "column_name", "outcome").agg(F.count("*").alias("n"))
    for spec in ALL:
        dropped = F.array(*[F.lit(c.name) for c in spec.columns if c.kind == DROP]).cast("array<string>")
        rows = raw.of(spec).agg(F.count(F.lit(1)).alias("n")).where("n > 0")
        counts = counts.unionByName(rows.select(F.lit(spec.raw_name).alias("table_name"), F.explode(dropped).alias("column_name"), F.lit("dropped").alias("outcome"), "n"))
    return counts
