"""The audit report of every monthly archive, and how its values change from one archive to the next.

All archives are audited together: one aggregate per table, grouped by month, gives its row counts
and rules for every archive, so no table is scanned once per archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaduct.functions import contains_any, has_bad_shape
from viaduct.operators.audit import Rule
from viaduct.operators.grouping import exact_aggregate, folded_aggregate, rows
from viaduct.operators.joins import orphans_per_key
from viaduct.travel.archives import MONTH
from viaduct.travel.audit import PROFILE_ROWS, child_rules, raw_format_rules, trip_rules
from viaduct.travel.model import ALL, CHILDREN, REDACTION_TERMS, TRIPS
from viaduct.travel.silver import RawTables, Silver

TREND_TABLE = "audit_trend"
PROFILES = ("profile_status", "profile_redactions", "profile_bad_dates")


def _entry(section: str, table: str, name: str, value: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), F.lit(table).alias("table_name"), F.lit(name).alias("name"), value.cast("bigint").alias("value"))


def _measured(df: DataFrame, entries: dict[tuple[str, str, str], Column]) -> DataFrame:
    """Every measure for every month that has rows: export_month, section, table_name, name and value."""
    wide = df.groupBy(MONTH).agg(*[measure.alias(f"m{i}") for i, measure in enumerate(entries.values())])
    return wide.select(MONTH, F.inline(F.array(*[_entry(*key, F.col(f"m{i}")) for i, key in enumerate(entries)])))


def _rules(section: str, suite: list[Rule]) -> dict[tuple[str, str, str], Column]:
    return {(section, r.table, r.rule_id): r.measure() for r in suite}


def _frequencies(df: DataFrame, column: str) -> DataFrame:
    return folded_aggregate(df, [MONTH, column], [rows("n")], folded=[column])


def _most_frequent(counted: DataFrame, section: str, table: str, label: Column, order: list[str], k: int) -> DataFrame:
    by_count = Window.partitionBy(MONTH).orderBy(F.desc("n"), *[F.col(c).asc_nulls_last() for c in order])
    top = counted.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)
    return top.select(MONTH, F.inline(F.array(F.struct(F.lit(section).alias("section"), F.lit(table).alias("table_name"), label.alias("name"), F.col("n").alias("value")))))


def audit_values(archives: RawTables, accepted: Silver) -> DataFrame:
    """The audit report's rows for every archive: export_month, section, table_name, name and value.

    ``accepted`` are the silver rows that the archives' own quarantines accept, with ``export_month``.
    """
    suites = {TRIPS: _rules("trip_quality", trip_rules())} | {spec: _rules("child_quality", child_rules()[spec.entity]) for spec in CHILDREN}
    counted = F.count(F.lit(1))
    parts, expected = [], []

    def measure(df: DataFrame, entries: dict[tuple[str, str, str], Column]) -> None:
        parts.append(_measured(df, entries))
        expected.extend(entries)

    for spec in ALL:
        raw_rules = _rules("raw_formats", raw_format_rules()) if spec is TRIPS else {}
        kept = ("reconcile", spec.silver_name, spec.entity)
        measure(archives.of(spec), {("row_counts", spec.raw_name, spec.raw_name): counted, kept: counted} | raw_rules)
        measure(accepted.of(spec), {("row_counts", spec.silver_name, spec.silver_name): counted, kept: -counted} | suites[spec])
    for spec in CHILDREN:
        key = ("orphans", spec.silver_name, spec.silver_name)
        orphans = orphans_per_key(accepted.of(spec), accepted.trips, [MONTH, "trip_id"])
        parts.append(orphans.select(MONTH, F.inline(F.array(_entry(*key, F.col("n"))))))
        expected.append(key)
    # Archives without rows in a table count 0 there. Raw minus silver rows add up to the reconciled difference.
    months = reduce(DataFrame.union, [archives.of(spec).select(MONTH) for spec in ALL]).distinct()
    parts.append(months.select(MONTH, F.inline(F.array(*[_entry(*key, F.lit(0)) for key in dict.fromkeys(expected)]))))
    counts = reduce(DataFrame.unionByName, parts).groupBy(MONTH, "section", "table_name", "name").agg(F.sum("value").alias("value"))

    trips, raw_trips = accepted.trips, archives.trips
    bad = raw_trips.where(has_bad_shape("start_date") | has_bad_shape("end_date"))
    dates = F.concat(F.coalesce("start_date", F.lit("")), F.lit(" | "), F.coalesce("end_date", F.lit("")))
    profiles = (
        (_frequencies(trips, "status"), TRIPS.silver_name, F.col("status"), ["status"]),
        (_frequencies(trips.where(contains_any("traveler", REDACTION_TERMS)), "traveler"), TRIPS.silver_name, F.col("traveler"), ["traveler"]),
        (exact_aggregate(bad, [MONTH, "start_date", "end_date"], [rows("n")]), TRIPS.raw_name, dates, ["start_date", "end_date"]),
    )
    for section, (frequencies, table, label, order) in zip(PROFILES, profiles, strict=True):
        counts = counts.unionByName(_most_frequent(frequencies, section, table, label, order, PROFILE_ROWS[section]))
    return counts


def audit_trend(archives: RawTables, accepted: Silver) -> DataFrame:
    """``audit_values`` with the value of the archive before (``previous``) and the ``change`` since; NULL in profiles, whose rows come and go."""
    by_month = Window.partitionBy("section", "table_name", "name").orderBy(MONTH)
    before = F.when(~F.col("section").isin(*PROFILES), F.lag("value").over(by_month))
    values = audit_values(archives, accepted).withColumn("previous", before)
    return values.select(MONTH, "section", "table_name", "name", "value", "previous", (F.col("value") - F.col("previous")).alias("change"))
