"""Data-quality audit of the raw and silver layers.

Each table's rules run as one fused aggregate (one scan per table), the three
profiles are top-k frequency counts, and the report stacks every section into
one queryable table: section, table_name, name, value, alert, error. A table
that cannot be read becomes an ``error`` row and the other sections still run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viaduct.functions import (
    byte_length,
    contains_any,
    equals_ignoring_case_accents,
    has_bad_shape,
    is_before,
    is_below,
    is_missing,
)
from viaduct.operators.audit import Rule, count_rules, surplus_over_distinct
from viaduct.operators.grouping import exact_aggregate, folded_aggregate, ranked, rows
from viaduct.operators.joins import count_orphans
from viaduct.travel.model import ALL, CHILDREN, LEGS, PAYMENTS, REDACTION_MARKER, REDACTION_TERMS, TICKETS, TRIPS

# Byte limits of the raw length rules (UTF-8 bytes).
TAX_ID_BYTES, TRAVELER_BYTES, JUSTIFICATION_BYTES = 15, 255, 1000


def trip_rules() -> list[Rule]:
    """R01-R12 over silver trips."""
    c = F.col
    t = TRIPS.silver_name
    return [
        Rule("R01", t, is_missing("trip_id")),
        Rule("R02", t, aggregate=surplus_over_distinct("trip_id")),
        Rule("R03", t, c("agency").isNull()),
        Rule("R04", t, equals_ignoring_case_accents("traveler", REDACTION_MARKER)),
        Rule("R05", t, is_missing("tax_id")),
        Rule("R06", t, c("start_date").isNull()),
        Rule("R07", t, c("end_date").isNull()),
        Rule("R08", t, is_before("end_date", "start_date")),
        Rule("R09", t, is_below("duration_days", 0)),
        Rule("R10", t, c("total_cost").isNull()),
        Rule("R11", t, is_below("total_cost", 0)),
        Rule("R12", t, is_below("per_diem", 0)),
    ]


def raw_format_rules() -> list[Rule]:
    """R13-R19 over raw trips: blank and misshapen dates, over-long values in bytes."""
    t = TRIPS.raw_name
    return [
        Rule("R13", t, is_missing("start_date")),
        Rule("R14", t, is_missing("end_date")),
        Rule("R15", t, has_bad_shape("start_date")),
        Rule("R16", t, has_bad_shape("end_date")),
        Rule("R17", t, byte_length("tax_id") > TAX_ID_BYTES),
        Rule("R18", t, byte_length("traveler") > TRAVELER_BYTES),
        Rule("R19", t, byte_length("justification") > JUSTIFICATION_BYTES),
    ]


def child_rules() -> dict[str, list[Rule]]:
    """R20-R27 over silver payments, tickets and legs, by entity."""
    c = F.col
    return {
        "payments": [
            Rule("R20", PAYMENTS.silver_name, c("payment_type").isNull()),
            Rule("R21", PAYMENTS.silver_name, c("amount").isNull()),
            Rule("R22", PAYMENTS.silver_name, is_below("amount", 0)),
        ],
        "tickets": [
            Rule("R23", TICKETS.silver_name, c("trip_id").isNull()),
            Rule("R24", TICKETS.silver_name, is_below("fare", 0)),
        ],
        "legs": [
            Rule("R25", LEGS.silver_name, c("leg_no").isNull()),
            Rule("R26", LEGS.silver_name, c("from_date").isNull()),
            Rule("R27", LEGS.silver_name, c("to_date").isNull()),
        ],
    }


def audit_trip_quality(silver_trips: DataFrame) -> DataFrame:
    return count_rules(silver_trips, trip_rules())


def audit_raw_formats(raw_trips: DataFrame) -> DataFrame:
    return count_rules(raw_trips, raw_format_rules())


def audit_child_quality(silver) -> DataFrame:
    rules = child_rules()
    out = None
    for entity in ("payments", "tickets", "legs"):
        part = count_rules(getattr(silver, entity), rules[entity], with_table=True)
        out = part if out is None else out.unionByName(part)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def audit_row_counts(raw, silver) -> DataFrame:
    """Rows of the eight layer tables: table_name, rows."""
    out = None
    for layer, bundle, name_of in (("raw", raw, lambda s: s.raw_name), ("silver", silver, lambda s: s.silver_name)):
        for spec in ALL:
            part = _count(getattr(bundle, spec.entity)).select(F.lit(name_of(spec)).alias("table_name"), "rows")
            out = part if out is None else out.unionByName(part)
    return out


def _layer_counts(entity: str, raw_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """entity, raw_rows, silver_rows for one entity, via a pivot of the two counts."""
    both = _count(raw_df).select(F.lit("raw").alias("layer"), "rows").unionByName(
        _count(silver_df).select(F.lit("silver").alias("layer"), "rows")
    )
    wide = both.groupBy(F.lit(entity).alias("entity")).pivot("layer", ["raw", "silver"]).agg(F.sum("rows"))
    return wide.select("entity", F.col("raw").cast("bigint").alias("raw_rows"), F.col("silver").cast("bigint").alias("silver_rows"))


def audit_reconcile(raw, silver) -> DataFrame:
    """Raw minus silver rows per entity: entity, raw_rows, silver_rows, diff, alert."""
    out = None
    for spec in ALL:
        part = _layer_counts(spec.entity, getattr(raw, spec.entity), getattr(silver, spec.entity)).select(
            "entity",
            "raw_rows",
            "silver_rows",
            (F.col("raw_rows") - F.col("silver_rows")).alias("diff"),
            (F.col("raw_rows") != F.col("silver_rows")).alias("alert"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def audit_orphans(silver) -> DataFrame:
    """Silver child rows whose trip_id is NULL or matches no silver trip: table_name, n, alert."""
    out = None
    for spec in CHILDREN:
        part = count_orphans(getattr(silver, spec.entity), silver.trips, "trip_id").select(
            F.lit(spec.silver_name).alias("table_name"), F.col("rows").alias("n"), (F.col("rows") > 0).alias("alert")
        )
        out = part if out is None else out.unionByName(part)
    return out


#: How many of the most frequent values each profile lists.
PROFILE_ROWS = {"profile_status": 5, "profile_redactions": 10, "profile_bad_dates": 5}


def profile_status(silver_trips: DataFrame, k: int = PROFILE_ROWS["profile_status"]) -> DataFrame:
    g = folded_aggregate(silver_trips, ["status"], [rows("n")])
    return ranked(g, [F.col("n").desc(), F.col("status").asc_nulls_last()], k)


def profile_redactions(silver_trips: DataFrame, k: int = PROFILE_ROWS["profile_redactions"]) -> DataFrame:
    redacted = silver_trips.where(contains_any("traveler", REDACTION_TERMS))
    g = folded_aggregate(redacted, ["traveler"], [rows("n")])
    return ranked(g, [F.col("n").desc(), F.col("traveler").asc_nulls_last()], k)


def profile_bad_dates(raw_trips: DataFrame, k: int = PROFILE_ROWS["profile_bad_dates"]) -> DataFrame:
    bad = raw_trips.where(has_bad_shape("start_date") | has_bad_shape("end_date"))
    g = exact_aggregate(bad, ["start_date", "end_date"], [rows("n")])
    return ranked(g, [F.col("n").desc(), F.col("start_date").asc_nulls_last(), F.col("end_date").asc_nulls_last()], k)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("alert", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def _summary(df: DataFrame, rules: list[Rule]) -> dict:
    """Row count and every rule of one table, from a single aggregate (one scan)."""
    row = df.agg(F.count(F.lit(1)).cast("bigint").alias("__rows"), *[r.measure().alias(r.rule_id) for r in rules]).collect()[0]
    return row.asDict()


def _error(e: BaseException) -> str:
    text = str(e).strip().splitlines()[0] if str(e).strip() else ""
    return f"{type(e).__name__}: {text}"[:1000]


def audit_report(spark, raw_of: Callable[[str], DataFrame], silver_of: Callable[[str], DataFrame]) -> DataFrame:
    """All audit sections as one table: section, table_name, name, value, alert, error.

    Each table is read once: one aggregate yields its row count and all its
    rules, and the row-count, rule and reconcile sections are derived from
    those results. Orphans are anti-joins, profiles top-k counts. Every table
    and section is evaluated on its own; one that fails (missing, unreadable,
    broken) gives an error row with a NULL value and the rest still run. Only
    bounded results (one row per table, at most ten per profile) return to the
    driver.
    """
    rules = {("raw", "trips"): raw_format_rules(), ("silver", "trips"): trip_rules()}
    for entity, suite in child_rules().items():
        rules[("silver", entity)] = suite
    summaries: dict[tuple[str, str], dict | str] = {}
    for spec in ALL:
        for layer, getter in (("raw", raw_of), ("silver", silver_of)):
            try:
                summaries[(layer, spec.entity)] = _summary(getter(spec.entity), rules.get((layer, spec.entity), []))
            except Exception as e:  # a broken table must not stop the report
                summaries[(layer, spec.entity)] = _error(e)

    out: list[tuple] = []

    def add(section, table, name, value, alert, error=None):
        out.append((section, table, name, None if error else value, None if error else alert, error))

    names = {spec.entity: spec for spec in ALL}
    for spec in ALL:
        for layer, tname in (("raw", spec.raw_name), ("silver", spec.silver_name)):
            got = summaries[(layer, spec.entity)]
            add("row_counts", tname, tname, None if isinstance(got, str) else got["__rows"], None,
                got if isinstance(got, str) else None)
    for (layer, entity), section in ((("silver", "trips"), "trip_quality"), (("raw", "trips"), "raw_formats")):
        got = summaries[(layer, entity)]
        tname = names[entity].silver_name if layer == "silver" else names[entity].raw_name
        for r in rules[(layer, entity)]:
            if isinstance(got, str):
                add(section, tname, r.rule_id, None, None, got)
            else:
                add(section, tname, r.rule_id, got[r.rule_id], got[r.rule_id] > 0)
    for entity in ("payments", "tickets", "legs"):
        got = summaries[("silver", entity)]
        for r in rules[("silver", entity)]:
            if isinstance(got, str):
                add("child_quality", r.table, r.rule_id, None, None, got)
            else:
                add("child_quality", r.table, r.rule_id, got[r.rule_id], got[r.rule_id] > 0)
    for spec in ALL:
        raw_got, silver_got = summaries[("raw", spec.entity)], summaries[("silver", spec.entity)]
        broken = raw_got if isinstance(raw_got, str) else silver_got if isinstance(silver_got, str) else None
        diff = None if broken else raw_got["__rows"] - silver_got["__rows"]
        add("reconcile", spec.silver_name, spec.entity, diff, None if broken else diff != 0, broken)
    for spec in CHILDREN:
        try:
            n = count_orphans(silver_of(spec.entity), silver_of("trips"), "trip_id").first()["rows"]
            add("orphans", spec.silver_name, spec.silver_name, n, n > 0)
        except Exception as e:
            add("orphans", spec.silver_name, spec.silver_name, None, None, _error(e))
    profiles = (
        ("profile_status", TRIPS.silver_name, lambda: profile_status(silver_of("trips")), lambda r: r["status"]),
        ("profile_redactions", TRIPS.silver_name, lambda: profile_redactions(silver_of("trips")), lambda r: r["traveler"]),
        ("profile_bad_dates", TRIPS.raw_name, lambda: profile_bad_dates(raw_of("trips")),
         lambda r: f"{r['start_date'] or ''} | {r['end_date'] or ''}"),
    )
    for section, tname, build, label in profiles:
        try:
            for r in build().collect():
                add(section, tname, label(r), r["n"], None)
        except Exception as e:
            add(section, tname, None, None, None, _error(e))
    return spark.createDataFrame(out, REPORT_SCHEMA)
