"""Field-level views over the raw tables: parsers, derived measures, filters and groupings.

These expose each building block of the silver conversion and the audit on its
own, over whole raw tables, so a team can inspect how a column converts or
which rows a predicate selects.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.functions import (
    STRICT_DATE_SHAPE,
    blank_to_null,
    byte_length,
    char_length,
    contains_any,
    duration_days,
    equals_ignoring_case_accents,
    fold,
    has_bad_shape,
    is_before,
    is_missing,
    net_total,
    parse_dayfirst_date,
    parse_int,
    parse_locale_decimal,
    place_label,
)
from viaduct.operators.audit import surplus_over_distinct
from viaduct.operators.grouping import counted, exact_aggregate, global_rank, mean, rows, total
from viaduct.operators.joins import join_parent_child, orphans
from viaduct.spec import DATE, DECIMAL
from viaduct.travel.model import ALL, REDACTION_MARKER, REDACTION_TERMS


def _distinct_values(raw, kind: str) -> DataFrame:
    """Distinct values (NULL included) of every raw column converted as ``kind``."""
    parts = [raw.of(spec).select(F.col(c.name).alias("raw")) for spec in ALL for c in spec.columns if c.kind == kind]
    return reduce(DataFrame.unionByName, parts).distinct()


def blank_to_null_values(raw_payments: DataFrame) -> DataFrame:
    """Distinct payment types and their cleaned form: raw, clean."""
    values = raw_payments.select(F.col("payment_type").alias("raw")).distinct()
    return values.select("raw", blank_to_null("raw").alias("clean"))


def parse_locale_decimal_values(raw) -> DataFrame:
    """Distinct money texts: raw, value decimal(10,2), valid."""
    p = parse_locale_decimal("raw")
    return _distinct_values(raw, DECIMAL).select("raw", p.value.alias("value"), p.valid.alias("valid"))


def parse_dayfirst_date_values(raw) -> DataFrame:
    """Distinct date texts: raw, value date, valid."""
    p = parse_dayfirst_date("raw")
    return _distinct_values(raw, DATE).select("raw", p.value.alias("value"), p.valid.alias("valid"))


def parse_int_values(raw_legs: DataFrame) -> DataFrame:
    """Distinct leg numbers: raw, value int, valid (blank is invalid)."""
    p = parse_int("raw")
    return raw_legs.select(F.col("leg_no").alias("raw")).distinct().select("raw", p.value.alias("value"), p.valid.alias("valid"))


def _trip_total(raw_trips: DataFrame):
    parts = [parse_locale_decimal(c).value for c in ("per_diem", "fares", "other_costs", "refund")]
    return net_total(*parts)


def net_totals(raw_trips: DataFrame) -> DataFrame:
    return raw_trips.select("trip_id", _trip_total(raw_trips).alias("total_cost"))


def trip_durations(raw_trips: DataFrame) -> DataFrame:
    start, end = parse_dayfirst_date("start_date").value, parse_dayfirst_date("end_date").value
    return raw_trips.select("trip_id", duration_days(start, end).alias("duration_days"))


def place_labels(raw_legs: DataFrame) -> DataFrame:
    return raw_legs.select("trip_id", "leg_no", place_label("to_city", "to_state").alias("destination"))


def byte_lengths(raw_trips: DataFrame) -> DataFrame:
    return raw_trips.select(
        "trip_id",
        byte_length("tax_id").alias("tax_id_bytes"),
        byte_length("traveler").alias("traveler_bytes"),
        byte_length("justification").alias("justification_bytes"),
        char_length("justification").alias("justification_chars"),
    )


def missing_per_column(df: DataFrame) -> DataFrame:
    """One row per column: column_name, null_rows, missing_rows (NULL or blank after trimming)."""
    aggs = []
    for c in df.columns:
        aggs += [
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__null"),
            F.count_if(is_missing(c)).cast("bigint").alias(f"{c}__missing"),
        ]
    one = df.agg(*aggs)
    rows_ = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_rows"), F.col(f"{c}__missing").alias("missing_rows")) for c in df.columns]
    return one.select(F.explode(F.array(*rows_)).alias("r")).select("r.*")


def reversed_trips(raw_trips: DataFrame) -> DataFrame:
    """Trips whose converted end date is before the start date."""
    start, end = parse_dayfirst_date("start_date").value, parse_dayfirst_date("end_date").value
    dated = raw_trips.select("trip_id", start.alias("start_date"), end.alias("end_date"))
    return dated.where(is_before("end_date", "start_date"))


def redacted_travelers(raw_trips: DataFrame) -> DataFrame:
    """Trips whose traveler is the redaction marker, ignoring case, accents and surrounding spaces."""
    return raw_trips.where(equals_ignoring_case_accents("traveler", REDACTION_MARKER)).select("trip_id", "traveler")


def misshapen_dates(raw_trips: DataFrame, pattern: str = STRICT_DATE_SHAPE) -> DataFrame:
    """(row, column) pairs whose date text is not blank and not dd/mm/yyyy: trip_id, column_name, value."""
    parts = [
        raw_trips.where(has_bad_shape(c, pattern)).select("trip_id", F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("start_date", "end_date")
    ]
    return parts[0].unionByName(parts[1])


def travelers_matching(raw_trips: DataFrame, terms=REDACTION_TERMS) -> DataFrame:
    """Trips whose traveler contains any term, ignoring case and accents."""
    return raw_trips.where(contains_any("traveler", terms)).select("trip_id", "traveler")


def trips_with_legs(raw_trips: DataFrame, raw_legs: DataFrame) -> DataFrame:
    """Every (raw trip, raw leg) pair of equal trip_id, with the trip's agency and net total."""
    trips = raw_trips.select("trip_id", "agency", _trip_total(raw_trips).alias("total_cost"))
    legs = raw_legs.select("trip_id", "leg_no", "to_city", "to_state")
    return join_parent_child(trips, legs, "trip_id").select("trip_id", "agency", "total_cost", "leg_no", "to_city", "to_state")


def orphan_legs(raw_trips: DataFrame, raw_legs: DataFrame) -> DataFrame:
    """Legs whose trip_id is NULL or matches no trip: trip_id, leg_no, from_date."""
    return orphans(raw_legs.select("trip_id", "leg_no", "from_date"), raw_trips.select("trip_id"), "trip_id")


def counts_where(raw) -> DataFrame:
    """Per raw table: rows and rows with a blank trip_id."""
    parts = [
        raw.of(spec).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_if(is_missing("trip_id")).cast("bigint").alias("blank_id_rows")
        ).select(F.lit(spec.raw_name).alias("table_name"), "rows", "blank_id_rows")
        for spec in ALL
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_counts(raw) -> DataFrame:
    """Per raw table: rows, distinct non-NULL trip ids and the surplus."""
    parts = [
        raw.of(spec).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("trip_id").cast("bigint").alias("distinct_ids"),
            surplus_over_distinct("trip_id").cast("bigint").alias("surplus"),
        ).select(F.lit(spec.raw_name).alias("table_name"), "rows", "distinct_ids", "surplus")
        for spec in ALL
    ]
    return reduce(DataFrame.unionByName, parts)


def legs_by_transport_and_mission(raw_legs: DataFrame) -> DataFrame:
    return exact_aggregate(raw_legs, ["transport", "mission"], [rows("legs")])


def payments_by_payer(raw_payments: DataFrame) -> DataFrame:
    """Exact sum of parsed amounts per cleaned payer: payer, payments, total_amount."""
    df = raw_payments.select(blank_to_null("payer").alias("payer"), parse_locale_decimal("amount").value.alias("amount"))
    return exact_aggregate(df, ["payer"], [rows("payments"), total("total_amount", "amount")])


def mean_days_by_transport(raw_legs: DataFrame) -> DataFrame:
    """Exact mean of parsed per-diem day counts per transport: transport, counted, avg_days."""
    df = raw_legs.select("transport", parse_locale_decimal("per_diem_days").value.alias("days"))
    return exact_aggregate(df, ["transport"], [counted("counted", "days"), mean("avg_days", "days")])


def last_city_per_trip(raw_legs: DataFrame) -> DataFrame:
    """Per trip, the greatest to_city ignoring case and accents (ties by code point)."""
    # A hash aggregate leaves few cities per trip for the maximum, which has to sort.
    cities = raw_legs.select("trip_id", "to_city").distinct()
    best = F.max(F.when(F.col("to_city").isNotNull(), F.struct(fold("to_city").alias("k"), F.col("to_city").alias("v"))))
    return cities.groupBy("trip_id").agg(best["v"].alias("last_city"))


def requesters_ranked(raw_trips: DataFrame) -> DataFrame:
    """Every requesting unit by trip count, highest first: rank, requester, trips."""
    g = exact_aggregate(raw_trips, ["requester"], [rows("trips")])
    return global_rank(g, [F.col("trips").desc(), F.col("requester").asc_nulls_last()])
