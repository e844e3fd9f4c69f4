"""Constraint reports over the travel tables.

Each declared constraint of the data model becomes a query that finds or counts
violating rows, evaluated on the silver projection of every raw row so a
report covers exactly what a load would refuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.functions import char_length, parse_dayfirst_date, parse_int, parse_locale_decimal
from viaduct.operators.conform import silver_frame
from viaduct.operators.constraints import count_violations, key_violations, unique_violations
from viaduct.operators.joins import count_orphans
from viaduct.spec import DATE, DECIMAL, INT
from viaduct.travel.model import ALL, CHILDREN, LEGS, PAYMENTS, TICKETS, TRIPS


def check_primary_key(raw_trips: DataFrame) -> DataFrame:
    """Trip ids that are NULL or carried by more than one raw row: trip_id, copies."""
    return key_violations(raw_trips.select("trip_id"), "trip_id")


def check_not_null(raw) -> DataFrame:
    """Rows whose declared NOT NULL silver column is NULL, per table and column."""
    out = None
    for spec in (TRIPS, TICKETS, PAYMENTS):
        silver = _project_no_ids(raw.of(spec), spec)
        part = count_violations(silver, spec.silver_name, [(c, F.col(c).isNull()) for c in spec.not_null])
        out = part if out is None else out.unionByName(part)
    return out


def _project_no_ids(raw: DataFrame, spec) -> DataFrame:
    """Silver columns without generating ids, for checks that never read the id."""
    return silver_frame(raw, spec)


def check_condition(raw) -> DataFrame:
    """Rows below 0 in each non-negative column; ``enforced`` is false for documented-only checks."""
    out = None
    for spec in ALL:
        columns = [(c, True) for c in spec.non_negative] + [(c, False) for c in spec.documented_non_negative]
        if not columns:
            continue
        silver = _project_no_ids(raw.of(spec), spec)
        part = count_violations(
            silver,
            spec.silver_name,
            [(c, F.col(c) < 0) for c, _ in columns],
            extra={c: {"enforced": enforced} for c, enforced in columns},
        )
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "column_name", "violations", F.col("enforced").cast("boolean"))


def check_foreign_key(raw) -> DataFrame:
    """Child rows whose non-NULL trip_id matches no raw trip: table_name, violations."""
    out = None
    for spec in CHILDREN:
        bad = count_orphans(raw.of(spec), raw.trips, "trip_id", null_is_orphan=False)
        part = bad.select(F.lit(spec.raw_name).alias("table_name"), F.col("rows").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out


_PARSERS = {DECIMAL: parse_locale_decimal, DATE: parse_dayfirst_date, INT: parse_int}


def check_column_type(raw) -> DataFrame:
    """Per raw column: declared width, values longer than it, values failing their conversion."""
    out = None
    for spec in ALL:
        df = raw.of(spec)
        aggs = []
        for col in spec.columns:
            c = F.col(col.name)
            aggs.append(F.count_if(F.coalesce(char_length(c) > col.width, F.lit(False))).cast("bigint").alias(f"{col.name}__long"))
            if col.kind in _PARSERS:
                p = _PARSERS[col.kind](c)
                aggs.append(F.count_if(~p.blank & p.value.isNull()).cast("bigint").alias(f"{col.name}__bad"))
        one = df.agg(*aggs)
        stacked = []
        for col in spec.columns:
            bad = F.col(f"{col.name}__bad") if col.kind in _PARSERS else F.lit(None).cast("bigint")
            stacked.append(F.struct(
                F.lit(col.name).alias("column_name"),
                F.lit(col.width).cast("int").alias("width"),
                F.col(f"{col.name}__long").alias("too_long"),
                bad.alias("unparseable"),
            ))
        part = one.select(F.explode(F.array(*stacked)).alias("r")).select(
            F.lit(spec.raw_name).alias("table_name"), "r.column_name", "r.width", "r.too_long", "r.unparseable"
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(raw_legs: DataFrame) -> DataFrame:
    """(trip_id, leg_no) pairs carried by more than one leg row: trip_id, leg_no, copies."""
    legs = raw_legs.select("trip_id", parse_int("leg_no").value.alias("leg_no"))
    return unique_violations(legs, list(LEGS.documented_unique))
