"""Raw -> silver for the travel model: typed projections and the quarantine.

``project_*`` convert every raw row (invalid values become NULL). ``quarantine``
classifies each raw row with every reason it breaks a constraint: type, width,
key (trips), not_null, check and parent (children, against accepted trips
only). Accepted rows form the silver tables; rejected rows keep all their raw
fields and reasons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.functions import duration_days, net_total, net_total_overflows
from viaduct.operators.conform import (
    REASONS,
    Conversion,
    classify,
    reason_names,
    silver_frame,
    silver_from_classified,
    silver_names,
)
from viaduct.operators.constraints import unique_violations
from viaduct.operators.joins import has_parent_flag, lookup_join
from viaduct.operators.keys import number_rows
from viaduct.spec import TableSpec
from viaduct.travel.model import ALL, LEGS, PAYMENTS, TICKETS, TRIPS


@dataclass(frozen=True)
class RawTables:
    trips: DataFrame
    tickets: DataFrame
    payments: DataFrame
    legs: DataFrame

    def of(self, spec: TableSpec) -> DataFrame:
        return getattr(self, spec.entity)


def raw_path(folder: str, spec: TableSpec) -> str:
    return f"{folder.rstrip('/')}/{spec.raw_name}.parquet"


def read_raw_parquet(spark: SparkSession, folder: str) -> RawTables:
    """The four raw tables stored as ``<folder>/<raw_name>.parquet``."""
    frames = {
        spec.entity: spark.read.schema(spec.raw_schema()).parquet(raw_path(folder, spec))
        for spec in ALL
    }
    return RawTables(**frames)


def read_raw_tables(spark: SparkSession, names: dict[str, str]) -> RawTables:
    """The four raw tables from the catalog, by entity -> table name."""
    return RawTables(**{spec.entity: spark.table(names[spec.entity]) for spec in ALL})


def trip_derived(v: dict[str, Column]) -> list[Conversion]:
    """total_cost (net of refund) and duration_days, from the converted trip columns."""
    parts = (v["per_diem"], v["fares"], v["other_costs"], v["refund"])
    return [
        Conversion("total_cost", net_total(*parts), net_total_overflows(*parts), None),
        Conversion("duration_days", duration_days(v["start_date"], v["end_date"]), None, None),
    ]


def _derived(spec: TableSpec):
    return trip_derived if spec is TRIPS else None


def number_tickets(raw_tickets: DataFrame) -> DataFrame:
    """Raw tickets plus ``ticket_id`` 1..N, reproducible for the same rows."""
    return number_rows(raw_tickets, TICKETS.id_column)


def project(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Silver projection of every raw row, columns in silver order."""
    if spec.id_generated:
        raw = number_tickets(raw)
    keep = [spec.id_column] if spec.id_generated else []
    silver = silver_frame(raw, spec, _derived(spec), keep=keep)
    head: list[Column] = []
    if spec.id_column:
        head.append(
            F.col(spec.id_column).cast("int").alias(spec.id_column)
            if spec.id_generated
            else F.lit(None).cast("int").alias(spec.id_column)
        )
    return silver.select(*head, *silver_names(spec))


def project_trips(raw: DataFrame) -> DataFrame:
    return project(raw, TRIPS)


def project_tickets(raw: DataFrame) -> DataFrame:
    return project(raw, TICKETS)


def project_payments(raw: DataFrame) -> DataFrame:
    return project(raw, PAYMENTS)


def project_legs(raw: DataFrame) -> DataFrame:
    return project(raw, LEGS)


def reasons_of(spec: TableSpec) -> list[str]:
    """Reasons a table's rows can be rejected for, in report order."""
    extra = ["key"] if spec is TRIPS else ["parent"]
    return reason_names(spec, extra)


def repeated_trip_ids(raw_trips: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Ids that several raw trips of an export have, once each."""
    keys = [*within, "trip_id"]
    return unique_violations(raw_trips, keys).select(*keys)


def classify_trips(raw_trips: DataFrame, within: Sequence[str] = (), repeated: DataFrame | None = None) -> DataFrame:
    """Raw trips with silver columns and reasons; ``key`` marks every copy of a repeated id.

    Columns named by ``within`` tell exports apart that are judged each on its own. ``repeated`` may pass stored
    ``repeated_trip_ids``; trips are then shuffled only if these are very many.
    """
    keys = [*within, "trip_id"]
    if repeated is None:
        marked = raw_trips.join(repeated_trip_ids(raw_trips, within).withColumn("_dup", F.lit(True)), keys, "left")
    else:
        marked = lookup_join(raw_trips, repeated.withColumn("_dup", F.lit(True)), keys)
    key_broken = F.col("trip_id").isNull() | F.col("_dup").isNotNull()
    return classify(marked, TRIPS, trip_derived, [("key", key_broken)]).drop("_dup")


def accepted_trip_ids(classified_trips: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Ids of accepted trips; unique in each export, since the key check rejects every repeated id."""
    return classified_trips.where(F.size(REASONS) == 0).select(*within, "trip_id")


def orphan_ids(raw_child: DataFrame, parent_ids: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Trip ids of child rows that are not among ``parent_ids``, once each."""
    keys = [*within, "trip_id"]
    return raw_child.select(*keys).dropna().distinct().join(parent_ids, keys, "left_anti")


def classify_child(raw_child: DataFrame, spec: TableSpec, parent_ids: DataFrame, within: Sequence[str] = (), orphans: DataFrame | None = None) -> DataFrame:
    """Raw child rows with silver columns and reasons, ``parent`` checked against ``parent_ids`` of the same export.

    ``orphans`` may pass stored ``orphan_ids``; child rows are then shuffled only if these are very many.
    """
    if spec.id_generated:
        raw_child = number_tickets(raw_child)
    keys = [*within, "trip_id"]
    if orphans is None:
        flagged = has_parent_flag(raw_child, parent_ids, keys)
    else:
        flagged = lookup_join(raw_child, orphans.withColumn("_has_parent", F.lit(False)), keys)
        known = F.coalesce(*[F.when(F.col(k).isNull(), False) for k in keys], "_has_parent", F.lit(True))
        flagged = flagged.withColumn("_has_parent", known)
    orphan = F.col("trip_id").isNotNull() & ~F.col("_has_parent")
    return classify(flagged, spec, None, [("parent", orphan)]).drop("_has_parent")


@dataclass(frozen=True)
class Quarantine:
    """Classified rows of the four tables (raw columns, silver columns, reasons)."""

    trips: DataFrame
    tickets: DataFrame
    payments: DataFrame
    legs: DataFrame
    within: tuple[str, ...] = ()

    def classified(self, spec: TableSpec) -> DataFrame:
        return getattr(self, spec.entity)

    def accepted(self, spec: TableSpec) -> DataFrame:
        rows = self.classified(spec).where(F.size(REASONS) == 0)
        return silver_from_classified(rows, spec, keep=self.within)

    def rejected(self, spec: TableSpec) -> DataFrame:
        """Rejected rows: columns of ``within``, table_name, reasons, and every raw field by name."""
        rows = self.classified(spec).where(F.size(REASONS) > 0)
        fields = F.create_map(*[x for c in spec.raw_columns for x in (F.lit(c), F.col(c))])
        return rows.select(*self.within, F.lit(spec.raw_name).alias("table_name"), F.col(REASONS), fields.alias("fields"))

    def rejected_all(self) -> DataFrame:
        out = self.rejected(TRIPS)
        for spec in (TICKETS, PAYMENTS, LEGS):
            out = out.unionByName(self.rejected(spec))
        return out

    def reason_counts(self, spec: TableSpec) -> DataFrame:
        """table_name, reason, rows: each applicable reason (zeros kept), accepted and rejected."""
        names = reasons_of(spec)
        r = F.col(REASONS)
        one_row = self.classified(spec).agg(
            *[F.count_if(F.array_contains(r, n)).cast("bigint").alias(n) for n in names],
            F.count_if(F.size(r) == 0).cast("bigint").alias("accepted"),
            F.count_if(F.size(r) > 0).cast("bigint").alias("rejected"),
        )
        long = one_row.unpivot([], names + ["accepted", "rejected"], "reason", "rows")
        return long.select(F.lit(spec.raw_name).alias("table_name"), "reason", "rows")

    def counts(self) -> DataFrame:
        out = self.reason_counts(TRIPS)
        for spec in (TICKETS, PAYMENTS, LEGS):
            out = out.unionByName(self.reason_counts(spec))
        return out


def quarantine(raw: RawTables, trips: DataFrame | None = None, within: Sequence[str] = ()) -> Quarantine:
    """Classify all four raw tables; children are checked against accepted trips.

    Exports that differ in the columns of ``within`` are judged each on its own, in one pass.

    ``trips`` may pass an already classified (e.g. staged) trips frame so the
    children's parent check reads it instead of recomputing it.
    """
    classified_trips = trips if trips is not None else classify_trips(raw.trips, within)
    ids = accepted_trip_ids(classified_trips, within)
    return Quarantine(
        trips=classified_trips,
        tickets=classify_child(raw.tickets, TICKETS, ids, within),
        payments=classify_child(raw.payments, PAYMENTS, ids, within),
        legs=classify_child(raw.legs, LEGS, ids, within),
        within=tuple(within),
    )


@dataclass(frozen=True)
class Silver:
    """The four silver tables."""

    trips: DataFrame
    tickets: DataFrame
    payments: DataFrame
    legs: DataFrame

    def of(self, spec: TableSpec) -> DataFrame:
        return getattr(self, spec.entity)


def accepted_silver(raw: RawTables) -> Silver:
    q = quarantine(raw)
    return Silver(*(q.accepted(spec) for spec in ALL))
