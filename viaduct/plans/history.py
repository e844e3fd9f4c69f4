"""The history job: merges monthly archives into one set of silver tables, a few archives at a time.

The merged tables are partitioned by the month that supplied each trip. A new archive replaces the trips
it exports anew, so only its own partition and those of the replaced trips are written; all others keep
their files. Applying an archive twice, or archives in any order, ends in the same tables, apart from ticket
ids, which stay unique. Trips switch last: a job that stops half-way leaves them pointing to the
partitions that its next run has to write again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.operators.joins import salted_join
from viaduct.plans.jobs import staged_quarantine
from viaduct.sources.catalog import Scratch, Warehouse, staged_table
from viaduct.travel.archives import MONTH, judge, newest_exports
from viaduct.travel.model import ALL, CHILDREN, TICKETS, TRIPS
from viaduct.travel.silver import RawTables, Silver, classify_trips

TABLES = {spec: spec.silver_name.replace("silver_", "merged_") for spec in ALL}
REJECTS_TABLE = "merged_rejects"


def merged_tables(warehouse: Warehouse) -> Silver:
    return Silver(*(warehouse.table(TABLES[spec]) for spec in ALL))


def _months(df: DataFrame) -> set[str]:
    """The distinct months of a table: a few hundred at most."""
    return {r[MONTH] for r in df.select(MONTH).distinct().collect()}


def kept_silver(archives: RawTables) -> Silver:
    """The rows that each archive's own quarantine accepts, with ``export_month``, written once for all who read them."""
    trips = staged_table(classify_trips(archives.trips, [MONTH]), "archive-trips")
    judged = judge(archives, trips)
    return Silver(*(staged_table(judged.accepted(spec), f"archive-{spec.entity}") for spec in ALL))


def merge_archives(spark: SparkSession, archives: RawTables, warehouse: Warehouse) -> Silver:
    """Adds archives (raw tables with ``export_month``) to the merged tables, which need not exist yet; returns these.

    Each archive is quarantined on its own; rejected rows go to ``merged_rejects`` with their month, raw fields and reasons.
    """
    applied = set().union(*(_months(archives.of(spec)) for spec in ALL))
    with Scratch(spark, "merge") as scratch:
        judged = staged_quarantine(archives, scratch, within=[MONTH])
        accepted = {spec: judged.accepted(spec) for spec in ALL}
        newest = newest_exports(accepted[TRIPS])
        touched = set(applied)
        if warehouse.exists(TABLES[TRIPS]):
            held = warehouse.table(TABLES[TRIPS]).select("trip_id", F.col(MONTH).alias("held"))
            # Archives that are applied again give way to their new version, whatever they held before.
            newest = newest.join(held.where(~F.col("held").isin(list(applied))), "trip_id", "left").where(F.col("held").isNull() | (F.col("held") < F.col(MONTH)))
            newest = scratch.stage(newest, "newest")
            touched |= {r["held"] for r in newest.select("held").distinct().collect()} - {None}
        winners = newest.select("trip_id", MONTH)
        for spec in (*CHILDREN, TRIPS):
            rows = salted_join(accepted[spec], winners, ["trip_id", MONTH])
            if warehouse.exists(TABLES[spec]):
                table = warehouse.table(TABLES[spec])
                if spec is TICKETS:
                    last = table.agg(F.max(spec.id_column)).first()[0] or 0
                    rows = rows.withColumn(spec.id_column, F.col(spec.id_column) + F.lit(last))
                others = table.where(F.col(MONTH).isin(list(touched - applied)))
                rows = rows.unionByName(others.join(winners.select("trip_id"), "trip_id", "left_anti"))
            warehouse.replace_partitions(rows, TABLES[spec], MONTH, touched)
        warehouse.replace_partitions(judged.rejected_all(), REJECTS_TABLE, MONTH, applied)
    return merged_tables(warehouse)
