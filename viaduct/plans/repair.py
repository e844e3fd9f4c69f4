"""The repairing transform: mends raw rows in ways that leave no doubt, then converts and quarantines them.

Repeated trip rows lose their copies. Children find their trip again if their id only lost leading zeros or gained
spaces. Dates written year first and amounts with a currency sign are read as what they are. Everything else
stays as it is, so no row that the plain quarantine accepts is lost. Every change is logged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.functions import parse_dayfirst_date, parse_locale_decimal
from viaduct.operators.joins import distinct_rows, lookup_join, repeated_contents
from viaduct.plans.jobs import quarantine_to_tables
from viaduct.sources.catalog import Scratch, Warehouse
from viaduct.spec import DATE, DECIMAL, TableSpec
from viaduct.travel.model import ALL, CHILDREN, TRIPS
from viaduct.travel.silver import RawTables

LOG_TABLE = "repair_log"
REPAIRS = "_repairs"
ID_LENGTH = 15
YEAR_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _mended(column: Column, kind: str) -> Column:
    """The text that an invalid value should have been; NULL if it is valid or can't be mended."""
    text = F.trim(column)
    if kind == DATE:
        parse, new = parse_dayfirst_date, F.when(text.rlike(YEAR_FIRST), F.regexp_replace(text, YEAR_FIRST, "$3/$2/$1"))
    else:
        parse, new = parse_locale_decimal, F.when(text.startswith("R$"), F.substr(text, F.lit(3)))
    return F.when(~parse(column).valid & parse(new).valid, new)


def mend_values(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """``raw`` with its dates and amounts mended; ``_repairs`` lists each change: name, column_name, old_value, new_value."""
    kinds = {c.name: c.kind for c in spec.columns if c.kind in (DATE, DECIMAL)}
    fixed = raw.select("*", *[_mended(F.col(c), kind).alias(f"_new_{c}") for c, kind in kinds.items()])
    changes = [
        F.when(F.col(f"_new_{c}").isNotNull(), F.struct(F.lit("date" if kind == DATE else "money").alias("name"), F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"_new_{c}").alias("new_value")))
        for c, kind in kinds.items()
    ]
    values = [F.coalesce(f"_new_{c}", c).alias(c) if c in kinds else F.col(c) for c in raw.columns]
    return fixed.select(*values, F.array_compact(F.array(*changes)).alias(REPAIRS))


def found_trip_ids(child: DataFrame, trips: DataFrame) -> DataFrame:
    """The ids of ``child`` that match no trip, but do once trimmed and filled up with zeros: trip_id and ``_found``, each once."""
    known = trips.select("trip_id").distinct()
    text = F.trim("trip_id")
    filled = F.when(F.length(text) < ID_LENGTH, F.lpad(text, ID_LENGTH, "0")).otherwise(text)
    # Ids are compared once each, however many rows carry them.
    lost = child.select("trip_id").distinct().join(known, "trip_id", "left_anti").where(F.col("trip_id").isNotNull()).select("trip_id", filled.alias("_found"))
    return lost.join(known.withColumnRenamed("trip_id", "_found"), "_found").select("trip_id", "_found")


def mend_trip_ids(child: DataFrame, found: DataFrame) -> DataFrame:
    """``child`` (from ``mend_values``) with the ids in ``found`` (stored ``found_trip_ids``) replaced by those of their trips."""
    change = F.struct(F.lit("trip_id").alias("name"), F.lit("trip_id").alias("column_name"), F.col("trip_id").alias("old_value"), F.col("_found").alias("new_value"))
    repairs = F.when(F.col("_found").isNotNull(), F.array_append(REPAIRS, change)).otherwise(F.col(REPAIRS))
    joined = lookup_join(child, found, "trip_id").withColumn(REPAIRS, repairs)
    return joined.withColumn("trip_id", F.coalesce("_found", "trip_id")).select(*child.columns)


def silver_repair(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Repairs and converts the raw tables; writes the silver tables, the rejected rows and ``repair_log``.

    Returns table_name, name and rows for each raw table: repeat (rows removed), trip_id, date and money (values
    repaired), accepted and rejected.
    """
    with Scratch(spark, "repair") as scratch:
        trips = distinct_rows(raw.trips, scratch.stage(repeated_contents(raw.trips), "repeated"))
        mended = {TRIPS: scratch.stage(mend_values(trips, TRIPS), "trips")}
        for spec in CHILDREN:
            found = scratch.stage(found_trip_ids(raw.of(spec), raw.trips), f"found-{spec.entity}")
            mended[spec] = scratch.stage(mend_trip_ids(mend_values(raw.of(spec), spec), found), spec.entity)
        logs = [df.select(F.lit(spec.raw_name).alias("table_name"), "trip_id", F.inline(REPAIRS)) for spec, df in mended.items()]
        log = warehouse.replace(reduce(DataFrame.unionByName, logs), LOG_TABLE)
        repaired = RawTables(**{spec.entity: df.drop(REPAIRS) for spec, df in mended.items()})
        counts = {(table, name): n for table, name, n in quarantine_to_tables(spark, repaired, warehouse)[1]}
        counts |= {(r["table_name"], r["name"]): r["count"] for r in log.groupBy("table_name", "name").count().collect()}
        counts[TRIPS.raw_name, "repeat"] = raw.trips.count() - repaired.trips.count()
    names = ("repeat", "trip_id", "date", "money", "accepted", "rejected")
    return spark.createDataFrame([(s.raw_name, name, counts.get((s.raw_name, name), 0)) for s in ALL for name in names], "table_name string, name string, rows bigint")
