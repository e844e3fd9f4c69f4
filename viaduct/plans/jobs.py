"""The pipeline jobs: ingest, transform (quarantine or strict), publish gold, audit, full refresh.

Every job validates before it replaces anything: new table versions are written
beside the old ones, and only when every table is ready does the catalog switch
to them. Switches replace whole tables, so rerunning a job, or the whole refresh
after a stop, ends in the same catalog as one clean run. The stages of a refresh
hand each other the versions they wrote, so another refresh at the same time
cannot mix its rows in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viaduct.sources.catalog import (
    Scratch,
    Stages,
    Warehouse,
    fingerprint,
    finished_folder,
    remove_own_folder,
    shared_dir,
)
from viaduct.sources.delimited import BLOCK_SIZE, FIELDS, LINE, read_zip_members, with_extras
from viaduct.spec import TableSpec
from viaduct.travel import audit, rankings
from viaduct.travel.model import ALL, CHILDREN, member_name
from viaduct.travel.silver import (
    Quarantine,
    RawTables,
    Silver,
    accepted_trip_ids,
    classify_child,
    classify_trips,
    orphan_ids,
    project,
    raw_path,
    read_raw_parquet,
    repeated_trip_ids,
)

T = TypeVar("T")

RAW_REJECTS_TABLE = "raw_rejects"
REJECTS_TABLE = "silver_rejects"
REPORT_TABLE = "audit_report"
#: Rankings that are computed at the same time.
GOLD_AT_ONCE = 4


class RefreshError(RuntimeError):
    """A pipeline stage failed; ``stage`` names it."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


class ConstraintViolation(RuntimeError):
    """Strict transform refused: raw rows break constraints. Nothing was written."""


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _at_once(load: Callable[[TableSpec], T], specs: Sequence[TableSpec]) -> dict[TableSpec, T]:
    """What ``load`` returns for each table. An archive's member is read by one task, so members are read side by side."""
    with ThreadPoolExecutor(len(specs)) as pool:
        return dict(zip(specs, pool.map(load, specs), strict=True))


# Extract ------------------------------------------------------------------------

def table_create(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Drops every raw and silver table and creates it again, empty, with its declared schema.

    Returns one row per column as the catalog then describes it: table_name,
    position (from 1), column_name, type, rows (of the table).
    """
    columns = []
    for spec in ALL:
        empty = spark.createDataFrame([], spec.raw_schema())
        for name, schema in ((spec.raw_name, empty.schema), (spec.silver_name, project(empty, spec).schema)):
            warehouse.create(name, schema, replace=True)
            table = warehouse.table(name)
            rows = table.count()
            columns += [(name, i, column, kind, rows) for i, (column, kind) in enumerate(table.dtypes, 1)]
    return spark.createDataFrame(columns, "table_name string, position int, column_name string, type string, rows bigint")


def _ingest(spark: SparkSession, archives: list[str] | str, warehouse: Warehouse, year: str) -> tuple[RawTables, list[tuple[str, int]]]:
    def load(spec: TableSpec) -> tuple[str, Observation]:
        df = read_zip_members(spark, archives, [member_name(spec, year)], spec.raw_schema(), long_lines="fail")
        counted, obs = _counted(df, f"ingest_{spec.raw_name}")
        return warehouse.write_version(counted, spec.raw_name), obs

    versions = _at_once(load, ALL)
    raw = RawTables(**{spec.entity: warehouse.switch(spec.raw_name, path) for spec, (path, _) in versions.items()})
    return raw, [(spec.raw_name, int(obs.get["rows"])) for spec, (_, obs) in versions.items()]


def raw_ingest(spark: SparkSession, archives: list[str] | str, warehouse: Warehouse, year: str = "2025") -> DataFrame:
    """Loads the four CSV members of one or more monthly archives into the raw tables.

    Members are parsed in place on the executors, each row written once; a line
    with more fields than its table fails the job before any raw table changes.
    Returns table_name, rows (data lines loaded).
    """
    return spark.createDataFrame(_ingest(spark, archives, warehouse, year)[1], "table_name string, rows bigint")


def raw_ingest_quarantine(spark: SparkSession, archives: list[str] | str, warehouse: Warehouse, year: str = "2025", block_size: int = BLOCK_SIZE) -> DataFrame:
    """As ``raw_ingest``, for damaged archives: lines with too many fields go to ``raw_rejects`` and all others load.

    ``raw_rejects`` holds table_name, fields (how many the line has) and line, its whole text. A row may take
    ``block_size`` bytes. Returns table_name, rows (lines loaded) and rejected.
    """
    versions, rejects, counts = {}, [], []
    with Scratch(spark, "ingest") as scratch:

        def load(spec: TableSpec) -> DataFrame:
            schema = with_extras(spec.raw_schema(), FIELDS, LINE)
            read = read_zip_members(spark, archives, [member_name(spec, year)], schema, long_lines="keep", block_size=block_size)
            return scratch.stage(read, spec.entity)

        for spec, lines in _at_once(load, ALL).items():
            too_long = F.col(FIELDS) > len(spec.columns)
            loaded, obs = _counted(lines.where(~too_long).select(*spec.raw_columns), f"load_{spec.raw_name}")
            versions[spec] = warehouse.write_version(loaded, spec.raw_name)
            rejects.append(lines.where(too_long).select(F.lit(spec.raw_name).alias("table_name"), F.col(FIELDS).alias("fields"), F.col(LINE).alias("line")))
            counts.append((spec.raw_name, obs))
        set_aside = warehouse.write_version(reduce(DataFrame.unionByName, rejects), RAW_REJECTS_TABLE)
    for spec, path in versions.items():
        warehouse.switch(spec.raw_name, path)
    by_table = {r["table_name"]: r["count"] for r in warehouse.switch(RAW_REJECTS_TABLE, set_aside).groupBy("table_name").count().collect()}
    report = [(name, int(obs.get["rows"]), by_table.get(name, 0)) for name, obs in counts]
    return spark.createDataFrame(report, "table_name string, rows bigint, rejected bigint")


def raw_tables(warehouse: Warehouse) -> RawTables:
    return RawTables(**{spec.entity: warehouse.table(spec.raw_name) for spec in ALL})


def silver_tables(warehouse: Warehouse) -> Silver:
    return Silver(*(warehouse.table(spec.silver_name) for spec in ALL))


# Transform ---------------------------------------------------------------------

def staged_quarantine(raw: RawTables, scratch: Stages, within: Sequence[str] = ()) -> Quarantine:
    """The quarantine of the raw tables, each classified once and kept in ``scratch`` under its entity's name.

    Only ids are shuffled to find repeated trips and orphans; the rows themselves, with their long texts, stay in place.
    """
    repeated = scratch.stage(repeated_trip_ids(raw.trips, within), "repeated-trips")
    trips = scratch.stage(classify_trips(raw.trips, within, repeated), "trips")
    accepted = accepted_trip_ids(trips, within)
    children = {}
    for spec in CHILDREN:
        orphans = scratch.stage(orphan_ids(raw.of(spec), accepted, within), f"orphans-{spec.entity}")
        children[spec.entity] = scratch.stage(classify_child(raw.of(spec), spec, accepted, within, orphans), spec.entity)
    return Quarantine(trips=trips, **children, within=tuple(within))


COUNTS_SCHEMA = "table_name string, reason string, rows bigint"


def quarantine_to_tables(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> tuple[Silver, list[tuple[str, str, int]]]:
    """Writes the accepted rows and the rejects; returns the silver tables and (table_name, reason, rows)."""
    with Scratch(spark, "quarantine") as scratch:
        staged = staged_quarantine(raw, scratch)
        counts = [tuple(r) for r in staged.counts().collect()]  # a few rows per table
        versions = [(spec.silver_name, warehouse.write_version(staged.accepted(spec), spec.silver_name)) for spec in ALL]
        rejects = warehouse.write_version(staged.rejected_all(), REJECTS_TABLE)
    silver = Silver(*(warehouse.switch(name, path) for name, path in versions))
    warehouse.switch(REJECTS_TABLE, rejects)
    return silver, counts


def silver_quarantine(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Converts raw to silver, writes accepted rows and quarantines the rest with reasons.

    All four tables are classified (children against accepted trips) and staged
    before any silver table is replaced. Returns table_name, reason, rows.
    """
    return spark.createDataFrame(quarantine_to_tables(spark, raw, warehouse)[1], COUNTS_SCHEMA)


def silver_refresh(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Strict transform: replaces the silver tables only if no raw row breaks a constraint.

    Raises ``ConstraintViolation`` naming the first violating table and its
    reasons, leaving every silver table as it was. Returns table_name, rows.
    """
    with Scratch(spark, "refresh") as scratch:
        staged = staged_quarantine(raw, scratch)
        counts = [tuple(r) for r in staged.counts().collect()]
        by_table: dict[str, dict[str, int]] = {}
        for table, reason, n in counts:
            by_table.setdefault(table, {})[reason] = n
        for spec in ALL:
            found = by_table[spec.raw_name]
            if found.get("rejected", 0):
                reasons = ", ".join(f"{r}: {n}" for r, n in found.items() if r not in ("accepted", "rejected") and n)
                raise ConstraintViolation(f"{spec.raw_name}: {found['rejected']} rows violate constraints ({reasons})")
        versions = [(spec.silver_name, warehouse.write_version(staged.accepted(spec), spec.silver_name)) for spec in ALL]
    for name, path in versions:  # trips first, then children
        warehouse.switch(name, path)
    written = [(spec.silver_name, by_table[spec.raw_name]["accepted"]) for spec in ALL]
    return spark.createDataFrame(written, "table_name string, rows bigint")


def _transform_code_digest() -> str:
    """Digest of the code that defines the transform, so a rule change never reuses old output."""
    import hashlib
    import inspect

    from viaduct import spec as spec_module
    from viaduct.functions import derive, parse, predicates, text
    from viaduct.operators import conform, constraints, joins, keys
    from viaduct.travel import model, silver

    digest = hashlib.sha256()
    for module in (spec_module, derive, parse, predicates, text, conform, constraints, joins, keys, model, silver):
        digest.update(inspect.getsource(module).encode())
    return digest.hexdigest()


@dataclass(frozen=True)
class Transformed:
    """The quarantine's output: accepted silver tables, rejected rows, and counts per reason."""

    silver: Silver
    rejects: DataFrame
    counts: DataFrame


def materialized_quarantine(spark: SparkSession, folder: str) -> Transformed:
    """The quarantine of the raw Parquet tables in ``folder``, computed once and kept.

    The output is kept in the shared checkpoint folder under a fingerprint of
    the raw files (names, lengths, modification times) and of the transform's
    code. Later queries over the same raw files read it instead of re-running
    the quarantine; a change to any raw file or rule gives a new fingerprint.
    Rows are stored once, as classified: accepted and rejected ones are told
    apart when they are read. Each attempt writes a folder of its own and the
    counts last, so an attempt counts as finished only when these are complete,
    on any kind of storage.
    """
    key = fingerprint(spark, [raw_path(folder, spec) for spec in ALL], salt=_transform_code_digest())
    target = f"{shared_dir(spark).rstrip('/')}/viaduct-silver/{key}"
    done = finished_folder(spark, target, "_counts/_SUCCESS")
    if done is None:
        done = f"{target}/{uuid.uuid4().hex}"
        try:
            kept = Stages(spark, done)
            kept.stage(staged_quarantine(read_raw_parquet(spark, folder), kept).counts().coalesce(1), "_counts")
        except BaseException:
            remove_own_folder(spark, done)
            raise
    kept = Stages(spark, done)
    judged = Quarantine(**{spec.entity: kept.staged(spec.entity) for spec in ALL})
    return Transformed(
        silver=Silver(*(judged.accepted(spec) for spec in ALL)),
        rejects=judged.rejected_all(),
        counts=kept.staged("_counts"),
    )


def materialized_silver(spark: SparkSession, folder: str) -> Silver:
    """Accepted silver tables of the raw Parquet tables in ``folder`` (see ``materialized_quarantine``)."""
    return materialized_quarantine(spark, folder).silver


def publish_transformed(spark: SparkSession, done: Transformed, warehouse: Warehouse) -> DataFrame:
    """Replaces the silver tables and the rejects with a finished transform; returns its counts."""
    for spec in ALL:
        warehouse.replace(done.silver.of(spec), spec.silver_name)
    warehouse.replace(done.rejects, REJECTS_TABLE)
    return done.counts


def rejects_by_reason(warehouse: Warehouse) -> DataFrame:
    """The quarantined rows, each once per reason: table_name, reason and fields, the raw values in their table's column order."""
    fields = F.col("fields")
    in_order = reduce(
        lambda other, spec: F.when(F.col("table_name") == spec.raw_name, F.array(*[fields[c] for c in spec.raw_columns])).otherwise(other), ALL, F.lit(None)
    )
    return warehouse.table(REJECTS_TABLE).select("table_name", F.explode("reasons").alias("reason"), in_order.alias("fields"))


# Analyse -----------------------------------------------------------------------

def gold_publish(spark: SparkSession, silver: Silver, warehouse: Warehouse) -> DataFrame:
    """Materializes the seven rankings as gold_NAME tables with a vw_gold_NAME view each."""

    def publish(name: str, ranking: DataFrame) -> tuple[str, int]:
        counted, obs = _counted(ranking, f"gold_{name}")
        warehouse.replace(counted, f"gold_{name}")
        warehouse.publish_view(f"vw_gold_{name}", f"gold_{name}")
        return name, int(obs.get["rows"])

    # The rankings don't depend on each other, and none of them keeps a cluster busy to its end.
    with ThreadPoolExecutor(GOLD_AT_ONCE) as pool:
        published = list(pool.map(lambda item: publish(*item), rankings.gold_tables(silver).items()))
    return spark.createDataFrame(published, "name string, rows bigint")


def read_gold(warehouse: Warehouse, name: str, from_view: bool = True) -> DataFrame:
    """A published ranking in rank order, from its view (or its table)."""
    df = warehouse.view(f"vw_gold_{name}") if from_view else warehouse.table(f"gold_{name}")
    return df.orderBy("rank")


# Audit -------------------------------------------------------------------------

def publish_audit_report(
    spark: SparkSession,
    raw_of: Callable[[str], DataFrame],
    silver_of: Callable[[str], DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Builds the audit report and publishes it as a table; returns the table."""
    return warehouse.replace(audit.audit_report(spark, raw_of, silver_of), REPORT_TABLE)


def warehouse_readers(warehouse: Warehouse) -> tuple[Callable[[str], DataFrame], Callable[[str], DataFrame]]:
    specs = {spec.entity: spec for spec in ALL}
    return (lambda e: warehouse.table(specs[e].raw_name)), (lambda e: warehouse.table(specs[e].silver_name))


# End to end ----------------------------------------------------------------------

def full_refresh(spark: SparkSession, archive: str, warehouse: Warehouse, year: str = "2025") -> DataFrame:
    """table_create -> raw_ingest -> silver_quarantine -> gold_publish -> audit_report.

    Stops at the first failing stage with ``RefreshError``. Returns one row per
    table the run leaves: table_name, rows.
    """
    def run(stage: str, fn):
        try:
            return fn()
        except Exception as e:
            raise RefreshError(stage, e) from e

    run("table_create", lambda: table_create(spark, warehouse))
    raw, tables = run("raw_ingest", lambda: _ingest(spark, archive, warehouse, year))
    silver, counts = run("silver_quarantine", lambda: quarantine_to_tables(spark, raw, warehouse))
    gold = run("gold_publish", lambda: gold_publish(spark, silver, warehouse).collect())
    specs = {spec.entity: spec for spec in ALL}
    report = run("audit_report", lambda: publish_audit_report(spark, lambda e: raw.of(specs[e]), lambda e: silver.of(specs[e]), warehouse))
    report_rows = report.count()

    silver_names = {spec.raw_name: spec.silver_name for spec in ALL}
    tables += [(silver_names[t], n) for t, reason, n in counts if reason == "accepted"]
    tables.append((REJECTS_TABLE, sum(n for _, reason, n in counts if reason == "rejected")))
    tables += [(f"gold_{r['name']}", r["rows"]) for r in gold]
    tables.append((REPORT_TABLE, report_rows))
    return spark.createDataFrame(tables, "table_name string, rows bigint")
