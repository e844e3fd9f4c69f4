"""Structured Streaming ingest of export files dropped into landing folders.

Each landing folder is read with Spark's file stream source (``binaryFile``),
whose checkpointed source log makes every file count exactly once across
restarts. Files are parsed on the executors by the same Arrow-based parser as
the batch reader (``mapInArrow``) and land through the Parquet file sink, whose
own metadata log commits each micro-batch exactly once. The raw audit keeps its
rule counts as streaming aggregation state, so a restart resumes the running
totals from the checkpoint instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viaduct.operators.audit import Rule
from viaduct.sources.catalog import Warehouse
from viaduct.sources.delimited import SOURCE, open_file, parse_delimited, with_extras
from viaduct.spec import TableSpec


# The fixed row layout of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def _parser(columns: list[str], out_schema: T.StructType, sep: str, encoding: str, header: bool):
    names = [f.name for f in out_schema.fields]

    def parse(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as handle:
                    parsed = parse_delimited(
                        handle, columns, sep=sep, encoding=encoding, header=header,
                        long_lines="fail", source=path, extras=(SOURCE,),
                    )
                    for b in parsed:
                        yield b.select(names)

    return parse


def landing_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    *,
    sep: str = ";",
    encoding: str = "iso-8859-1",
    header: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming rows of the export files arriving in ``folder``: raw columns plus ``_source``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder).select("path")  # contents are read on the executors, as streams
    out_schema = with_extras(spec.raw_schema(), SOURCE)
    return files.mapInArrow(_parser(spec.raw_columns, out_schema, sep, encoding, header), out_schema)


def start_raw_ingest(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Appends every landed file of ``folder`` once to the Parquet table folder ``target``."""
    stream = landing_stream(spark, folder, spec, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def start_rule_counts(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    rules: list[Rule],
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps running rule counts over the files landing in ``folder``.

    The counts are one global streaming aggregate (state in the checkpoint);
    each trigger overwrites ``target`` with the current totals, so replaying a
    micro-batch after a failure rewrites the same numbers.
    """
    stream = landing_stream(spark, folder, spec, max_files_per_trigger=max_files_per_trigger)
    totals = stream.agg(*[r.measure().alias(r.rule_id) for r in rules])

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def rule_rows(spark: SparkSession, target: str, rules: list[Rule]) -> DataFrame:
    """The published totals as rule, n, alert rows."""
    one = spark.read.parquet(target)
    long = one.unpivot([], [r.rule_id for r in rules], "rule", "n")
    return long.select("rule", F.col("n").cast("bigint").alias("n"), (F.col("n") > 0).alias("alert"))


def start_table_ingest(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Streams the files of ``folder`` into the catalog table ``spec.raw_name`` of ``warehouse``.

    The table is an external Parquet table over the stream sink's folder;
    reads honour the sink's commit log, so a micro-batch is visible exactly
    once, and never half-written, even across restarts. A table that other jobs
    filled has its rows elsewhere: the stream then refuses to start. File names
    are kept in the sink's files, not in the table's columns.
    """
    target = _sink_folder(warehouse, spec.raw_name)
    columns = ", ".join(f"`{c}` STRING" for c in spec.raw_columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {warehouse.name(spec.raw_name)} ({columns}) USING parquet LOCATION '{target}'"
    )
    if not warehouse.location(spec.raw_name).endswith(target.split(":", 1)[-1].lstrip("/")):
        raise ValueError(f"{spec.raw_name} holds rows of other jobs; stream into another database or drop the table first")
    return start_raw_ingest(
        spark, folder, spec, target, checkpoint, available_now=available_now, max_files_per_trigger=max_files_per_trigger
    )


def _sink_folder(warehouse: Warehouse, table: str) -> str:
    return f"{warehouse.path(table)}/stream"


def table_summary(warehouse: Warehouse, table_name: str) -> DataFrame:
    """table_name, rows, files: what the stream has committed to the table so far."""
    landed = warehouse.spark.read.parquet(_sink_folder(warehouse, table_name))
    return landed.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct(SOURCE).cast("bigint").alias("files")
    ).select(F.lit(table_name).alias("table_name"), "rows", "files")
