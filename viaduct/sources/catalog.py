"""Catalog tables and views for the pipeline layers.

A ``Warehouse`` is one database of the session catalog whose tables are
external Parquet tables under a root folder (by default the database folder in
``spark.sql.warehouse.dir``), so their files outlive any one session. Views are
plain catalog views over those tables.

A table is never overwritten in place. Each replacement is written to a new
version folder, and the catalog table is pointed at it once the files are
complete: a job that stops while writing leaves the old version in place, and
results read from an older version stay readable. Old versions are kept; remove
them with the storage's own retention rules once no job reads them.

Scratch data that cuts lineage between job stages goes under
``spark.checkpoint.dir``, the shared folder the cluster names for that; only
folders created by the running job are removed again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Most of the rows is repetitive text, which takes far less space this way than in Spark's default, Snappy.
COMPRESSION = "zstd"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    """``value`` as an SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a ``_checkpoints`` folder inside the warehouse
    folder is registered for it, since the warehouse is shared storage too.
    """
    current = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(current)
    return current


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created itself (never one passed in by a caller)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A digest of every file under ``paths`` (name, length, modification time) and ``salt``."""
    import hashlib

    digest = hashlib.sha256(salt.encode())
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            f = files.next()
            entries.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
        digest.update(("\n".join(sorted(entries)) + "\n").encode())
    return digest.hexdigest()[:32]


def finished_folder(spark: SparkSession, parent: str, marker: str) -> str | None:
    """The first folder in ``parent``, by name, that holds the file ``marker``."""
    found, fs = _hadoop_path(spark, f"{parent}/*/{marker}")
    names = sorted(f.getPath().toString() for f in fs.globStatus(found) or [])
    return names[0].removesuffix(f"/{marker}") if names else None


class Stages:
    """Frames stored in one folder between the steps of a job."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` as Parquet and returns a frame reading it back (lineage cut)."""
        df.write.mode("overwrite").parquet(f"{self.path}/{name}", compression=COMPRESSION)
        return self.staged(name)

    def staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


class Scratch(Stages):
    """A fresh folder under the shared checkpoint dir, removed when the block ends."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, f"{shared_dir(spark).rstrip('/')}/viaduct-{label}-{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        remove_own_folder(self.spark, self.path)


def staged_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the shared checkpoint dir and read back: lineage ends there. The files stay for readers of the result."""
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/viaduct-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Warehouse:
    """Tables of one catalog database stored as external Parquet tables."""

    def __init__(
        self,
        spark: SparkSession,
        database: str = "travel",
        root: str | None = None,
        on_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.database = database
        # Called with the table name after each completed write (progress
        # reporting, or stopping a run at a chosen point).
        self.on_write = on_write
        if root is None:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/{database}.db"
        self.root = root.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write_version(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        """Writes ``df`` to a new version folder of ``table``; readers see it after ``switch``."""
        path = f"{self.path(table)}/version-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by or []).parquet(path, compression=COMPRESSION)
        return path

    def switch(self, table: str, path: str) -> DataFrame:
        """Points ``table`` at a complete version; returns that version, whatever other jobs write later."""
        version = self.spark.read.parquet(path)
        for attempt in range(5):
            try:
                self._point(table, path, version.schema)
                break
            except AnalysisException as e:  # another job created or dropped the table just now
                if attempt == 4 or e.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND"):
                    raise
        self._written(table)
        return version

    def _point(self, table: str, path: str, schema: T.StructType) -> None:
        name = self.name(table)
        if self.exists(table) and (self._partitioned(table) or self.table(table).schema != schema):
            self.drop(table)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
        if self._partitioned(table):
            self.spark.catalog.recoverPartitions(name)
        else:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(name)

    def _partitioned(self, table: str) -> bool:
        return any(c.isPartition for c in self.spark.catalog.listColumns(self.name(table)))

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replaces the table's content (and schema) with ``df``; returns the stored rows."""
        return self.switch(table, self.write_version(df, table, partition_by))

    def replace_partitions(self, df: DataFrame, table: str, column: str, values: Iterable[str]) -> None:
        """Replaces the partitions with these values of a text ``column``, and no others, by ``df``'s rows, which lie in them.

        Creates the table if it doesn't exist. A partition that ``df`` has no rows for is dropped.
        """
        name = self.name(table)
        if not self.exists(table):
            fields = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema)
            self.spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY ({_quote(column)}) LOCATION '{self.path(table)}/partitions'")
        path = self.write_version(df.hint("rebalance", column), table, [column])  # few files per partition, large ones split
        found, fs = _hadoop_path(self.spark, f"{path}/{column}=*")
        folders = {unquote(f.getPath().getName().split("=", 1)[1]): f.getPath().toString() for f in fs.globStatus(found) or []}
        known = {unquote(r["partition"].split("=", 1)[1]) for r in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}

        def alter(action: str, changed: Iterable[str], located: bool) -> None:
            parts = [f"PARTITION ({_quote(column)} = {_text(v)})" + (f" LOCATION {_text(folders[v])}" if located else "") for v in sorted(changed)]
            if parts:
                self.spark.sql(f"ALTER TABLE {name} {action} {(' ' if located else ', ').join(parts)}")

        alter("ADD IF NOT EXISTS", folders.keys() - known, True)
        for value in folders.keys() & known:
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({_quote(column)} = {_text(value)}) SET LOCATION {_text(folders[value])}")
        alter("DROP IF EXISTS", (set(values) & known) - folders.keys(), False)
        self.spark.catalog.refreshTable(name)
        self._written(table)

    def append(self, df: DataFrame, table: str) -> None:
        """Adds ``df``'s rows; an empty ``df`` leaves the table unchanged."""
        if self.exists(table):
            df.write.mode("append").format("parquet").saveAsTable(self.name(table))
            self._written(table)
        else:
            self.replace(df, table)

    def location(self, table: str) -> str:
        """The folder that the catalog table reads."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def _written(self, table: str) -> None:
        if self.on_write is not None:
            self.on_write(table)

    def create(self, table: str, schema: T.StructType, replace: bool = False) -> None:
        """Creates an empty table with ``schema`` (dropping an earlier one when ``replace``)."""
        if replace:
            self.drop(table)
        if not self.exists(table):
            self.replace(self.spark.createDataFrame([], schema), table)

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def publish_view(self, view: str, table: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS SELECT * FROM {self.name(table)}")

    def view(self, view: str) -> DataFrame:
        return self.spark.table(self.name(view))
