"""Small files and scratch folders, reached the way Spark reaches them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.sources.catalog import shared_dir


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """A model or vocabulary file, read once on the driver; executors get its content with the job."""
    jvm = spark.sparkContext._jvm
    if "://" not in path and not path.startswith("file:"):
        with open(path, "rb") as f:
            return f.read()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder on the cluster's shared storage."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back: its lineage ends there, and it survives lost executors."""
    spark, path = df.sparkSession, scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: A table of ids with at most so many rows is copied to every executor instead of shuffling texts to it.
COPIED_ROWS = 4_000_000


def copied_if_small(ids: DataFrame) -> DataFrame:
    """``ids``, marked for broadcast if its counted rows allow it; a larger table is joined by shuffling."""
    return F.broadcast(ids) if ids.count() <= COPIED_ROWS else ids
