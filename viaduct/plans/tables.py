"""Table maintenance jobs: bulk append, reload by overwrite, partitioned writes.

Each returns what it left in the catalog, read back from the table itself, so
a caller sees exactly the stored content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.sources.catalog import Warehouse


def content_with_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with ``copies``, its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def append_twice(spark: SparkSession, rows: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Creates ``table`` empty with ``rows``'s schema, appends rows, an empty input, rows again."""
    warehouse.create(table, rows.schema, replace=True)
    warehouse.append(rows, table)
    warehouse.append(spark.createDataFrame([], rows.schema), table)
    warehouse.append(rows, table)
    return content_with_copies(warehouse.table(table))


def reload_times(spark: SparkSession, rows: DataFrame, warehouse: Warehouse, table: str, times: int = 3) -> DataFrame:
    """Loads ``rows`` into ``table`` ``times`` times, each load replacing the content."""
    for _ in range(times):
        stored = warehouse.replace(rows, table)
    return content_with_copies(stored)


def partitioned_trips(spark: SparkSession, trips: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Writes trips partitioned by start year and month; per partition: trips and summed cost.

    A NULL start date lands in the partition with NULL year and month. The
    overwrite replaces every partition of an earlier write.
    """
    keyed = trips.withColumns({
        "start_year": F.year("start_date").cast("int"),
        "start_month": F.month("start_date").cast("int"),
    })
    back = warehouse.replace(keyed, table, partition_by=["start_year", "start_month"])
    return back.groupBy("start_year", "start_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("total_cost").cast("decimal(20,2)").alias("total_cost"),
    )
