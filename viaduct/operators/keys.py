"""Dense, reproducible row numbering without a global sort.

``number_rows`` gives every row of a DataFrame a distinct id in 1..N. The
assignment depends only on the rows' content, never on partitioning or file
order, so reruns over the same input give the same ids.

Plan, all distributed:

1. Hash each row into one of ``buckets`` buckets (a fixed constant, independent
   of the cluster). Bucket sizes (one row per bucket, so bounded by ``buckets``)
   are counted without moving rows and give each bucket's first id.
2. Number the rows of a bucket by sorting them on all columns: rows are shuffled
   once.
3. A bucket far larger than the others holds a huge group of copies, which would
   make one task hot. Identical rows then collapse into (row, copies) with a hash
   aggregate (map-side combine) before they are numbered, and each expands into
   its ``copies`` ids afterwards, in chunks that are spread over tasks. The ids are
   the same either way.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_COPIES = "_copies"
_BUCKET = "_bucket"
_END = "_end_in_bucket"
_FIRST = "_first_id"
_CHUNK = "_chunk"


def number_rows(df: DataFrame, id_column: str, buckets: int = 4096, chunk: int = 1 << 16) -> DataFrame:
    """``df`` plus ``id_column`` (bigint): each row gets a distinct id in 1..N."""
    cols = df.columns
    bucket = F.pmod(F.xxhash64(*cols), F.lit(buckets)).alias(_BUCKET)
    in_bucket = Window.partitionBy(_BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    sizes = sorted(tuple(r) for r in df.groupBy(bucket).agg(F.count(F.lit(1))).collect())  # one row per bucket
    ends = list(accumulate(n for _, n in sizes))
    starts = [(b, end - n) for (b, n), end in zip(sizes, ends, strict=True)]
    offsets = F.broadcast(df.sparkSession.createDataFrame(starts, f"{_BUCKET} bigint, _offset bigint"))

    if not sizes or max(n for _, n in sizes) <= ends[-1] / buckets + chunk:
        numbered = df.select("*", bucket).withColumn(_END, F.row_number().over(in_bucket))
        return numbered.join(offsets, _BUCKET).select(*cols, (F.col("_offset") + F.col(_END)).alias(id_column))

    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES)).select("*", bucket)
    distinct = distinct.withColumn(_END, F.sum(_COPIES).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first = F.col("_offset") + F.col(_END) - F.col(_COPIES) + 1
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(_COPIES) - 1) / chunk))
    placed = distinct.join(offsets, _BUCKET).select(*cols, _COPIES, _BUCKET, first.alias(_FIRST), F.explode(chunks).alias(_CHUNK))
    start = F.col(_FIRST) + F.col(_CHUNK) * chunk
    stop = F.least(F.col(_FIRST) + F.col(_COPIES) - 1, start + (chunk - 1))
    return placed.repartition(_BUCKET, _CHUNK).select(*cols, F.explode(F.sequence(start, stop)).alias(id_column))
