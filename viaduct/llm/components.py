"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.llm.files import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node that an edge (columns a and b) touches.

    Every round, each node points to its smallest neighbour and takes over the last node that pointers lead to from
    there. Edges are then drawn between what was taken over, and those within one group are dropped. So most edges
    are followed once, not in every round; each step is written out, and lineage doesn't grow. No edges give no rows.
    """
    edges, labels = stored(edges.where("a != b").select("a", "b").distinct(), "graph-edges"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component"))
        taken = _followed(stored(nearest, "graph-nearest"))
        labels = taken if labels is None else stored(_replaced(labels, "component", taken), "graph-labels")
        edges = stored(_replaced(_replaced(edges, "a", taken), "b", taken).where("a != b").distinct(), "graph-edges")
        if edges.isEmpty():
            return labels


def _replaced(df: DataFrame, column: str, taken: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by their components in ``taken``, where they have one."""
    new = taken.select(F.col("node").alias("_old"), F.col("component").alias("_new"))
    joined = df.join(new, F.col(column) == F.col("_old"), "left")
    return joined.select(*[F.coalesce("_new", column).alias(column) if c == column else c for c in df.columns])


def _followed(pointers: DataFrame) -> DataFrame:
    """``pointers`` (node, component) to the end of each chain; every step doubles how far they reach."""
    while True:
        # Few nodes are pointed to that point on themselves.
        onward = pointers.where("node != component")
        passed = onward.join(pointers.select(F.col("component").alias("node")).distinct(), "node", "left_semi")
        if passed.isEmpty():
            return pointers
        pointers = stored(_replaced(pointers, "component", passed), "graph-pointers")
