"""Exact top-k search by inner product over a pivot-distance index.

All vectors are lifted onto one sphere by an extra coordinate, which turns the highest inner products
into the smallest distances. Each vector is keyed by its nearest pivot and its distance to it, in rings
(annuli). By the triangle inequality a ring bounds the scores it can hold. A query first searches the
rings nearest to it until they hold enough candidates; its k-th best score then rules out every
ring whose bound is lower, and only the others are searched. Ties count as possible hits, so the result
is that of comparing the query with every row.

Both sides meet in blocks: a ring is cut into chunks and the queries into blocks of at most about
``BLOCK`` rows, so neither a ring that holds most of the table nor a long list of queries has to fit one task.

Defined results: vectors that are NULL or hold a NULL take no part, neither as query nor as candidate;
shorter vectors count as padded with zeros; a query's own id is never its result; fewer than k
candidates give fewer rows; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaduct.llm.files import stored

PIVOTS, RINGS, BLOCK = 16, 12, 4096


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_list())
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where every partial sum is exact."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 1 << 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return np.array(a.astype(object) @ b.astype(object).T)


class PivotIndex:
    """The pivots and, per ring, its number of rows and its smallest and largest distance."""

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius = pivots.astype(float), radius
        self.width = pivots.shape[1]
        self.lift = np.sqrt(np.maximum(0.0, radius**2 - (self.pivots**2).sum(axis=1)))
        self.slack = 1e-6 * (radius + 1)
        self.rings = np.zeros((0, 4))

    def distances(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        """From each vector to each pivot; queries are not lifted."""
        v = vectors.astype(float)
        square = (v**2).sum(axis=1)
        lift = np.sqrt(np.maximum(0.0, self.radius**2 - square)) if lifted else np.zeros(len(v))
        away = square[:, None] + lift[:, None] ** 2 + self.radius**2 - 2 * (v @ self.pivots.T + lift[:, None] * self.lift)
        return np.sqrt(np.maximum(0.0, away))

    def ring_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        away = self.distances(vectors, True)
        nearest = away.argmin(axis=1)
        distance = away[np.arange(len(away)), nearest]
        ring = np.minimum((distance / (2 * self.radius + self.slack) * RINGS).astype(np.int64), RINGS - 1)
        return nearest * RINGS + ring, distance

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each ring can hold for each query."""
        pivot = (self.rings[:, 0] // RINGS).astype(int)
        away = self.distances(queries, False)[:, pivot]
        gap = np.maximum(0.0, np.maximum(self.rings[:, 2] - away, away - self.rings[:, 3]) - self.slack)
        square = (queries.astype(float) ** 2).sum(axis=1)[:, None]
        return (square + self.radius**2 - gap**2) / 2 + self.slack * (self.radius + 1)


def _search(candidates: DataFrame, visits: DataFrame, index: PivotIndex, k: int) -> DataFrame:
    """The k best candidates per query in every chunk that the query visits: query_id, vec_id, score."""

    def compare(found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = found.sort_values("vec_id", kind="stable")
        ids = found["vec_id"].to_numpy()
        scores = _products(_matrix(asking["vector"], index.width), _matrix(found["vector"], index.width))
        rows = []
        for query, row in zip(asking["query_id"].tolist(), scores, strict=True):
            order = np.argsort(-row, kind="stable")[: k + 1]  # ids ascend, so ties go to the smaller one
            if len(row) > k + 1 and (ids == query).sum() > 1:
                order = np.argsort(-row, kind="stable")
            kept = order[ids[order] != query][:k]
            rows.append((np.full(len(kept), query), ids[kept], row[kept]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*rows, strict=True)), strict=True)))

    keys = ("ring", "chunk", "block")
    return candidates.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k_products(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` rows with the highest inner products, for every row where ``is_query``.

    ``vector`` is an array of integers.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<bigint>").alias("vector"), is_query.alias("asks")).where(usable)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size = rows.agg(F.max(square).alias("square"), F.max(F.size("vector")).alias("width"), F.count_if("asks").alias("queries")).first()
    if not size["queries"]:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toPandas()
    index = PivotIndex(_matrix(sample["vector"], size["width"]), float(np.sqrt(size["square"])))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ring, distance = index.ring_of(_matrix(b["vector"], index.width))
            yield b.assign(ring=ring, distance=distance)

    indexed = stored(rows.mapInPandas(keyed, "vec_id long, vector array<bigint>, asks boolean, ring long, distance double"), "pivot-index")
    rings = indexed.groupBy("ring").agg(F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far")).orderBy("ring").collect()
    index.rings = np.array([tuple(r) for r in rings], float)  # at most PIVOTS * RINGS rows
    blocks = -(-size["queries"] // BLOCK)
    chunks = {int(r["ring"]): -(-r["n"] // BLOCK) for r in rings}

    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The chunks that each query visits: at first until k candidates are sure, then all that its ``floor`` doesn't rule out."""
        for b in batches:
            best = index.best_scores(_matrix(b["vector"], index.width))
            order = np.argsort(-best, axis=1, kind="stable")
            held = np.take_along_axis(np.broadcast_to(index.rings[:, 1], best.shape), order, axis=1).cumsum(axis=1)
            first = np.zeros(best.shape, bool)
            np.put_along_axis(first, order, np.column_stack((np.ones(len(b), bool), held[:, :-1] <= k)), axis=1)
            floor = b["floor"].to_numpy(float)[:, None]
            chosen = np.where(np.isnan(floor), first, ~first & (best >= floor))
            at, ring = np.nonzero(chosen)
            number = index.rings[ring, 0].astype(np.int64)
            times = np.array([chunks[r] for r in number.tolist()], np.int64)
            at, number = np.repeat(at, times), np.repeat(number, times)
            chunk = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            part = b.iloc[at]
            yield pd.DataFrame({"query_id": part["query_id"], "vector": part["vector"], "block": part["block"], "ring": number, "chunk": chunk})

    block = F.pmod(F.xxhash64(F.col("query_id"), F.lit("block")), F.lit(blocks)).alias("block")
    queries = indexed.where("asks").select(F.col("vec_id").alias("query_id"), "vector").withColumn("block", block)
    chunk_count = F.element_at(F.create_map(*[F.lit(x) for pair in chunks.items() for x in pair]), F.col("ring"))
    candidates = indexed.select("vec_id", "vector", "ring", F.pmod(F.xxhash64("vec_id"), chunk_count).alias("chunk"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    visits = "query_id long, vector array<bigint>, block long, ring long, chunk long"
    near = stored(_search(candidates, queries.withColumn("floor", F.lit(None).cast("double")).mapInPandas(planned, visits), index, k), "nearest-rings")
    floors = _best(near, k).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(-(2**62))).cast("double").alias("floor"))
    open_queries = queries.join(floors, "query_id", "left").fillna(-float(2**62), "floor")
    far = _search(candidates, open_queries.mapInPandas(planned, visits), index, k)
    return _best(near.unionByName(far), k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
