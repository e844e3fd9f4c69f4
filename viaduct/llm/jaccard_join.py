"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Equal shingle sets are one node from the start. A set with too many shingles that no other set has can't
be similar to any; a part of the universe of shingles is counted to find and settle these. Every other set
gives the keys of ``set_keys``, under which similar sets must meet. Sets that meet, directly or through others, form a cluster of candidates, and
only within clusters are sets compared, exactly. Keys of very few shingles would chain most of a corpus into one cluster, so each
of them makes a cluster of its own, unless its sets are together already. Clusters of more than ``BLOCK`` sets are ordered by set
size and compared in tiles of two blocks. A first pass compares neighbouring blocks. The second one
leaves out blocks whose sizes rule out similar sets, and blocks that the first pass has already joined
into one component: a large group of near copies costs little more than its size, and no link between
unlike sets is lost.

The result is each document's component, not pairs: copies are never expanded.

Words are lower-cased (A to Z) runs without ASCII white space. A text with fewer words than a shingle has
one shingle of all its words. Defined results: NULL, empty and wordless texts have no shingles and are
linked with nothing; rows with a NULL id form components only through their text; repeated rows share theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viaduct.llm.components import components
from viaduct.llm.files import copied_if_small, stored
from viaduct.llm.fingerprints import HASH_BITS, ShingleHasher
from viaduct.llm.set_keys import segment_keys

BLOCK = 256
#: The part of all shingles that is counted, as a multiple of the part in which similar sets may differ.
COUNTED = 1.8
#: Shingles that are counted together when the sets of a tile are compared.
COLUMNS = 1 << 13


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of ``sets`` share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate([np.zeros(0, np.int64), *sets]), return_inverse=True, return_counts=True)
    shared = count[element] > 1  # the others can't be common to two sets
    owner, element = owner[shared], element[shared]
    element = np.unique(element, return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, COLUMNS):
        part = slice(*np.searchsorted(element, (low, low + COLUMNS)))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[part], element[part] - low] = 1
        common += has @ has.T
    return common


def link_sets(nodes: np.ndarray, sets: list[np.ndarray], num: int, den: int) -> np.ndarray:
    """For each set the smallest node that links of similarity num / den lead to within this group."""
    size = np.array([len(s) for s in sets], float)
    common = common_elements(sets)
    linked = den * common >= num * (size[:, None] + size - common)
    np.fill_diagonal(linked, True)
    label = nodes
    while True:
        nearest = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (nearest == label).all():
            return label
        label = nearest


def _compare(tiles: DataFrame, num: int, den: int) -> DataFrame:
    """Links (a, b) that join what is similar in each cluster of a task; ``tiles``: task, cluster, node, shingles."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, part in rows.groupby("cluster", sort=False):
            nodes = part["node"].to_numpy()
            label = link_sets(nodes, part["shingles"].to_list(), num, den)
            a.append(nodes[label != nodes])
            b.append(label[label != nodes])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return tiles.groupBy("task").applyInPandas(compare, "a long, b long")


def _neighbours(sets: DataFrame, tasks: int) -> DataFrame:
    """Rows with the tasks of the first pass: a block and the next one. Small clusters share tasks."""
    last = F.ceil(F.col("members") / BLOCK).cast("int") - 1
    small = F.concat(F.lit("s"), F.pmod(F.xxhash64("cluster"), F.lit(max(1, tasks))))
    first_of_two = F.sequence(F.greatest(F.lit(0), F.col("block") - 1), F.greatest(F.lit(0), F.least(F.col("block"), last - 1)))
    tiles = F.transform(first_of_two, lambda i: F.concat_ws("-", "cluster", i))
    return sets.withColumn("task", F.explode(F.when(F.col("members") <= BLOCK, F.array(small)).otherwise(tiles)))


def _unsettled(places: DataFrame, num: int, den: int) -> DataFrame:
    """cluster, node and task for the tiles that the first pass has left open. Needs node, cluster, block, n (set size) and component."""
    blocks = places.groupBy("cluster", "block").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"), F.max("n").alias("most"))
    other = blocks.select(*[F.col(c).alias(f"{c}2") for c in blocks.columns])
    pairs = blocks.join(other, (F.col("cluster") == F.col("cluster2")) & (F.col("block") + 1 < F.col("block2")))
    settled = (F.col("low") == F.col("high2")) & (F.col("high") == F.col("low2"))
    may_link = F.col("least2") * num <= F.col("most") * den
    tiles = pairs.where(may_link & ~settled).select("cluster", F.concat_ws("-", "cluster", "block", "block2").alias("task"), F.explode(F.array("block", "block2")).alias("block"))
    return places.select("node", "cluster", "block").join(tiles, ["cluster", "block"]).select("cluster", "node", "task")


def similar_documents(docs: DataFrame, num: int = 9, den: int = 10, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links of similarity ``num / den`` lead to) of every document."""
    hasher = ShingleHasher(words)
    counted = int((1 << HASH_BITS) * min(1.0, COUNTED * (den - num) / den))

    @F.arrow_udf("struct<n:int,node:bigint>")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [np.unique(hasher(t.as_py())) for t in texts]
        return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int32()), pa.array([set_number(s) for s in sets], pa.int64())], ["n", "node"])

    @F.arrow_udf("struct<node:bigint,elements:array<bigint>>")
    def sample(texts: pa.Array) -> pa.Array:
        sets = [np.unique(hasher(t.as_py())) for t in texts]
        nodes = pa.array([set_number(s) for s in sets], pa.int64())
        return pa.StructArray.from_arrays([nodes, _lists([s[: np.searchsorted(s, counted)].view(np.int64) for s in sets])], ["node", "elements"])

    @F.arrow_udf("array<bigint>")
    def keys_of(texts: pa.Array) -> pa.Array:
        return _lists([segment_keys(np.unique(hasher(t.as_py())), num, den).view(np.int64) for t in texts])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scanned = stored(source.select("doc_id", describe("text").alias("s")).select("doc_id", "s.n", "s.node"), "shingle-sets")
    elements = source.select(sample("text").alias("s")).select("s.node", F.explode("s.elements").alias("element"))
    owners = elements.groupBy("element").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    alone = owners.groupBy("node").agg(F.count("*").alias("alone"))
    # A similar set lacks at most this part of a set's shingles.
    may_lack = F.floor(F.col("n") * (den - num) / den)
    open_sets = scanned.where("n > 0").join(alone, "node", "left").where(F.coalesce("alone", F.lit(0)) <= may_lack)
    chosen = stored(open_sets.groupBy("node", "n").agg(F.min("doc_id").alias("doc_id")), "open-sets")
    texts = source.join(copied_if_small(chosen), "doc_id")
    keys = texts.select("node", F.explode(keys_of("text")).alias("key"))
    return named_classes(scanned, exact_links(candidate_clusters(keys), chosen, source, hasher, num, den))


def candidate_clusters(keys: DataFrame) -> DataFrame:
    """cluster and node for the sets that meet others under a key; ``keys``: key, node."""
    in_order = Window.partitionBy("key").orderBy("node")  # so the first is known without holding the others
    meetings = stored(keys.withColumn("first", F.min("node").over(in_order)).where("node != first"), "meetings")
    weak = F.col("key").bitwiseAND(F.lit(1)) == 1
    clusters = stored(components(meetings.where(~weak).select(F.col("node").alias("a"), F.col("first").alias("b"))).select(F.col("component").alias("cluster"), "node"), "clusters")
    members = meetings.where(weak).select("key", F.explode(F.array("node", "first")).alias("node")).distinct()
    members = stored(members.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node")), "weak-meetings")
    apart = members.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low != high").select("key")
    return stored(clusters.unionByName(members.join(apart, "key", "left_semi").select(F.col("key").alias("cluster"), "node")), "all-clusters")


def named_classes(scanned: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for the rows of ``scanned`` (doc_id, n and node), whose nodes ``links`` (a, b) join."""
    found = components(links)
    classes = scanned.select("doc_id", "n", "node").join(found, "node", "left").withColumn("class", F.coalesce("component", "node"))
    # Equal sets are one class; the smallest id among all of them names it.
    names = classes.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("name"))
    named = classes.join(names, "class", "left")
    return named.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("doc_id")).alias("component_id"))


def set_number(elements: np.ndarray) -> int:
    """One number for a whole set: equal for equal sets only, up to chance in 2**64."""
    if not len(elements):
        return 0
    mixed = elements * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).astype(np.int64))


def exact_links(clusters: DataFrame, chosen: DataFrame, source: DataFrame, hasher: ShingleHasher, num: int, den: int) -> DataFrame:
    """Compares the sets of each cluster, read again from the one document that stands for each."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = _lists([np.unique(hasher(t.as_py())).view(np.int64) for t in b.column("text")])
            yield pa.RecordBatch.from_arrays([b.column("cluster"), b.column("node"), sets], ["cluster", "node", "shingles"])

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    by_size = Window.partitionBy("cluster").orderBy("n", "node")
    stand_for = ["cluster", "node"]  # a set may be in several clusters
    block = F.floor((F.row_number().over(by_size) - 1) / BLOCK).cast("int")
    places = stored(chosen.join(clusters, "node").join(sizes, "cluster").withColumn("block", block), "candidates")
    texts = source.join(copied_if_small(places), "doc_id").dropDuplicates(stand_for)
    sets = stored(texts.select("cluster", "node", "text").mapInArrow(shingled, "cluster long, node long, shingles array<bigint>"), "candidate-sets")
    near = _neighbours(sets.join(places.select(*stand_for, "block", "members"), stand_for), places.count() // BLOCK)
    first = stored(_compare(near, num, den), "links")
    large = places.where(F.col("members") > 2 * BLOCK)
    if large.isEmpty():
        return first
    joined = stored(large.join(components(first), "node", "left").withColumn("component", F.coalesce("component", "node")), "joined")
    return first.unionByName(_compare(sets.join(_unsettled(joined, num, den), stand_for), num, den))
