"""Near duplicates by HyperMinHash: compressed minimum hashes find and rate candidates, full sets confirm them.

Each of a text's 240 registers has a hash function of its own and describes the smallest hash of all word
shingles by its leading zeros and the ten bits after the first one: two bytes instead of eight. Five
registers in a row form a band. Sets that agree in a band are candidates: two sets of similarity 0.8
miss each other in all 48 bands once in 180 million times.

Candidates are not paired with each other but with the first member of their band. Each set is first paired with
the first of all these leaders. Where that has brought a band's members together, the band needs no pairs of its
own, so a large group of copies has little more than one pair per set, however many bands it shares. The part of
registers in which a pair agrees, less what short registers agree in by chance, estimates its
similarity. Pairs far below the wanted similarity met by accident and are dropped; the others hold clusters
together, within which all sets are compared exactly. A link is lost only if unlike sets lead every band that its
two sets share.

Words are lower-cased (A to Z) runs without ASCII white space. A text with fewer words than a shingle has
one shingle of all its words. Defined results: NULL, empty and wordless texts have no shingles and are
linked with nothing; rows with a NULL id form components only through their text; repeated rows share theirs;
no rows give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.llm.components import components
from viaduct.llm.files import stored
from viaduct.llm.fingerprints import ShingleHasher
from viaduct.llm.jaccard_join import exact_links, named_classes, set_number

BANDS, ROWS = 48, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
HASH_BITS = 32
#: Candidates of a lower estimated similarity than this met by accident.
RELATED = 0.3
#: Shingles that are hashed at a time.
CHUNK = 1 << 12
MULTIPLIERS = np.random.default_rng(13).integers(1 << 31, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def registers(elements: np.ndarray) -> np.ndarray:
    """The compressed minimum of every hash function over a set of 48-bit hashes; an empty set has the highest minima."""
    lowest = np.full(REGISTERS, (1 << HASH_BITS) - 1, np.uint32)
    short = (elements >> np.uint64(48 - HASH_BITS)).astype(np.uint32)
    for i in range(0, len(short), CHUNK):
        np.minimum(lowest, (MULTIPLIERS[:, None] * short[i : i + CHUNK]).min(axis=1), out=lowest)
    fraction, exponent = np.frexp(lowest.astype(float))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return np.where(lowest > 0, ((HASH_BITS - exponent) << MANTISSA_BITS) + mantissa, HASH_BITS << MANTISSA_BITS).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key for every band of every sketch; keys of different bands differ."""
    total = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for i in range(ROWS):
        total = (total ^ (total >> np.uint64(29))) * GOLDEN + sketches[:, i::ROWS]
    return (total ^ (total >> np.uint64(32))) * GOLDEN


def chance_agreement(sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How often a register agrees for unrelated sets of these sizes: both minima fall into one of its steps."""
    both = (sizes + others)[:, None].astype(float)
    high = 0.5 ** np.arange(HASH_BITS)  # minima with so many leading zeros lie between high / 2 and high
    step = high / 2 / (1 << MANTISSA_BITS)
    met = step * (np.exp(-both * high / 2) - np.exp(-both * high))
    return (sizes * others / both[:, 0]) * met.sum(axis=1)


def estimated_similarity(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarities from two sketches each, corrected for chance agreement."""
    chance = chance_agreement(sizes, others)
    return ((first == second).mean(axis=1) - chance) / (1 - chance)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _related(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) that the sketches find similar enough."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array, n: pa.Array, m: pa.Array) -> pa.Array:
        return pa.array(estimated_similarity(_sketches(a), _sketches(b), n.to_numpy(zero_copy_only=False).astype(float), m.to_numpy(zero_copy_only=False).astype(float)))

    first = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sketch_a"))
    second = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    pairs = candidates.join(first, "a").join(second, "b")
    return pairs.where(similarity("sketch_a", "sketch_b", "n_a", "n_b") >= RELATED).select("a", "b")


def _related_candidates(bands: DataFrame, sets: DataFrame) -> DataFrame:
    """Similar pairs that hold together what shares a band; ``bands`` has a row (key, node, leader) for each member of each."""
    first = bands.groupBy(F.col("node").alias("a")).agg(F.min("leader").alias("b")).where("a != b")
    joined = stored(_related(first, sets), "first-candidates")
    # Members of a large group may have different first leaders; what these have in common joins them as well.
    groups = stored(components(joined), "groups")
    grouped = bands.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    leading = grouped.where("node = leader").select("key", F.col("group").alias("leading"))
    apart = grouped.join(leading, "key").where(F.col("group") != F.col("leading"))
    others = apart.select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    return joined.unionByName(_related(others, sets))


def near_duplicates(docs: DataFrame, num: int = 4, den: int = 5, words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest id that links of similarity ``num / den`` lead to) and kept, for every document.

    One document of each component is kept. Similarities below 0.8 need more bands than there are.
    """
    hasher = ShingleHasher(words)

    @F.arrow_udf("struct<n:int,node:bigint,sketch:binary>")
    def describe(texts: pa.Array) -> pa.Array:
        sets = [np.unique(hasher(t.as_py())) for t in texts]
        columns = [pa.array([len(s) for s in sets], pa.int32()), pa.array([set_number(s) for s in sets], pa.int64()), pa.array([registers(s).tobytes() for s in sets], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n", "node", "sketch"])

    @F.arrow_udf("array<bigint>")
    def keys_of(sketches: pa.Array) -> pa.Array:
        keys = band_keys(_sketches(sketches)).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel()))

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scanned = stored(source.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*"), "sketches")
    sets = stored(scanned.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "sketched-sets")
    banded = sets.select("node", F.explode(keys_of("sketch")).alias("key"))
    shared = banded.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1").drop("members")
    bands = stored(banded.join(shared, "key"), "shared-bands")
    related = _related_candidates(bands, sets)
    clusters = stored(components(related).withColumnRenamed("component", "cluster"), "clusters")
    links = exact_links(clusters, sets.select("node", "n", "doc_id"), source, hasher, num, den)
    return named_classes(scanned.select("doc_id", "n", "node"), links).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
