"""Temperature mixing: sources in flattened proportions, as block permutations under a token budget.

Words stand for tokens, whose numbers no built-in function can tell. A source with share p of all tokens gets the weight p**a, normalised. The exponent a, from 1 (as they
are) towards 0 (all alike), is narrowed down until the weights meet a target entropy or until no
source is repeated more than allowed. The budget is the smallest that uses every document at
least once, so nothing is dropped: the most over-weighted source is passed once, others several
times, each pass (block) in an order of its own. A last, partial pass takes documents in permuted
order up to its token budget.

Sorting the result by ``place`` gives a sequence in which any long stretch has the target mix.

Defined results: NULL is a source of its own; documents of sources without any word appear once;
rows with the same id share their places; an empty table stays empty. Columns named ``block`` or
``place`` are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viaduct.llm.files import stored
from viaduct.llm.line_runs import WORD

#: Steps in which the partial pass of a source can end.
BUCKETS = 1024
#: Exponents tried in one pass over the sources; each round narrows the interval by as much.
GRID, ROUNDS = 32, 4


def word_count(text: str = "text") -> Column:
    """Words between white space of any kind; 0 for NULL and blank texts."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def _uniform(doc_id: Column, salt: Column) -> Column:
    """A number from 0 to 1 that depends on the document and the pass only."""
    return F.pmod(F.xxhash64(doc_id.cast("string"), salt), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mixing_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The largest exponent whose weights reach ``target_entropy`` (in nats), but never one that needs more than ``max_repeats``.

    ``shares`` has one row per source, its part of all tokens in ``share``. Every round evaluates a grid of
    exponents in one aggregation, so the sources themselves never leave the cluster.
    """
    log = F.log("share")
    low, high = 0.0, 1.0  # high always holds the conditions on repeats, low need not

    def fits(a: float, row, at: int) -> bool:
        z, zlog, smallest, largest = row[f"z{at}"], row[f"l{at}"], row["smallest"], row["largest"]
        repeats_fit = max_repeats is None or (1 - a) * (largest - smallest) <= math.log(max_repeats) + 1e-12
        # With a target entropy the exponent sinks only until the entropy is reached.
        entropy_needed = target_entropy is None or math.log(z) - a * zlog / z <= target_entropy + 1e-12
        return repeats_fit and entropy_needed

    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        sums = [s for i, a in enumerate(grid) for s in (F.sum(F.exp(a * log)).alias(f"z{i}"), F.sum(F.exp(a * log) * log).alias(f"l{i}"))]
        row = shares.where("share > 0").agg(F.min(log).alias("smallest"), F.max(log).alias("largest"), *sums).first()
        if row["smallest"] is None:
            return 1.0
        best = next((i for i, a in enumerate(grid) if fits(a, row, i)), GRID)
        low, high = grid[max(best - 1, 0)], grid[best]
    return high


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = 2.0, source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs``, each row once per pass that uses it, with the pass in ``block`` and its place in the mixed order, 0 to 1, in ``place``."""
    docs = docs.drop("block", "place")
    last = _uniform(F.col(doc_id), F.lit("last"))
    counted = docs.select(F.col(source).alias("_source"), (last * BUCKETS).cast("int").alias("_bucket"), word_count().alias("_words"))
    # One row per source and bucket is all that is needed to plan; the texts are not shuffled.
    buckets = stored(counted.groupBy("_source", "_bucket").agg(F.sum("_words").alias("_words")), "mixing-buckets")
    totals = buckets.groupBy("_source").agg(F.sum("_words").alias("_total"))
    everything = totals.agg(F.sum("_total")).first()[0] or 0
    shares = totals.withColumn("share", F.col("_total") / F.lit(float(max(everything, 1))))
    exponent = mixing_exponent(shares, target_entropy, max_repeats)
    largest = shares.agg(F.max("share")).first()[0] or 1.0
    passes = F.when(F.col("share") > 0, F.pow(F.col("share") / largest, F.lit(exponent - 1))).otherwise(1.0)
    planned = shares.select("_source", "_total", F.round(passes, 6).alias("_passes"))
    so_far = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket"))  # at most BUCKETS rows a source
    part = (F.col("_passes") - F.floor("_passes")) * F.col("_total")
    same_source = F.col("_source").eqNullSafe(F.col("_planned"))
    ends = (
        buckets.withColumn("_so_far", so_far)
        .join(planned.withColumnRenamed("_source", "_planned"), same_source)
        .groupBy("_planned", "_passes")
        .agg(F.coalesce(F.max(F.when(F.col("_so_far") <= part, F.col("_bucket"))), F.lit(-1)).alias("_end"))
    )
    full = F.floor("_passes").cast("int")
    uses = full + (F.floor(last * BUCKETS) <= F.col("_end")).cast("int")
    blocks = docs.join(ends, F.col(source).eqNullSafe(F.col("_planned"))).withColumn("block", F.explode(F.sequence(F.lit(0), uses - 1)))
    within = F.when(F.col("block") < full, _uniform(F.col(doc_id), F.col("block").cast("string"))).otherwise(last)
    return blocks.withColumn("place", F.least(F.lit(1.0), (F.col("block") + within) / F.col("_passes"))).select(*docs.columns, "block", "place")
