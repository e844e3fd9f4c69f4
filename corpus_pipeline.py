"""From raw documents to token ids: the stages that turn the ``documents`` table into training data.

Each stage gets the documents that the one before it kept, as a table on shared storage, so a run that
loses machines repeats no finished stage. All but the last keep the columns of ``documents``.

    toxicity         documents scored as toxic go
    repeated lines   later copies of line runs of 50 words or more are cut out; a document that consisted of nothing else goes
    near duplicates  one document of each class stays (five-word shingles, similarity 0.8)
    source mix       sources in flattened proportions, every document at least once, in mixed order
    token ids        byte-level BPE of the whole texts

A column of ``documents`` that a stage doesn't name passes through. Rows with NULL or empty texts stay
until the end and have no ids; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.llm import bpe, jaccard_join, line_runs, mixing, toxicity
from viaduct.llm.files import copied_if_small, stored

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, as learned from the table ``labels``, is below the threshold."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_documents(docs, model, "_score").where(F.col("_score") < TOXIC_FROM).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line runs that an earlier document already has; ``n_chars`` follows the new text."""
    shorter = line_runs.delete_repeated_runs(docs, min_words=50)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(line_runs.WORD)
    changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return shorter.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", changed).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates; repeated rows count as one."""
    classes = jaccard_join.similar_documents(docs, num=8, den=10, words=5)
    ids = classes.groupBy(F.col("doc_id").alias("_id")).agg(F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("_stays"), F.count("*").alias("_rows"))
    # Most documents stay and have an id of their own; their texts needn't move.
    marks = copied_if_small(stored(ids.where("NOT _stays OR _rows > 1").select("_id", "_stays"), "marked-ids"))
    marked = docs.join(marks, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    repeated = marked.where("_stays").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return marked.where("_stays IS NULL").select(*docs.columns).unionByName(repeated)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, in an order that mixes the sources evenly."""
    return mixing.mix_sources(docs, max_repeats=2.0).sort("place").select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, the token ids of the whole text and their number."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(docs.select("doc_id", "source", F.col("text").alias("ids")), ranks, text="ids")
    return encoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
