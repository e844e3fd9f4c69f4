"""One query per corpus operator, each over the whole tables in a folder and with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.llm import bpe, hyper_minhash, jaccard_join, line_runs, mixing, nearest, personal_data, records, toxicity, url_templates, whitening

#: Host and path rules for crawled pages; where none fits, the learned templates decide.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's token ids as binary records and reads them back: position, length and checksum of each."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    manifest = records.write_records(docs, _tokenizer("byte_bpe_50k.json"))
    return records.read_records(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def merge_replay_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document to token ids and decodes them again: number of ids, and digests of the ids and of the decoded bytes."""
    docs = table(spark, folder, "documents").select("doc_id", F.col("text").alias("ids"))
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = bpe.decode_documents(bpe.encode_documents(docs, ranks, text="ids"), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Scores every document's toxicity; one third of the labels, by checksum of the id, is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every page by its url: by the longest rule that fits, else by its path template."""
    return url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents in flattened source proportions, none dropped and none used more than twice."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), max_repeats=2.0)
    return mixed.select("doc_id", "source", "block", "place")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of repeated line runs of 50 words or more."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_runs.delete_repeated_runs(docs, min_words=50)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts per kind, a digest of the spans of fixed form, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("fixed", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text("fixed"), 256).alias("base_sha256"), personal_data.spans_text("spans").alias("spans"))


def _in_steps(vector: str, steps: int) -> Column:
    """The entries times ``steps``, rounded down; NULL unless all of them are finite numbers."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding, in steps of 1/64 and moved far from zero, along its 32 strongest components, each of variance one."""
    shifted = F.transform(_in_steps("embedding", 64), lambda x: x + 1_000_000)
    return whitening.whiten(table(spark, folder, "embeddings").select("vec_id", shifted.alias("vector")), components=32)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in steps of 1/1024."""
    steps = _in_steps("embedding", 1024)
    vectors = table(spark, folder, "embeddings").select("vec_id", steps.alias("vector"))
    return nearest.top_k_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates: linked when nine tenths of their three-word shingles agree."""
    return jaccard_join.similar_documents(table(spark, folder, "documents"), num=9, den=10, words=3)


def sketched_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates, found by sketches: linked when four fifths of their word pairs agree."""
    return hyper_minhash.near_duplicates(table(spark, folder, "documents"), num=4, den=5, words=2)
