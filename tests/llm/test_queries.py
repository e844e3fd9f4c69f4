"""The corpus queries over whole tables, odd rows included, against plain Python and the tokenizer libraries."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from viaduct.llm import queries
from viaduct.llm.bpe import PATTERN, parse_ranks


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_binary_records_hold_the_library_s_ids(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    start, expected = 0, {}
    for i in sorted(documents):
        ids = np.array([*tokenizer.encode(documents[i] or "", add_special_tokens=False).ids, 0], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r["doc_id"]: tuple(r)[1:4] for r in queries.token_records(spark, folder).collect()} == expected


def test_merge_replay_gives_the_library_s_ids_and_the_text_s_bytes(spark, folder, documents):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(f.read()), special_tokens={})
    for r in queries.merge_replay_round_trip(spark, folder).collect():
        text = documents[r["doc_id"]] or ""
        ids = encoding.encode_ordinary(text)
        digests = [hashlib.sha256(b).hexdigest() for b in (" ".join(map(str, ids)).encode(), text.encode())]
        assert tuple(r)[1:4] == (len(ids), *digests)


def test_urls_are_split_and_the_longest_rule_decides(spark, folder):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    found = queries.url_verdicts(spark, folder).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (urls[r["page_id"]] or "").partition("://")[2]
        host, tail = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(rule), rule, verdict) for verdict, rule in queries.URL_RULES if f".{host}".endswith("." + rule.partition("/")[0]) and tail.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, default=(0, None, None))
        assert (r["host"], r["path"], r["rule"]) == (host, tail, rule[1]) and r["verdict"] in ("allow", "block") and rule[2] in (None, r["verdict"])


def test_highest_inner_products_leave_out_what_is_not_finite(spark, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    rows = sorted((i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    expected = set()
    for query in np.flatnonzero(ids % 100 == 0):
        scores = vectors @ vectors[query]
        best = [i for i in np.argsort(-scores, kind="stable") if i != query][:10]
        expected |= {(int(ids[query]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r)[:4] for r in queries.top_inner_products(spark, folder).collect()} == expected


def test_the_pipeline_runs_from_documents_to_ids(spark, folder, documents):
    encoded = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in encoded}
    assert kept <= set(documents) and len(kept) > len(documents) / 2 and all(len(r["ids"]) == r["n_tokens"] for r in encoded)


def test_the_pipeline_of_empty_tables_is_empty(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, str(tmp_path))
        assert found.count() == 0, name
