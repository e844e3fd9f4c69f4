"""Operators on single texts, on small rows made up for the tests: NULL, empty, very long, repeated and oddly spaced texts."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from viaduct.llm import bpe, fingerprints, personal_data, records, toxicity

LONG = "word " * 30_000 + "x" * 5_000
TEXTS = [None, "", " ", "  a  b\n\n c ", "it's  'll <|endoftext|>", "Ünïcödé — 12345 ١٢٣", "aaaaaaaaaaaaaaaa", "a\u0085b\x1cc", LONG, LONG, "plain words of a text"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """``ids`` clashes with an output column."""
    return spark.createDataFrame([(i, t, "s", "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, ids string")


def test_merge_replay_equals_library_and_round_trips(docs):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = bpe.parse_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    replay, letters = bpe.MergeReplay(ranks), random.Random(3)
    texts = ["".join(letters.choice("ab \n\t.é1\x1c\u0085'") for _ in range(letters.randint(0, 40))) for _ in range(3000)]
    assert replay.encode_texts(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_records_round_trip_in_order(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = records.read_records(records.write_records(docs, tokenizer("byte_bpe_50k.json"))).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["start"] == start
        start += len(ids)
    assert records.read_records(records.write_records(docs.limit(0), tokenizer("byte_bpe_50k.json"))).count() == 0


def test_damaged_record_is_noticed():
    data = bytearray(records.frame(b"first") + records.frame(b"second"))
    payload, second = records.unframe(bytes(data), 0)
    assert payload == b"first"
    assert records.unframe(bytes(data), second)[0] == b"second"
    data[second + 13] ^= 1
    with pytest.raises(ValueError, match="damaged record"):
        records.unframe(bytes(data), second)


def test_fingerprints_estimate_overlap_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    rows = [(1, " ".join(words[:2000])), (2, " ".join(words[1000:])), (3, " ".join(words[:2000])), (4, None), (5, ""), (6, "two words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", fingerprints.fingerprint("text"))
    found = {r["doc_id"]: r["fingerprint"] for r in docs.collect()}
    assert found[1] == found[3]
    assert found[4] == found[5] == []
    assert len(found[6]) == 1
    pair = spark.createDataFrame([(found[1], found[2])], "a array<bigint>, b array<bigint>")
    row = pair.select(fingerprints.resemblance("a", "b").alias("r"), fingerprints.containment("a", "b").alias("c"), fingerprints.distinct_shingles("a").alias("n")).first()
    assert abs(row["r"] - 1 / 3) < 0.12
    assert abs(row["c"] - 1 / 2) < 0.15
    assert abs(row["n"] / 1996 - 1) < 0.25
    merged = fingerprints.merge_fingerprints(docs.withColumn("part", F.lit(1)), "part").first()["fingerprint"]
    assert merged == sorted({h for sketch in found.values() for h in sketch})[: fingerprints.K]


def test_fixed_forms_equal_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def expected(text):
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 8 <= len(digits) <= 15}
                if fits[kind]:
                    yield (kind, *m.span())

    # Made-up fragments: a test card number, private addresses and separators in any order.
    pieces, letters = ["1", "0", "45", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "4111111111111111", "10.0.0.1", "\n"], random.Random(5)
    for _ in range(5000):
        text = "".join(letters.choice(pieces) for _ in range(letters.randint(0, 25)))
        assert personal_data.fixed_forms(text) == list(expected(text))
    assert personal_data.fixed_forms("9" * 200_000 + "a" * 200_000) == []


def test_context_finds_numbers_without_fixed_form(spark):
    # Made-up phone numbers from the range reserved for fiction.
    seeds = [(i, f"please reach me at +1 (555) 555-{1000 + i} today") for i in range(20)]
    others = [(98, "you can reach me at 555-0188 today"), (99, "invoice number 5550188123 today"), (100, None), (101, "")]
    found = personal_data.find_personal_data(spark.createDataFrame(seeds + others, "doc_id long, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == 24
    assert [tuple(s) for s in rows[98]["spans"]] == [("phone", 20, 28)]
    assert rows[98]["fixed"] == rows[99]["spans"] == rows[100]["spans"] == rows[101]["spans"] == []
    assert [s["kind"] for s in rows[0]["spans"]] == ["phone"]


def test_toxicity_on_held_out_and_spaced_insults(spark):
    letters = random.Random(7)
    syllables = ["ta", "re", "mo", "li", "su", "ne", "ka", "do", "vi", "po"]

    def sentence():
        return " ".join("".join(letters.choices(syllables, k=letters.randint(1, 4))) for _ in range(12))

    rows = []
    for i in range(400):  # the insults are made-up words
        words = [sentence() for _ in range(4)]
        if i % 4 == 0:
            words[1] += " " + letters.choice(["grumpfex", "blorzwig"])
        rows.append((i, ". ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_documents(table, model).where("doc_id >= 300")
    assert scored.where((F.col("score") >= 0.7) == (F.col("toxic") == 1)).count() >= 97
    tests = [(1, sentence() + " gr.ump.fex"), (2, sentence() + " g r u m p f e x"), (3, sentence()), (4, None), (5, "")]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert min(scores[1], scores[2]) > max(scores[3], scores[4], scores[5])
    assert toxicity.train(table, table.limit(0)) == 0.0
