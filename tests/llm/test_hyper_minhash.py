"""Sketched near duplicates against comparing all pairs of small texts made for the tests."""

import os
import random

import numpy as np

from viaduct.llm import hyper_minhash
from viaduct.llm.fingerprints import ShingleHasher

SCHEMA = "doc_id long, text string, node string"


def shingles(text, words):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = [w for w in found.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def components_by_all_pairs(rows, words, num, den):
    sets = {i: shingles(t, words) for i, t in rows}
    name = {i: i for i in sets}
    ids = sorted(sets)
    owners = {}
    for i in ids:
        for s in sets[i]:
            owners.setdefault(s, []).append(i)
    for i in ids:
        common = {}
        for s in sets[i]:
            for j in owners[s]:
                common[j] = common.get(j, 0) + 1
        for j, c in common.items():
            if den * c >= num * (len(sets[i]) + len(sets[j]) - c) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in ids}


def found(spark, rows, **options):
    result = hyper_minhash.near_duplicates(spark.createDataFrame([(i, t, "extra") for i, t in rows], SCHEMA), **options).collect()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in result) and len(result) == len(rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result}


def test_chains_copies_and_odd_texts(spark):
    draw = random.Random(5)
    rows, text = [], [f"w{draw.randrange(5000)}" for _ in range(300)]
    for i in range(60):  # a chain: neighbours are alike, its ends are not
        text[draw.randrange(300)] = f"new{i}"
        text[draw.randrange(300)] = f"other{i}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, "  ".join(f"{w}" for w in text[:200]).upper()) for i in range(50)]
    rows += [(200 + i, " ".join(f"s{draw.randrange(40)}" for _ in range(draw.randrange(1, 12)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "x " * 100_000)]
    assert found(spark, rows, num=4, den=5, words=2) == components_by_all_pairs(rows, 2, 4, 5)


def test_given_documents_equal_all_pairs(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert found(spark, rows, num=4, den=5, words=2) == components_by_all_pairs(rows, 2, 4, 5)


def test_no_documents_give_no_rows(spark):
    assert found(spark, []) == {}


def test_estimates_are_corrected_for_chance():
    hasher = ShingleHasher(1)
    for shared, size in ((0, 400), (100, 300), (900, 1000), (30_000, 40_000)):
        common = [f"c{i}" for i in range(shared)]
        sets = [np.unique(hasher(" ".join(common + [f"{side}{i}" for i in range(size - shared)]))) for side in "ab"]
        first, second = (hyper_minhash.registers(s)[None] for s in sets)
        estimate = hyper_minhash.estimated_similarity(first, second, *(np.array([float(size)]) for _ in sets))[0]
        assert abs(estimate - shared / (2 * size - shared)) < 0.12


def test_leaders_of_one_group_need_no_further_pairs(spark):
    """Members of a group that first met different leaders are together through these, so shared bands add nothing."""
    elements = np.random.default_rng(5).integers(0, 1 << 48, 200, dtype=np.uint64)
    sets = spark.createDataFrame([(n, len(elements), bytearray(hyper_minhash.registers(elements).tobytes())) for n in range(1, 5)], "node long, n int, sketch binary")
    bands = spark.createDataFrame([(10, 1, 1), (10, 2, 1), (20, 2, 2), (20, 3, 2), (30, 1, 1), (30, 4, 1), (40, 3, 3), (40, 4, 3)], "key long, node long, leader long")
    assert sorted(map(tuple, hyper_minhash._related_candidates(bands, sets).collect())) == [(2, 1), (3, 2), (4, 1)]
