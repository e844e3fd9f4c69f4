"""Operators that compare rows, against brute force on small tables made for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from viaduct.llm import jaccard_join, line_runs, mixing, nearest, set_keys, url_templates


def test_repeated_runs_are_cut_from_later_documents(spark):
    passage = [" ".join(f"w{i}_{j}" for j in range(20)) for i in range(4)]
    rows = [
        (1, "\n".join(["own one", *passage, "end"])),
        (2, "\n".join(["own two", *passage, "short line", "tail"])),
        (3, "\n".join([passage[0], "between", passage[1]])),  # 20 words at a time are too few
        (4, "\n".join(passage)),
        (5, None),
        (6, ""),
        (None, "\n".join(passage)),
        (7, "own two"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_lines", F.lit("clash"))
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_runs.delete_repeated_runs(docs, min_words=50).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("own two\nshort line\ntail", 4), 3: (rows[2][1], 0), 4: ("", 4), 5: (None, 0), 6: ("", 0), None: (rows[6][1], 0), 7: ("own two", 0)}
    assert line_runs.delete_repeated_runs(docs.limit(0)).count() == 0


def test_words_of_a_run_are_separated_by_any_white_space(spark):
    gaps = ["\t", "\u00a0", "\u3000"]
    passages = ["\n".join(gap.join(f"w{n}_{i}_{j}" for j in range(20)) for i in range(3)) for n, gap in enumerate(gaps)]
    table = "\n".join(f"| a{i}{' ' * 20}| b" for i in range(4))
    blank = "\n".join(["\t" * 30 + " "] * 60)
    texts = [*passages, table, blank] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["removed_lines"] for r in line_runs.delete_repeated_runs(docs).collect()}
    assert [found[i] for i in range(10)] == [0] * 5 + [3, 3, 3, 0, 0]


@pytest.mark.parametrize(("num", "den"), [(9, 10), (8, 10)])
def test_similar_sets_share_a_key(num, den):
    rng, met = np.random.default_rng(1), 0
    for _ in range(12_000):
        size = int(rng.integers(1, 300))
        first = rng.integers(0, 1 << 48, size).astype(np.uint64)
        removed, added = rng.integers(0, size // 4 + 1, 2)
        second = np.concatenate((first[removed:], rng.integers(0, 1 << 48, added).astype(np.uint64)))
        if (size - removed) * den >= num * (size + added):
            met += 1
            assert len(np.intersect1d(set_keys.segment_keys(first, num, den), set_keys.segment_keys(second, num, den)))
    assert met > 1000


def test_jaccard_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)  # so that a few dozen copies fill several tiles
    letters = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for i in range(60):
        words = list(base)
        for _ in range(letters.randint(0, 4)):
            words[letters.randrange(len(words))] = f"x{i}_{letters.random()}"
        texts.append(" ".join(words))
    texts += [" ".join(f"y{i}_{j}" for j in range(50)) for i in range(20)]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_unlike_sets_with_partly_equal_numbers_keep_their_links(spark, monkeypatch):
    number = jaccard_join.set_number
    monkeypatch.setattr(jaccard_join, "set_number", lambda s: number(s) >> 40 << 40)
    texts = [" ".join(f"w{i}_{j}" for j in range(60)) for i in range(30)]
    texts += [f"{t} more{i}" for i, t in enumerate(texts)]  # a near copy of each
    found = jaccard_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % 30 for i in range(60)}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (5, 8))
    vectors = [(centres[i % 5] + rng.integers(-20, 20, 8)).tolist() for i in range(400)]
    vectors[7] = vectors[107] = vectors[207] = vectors[300]  # ties
    vectors[9], vectors[100], vectors[11], vectors[12] = None, [None] * 8, [0] * 8, [5, 5]
    found = nearest.top_k_products(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<bigint>"), F.col("vec_id") % 50 == 0, k=5)
    usable = {i: np.array((v + [0] * 8)[:8]) for i, v in enumerate(vectors) if v is not None and None not in v}
    expected = set()
    for q in [i for i in usable if i % 50 == 0]:
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_mixing_keeps_all_and_flattens(spark):
    rows = [(i, "big" if i < 900 else "small" if i < 1000 else None, "five words are in here") for i in range(1100)] + [(2000, "mute", None), (2001, "big", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("block", F.lit("clash"))
    mixed = mixing.mix_sources(docs, max_repeats=2.0).collect()
    uses = Counter(r["doc_id"] for r in mixed)
    assert set(uses) == {r[0] for r in rows}
    assert max(uses.values()) == 2
    by_source = Counter(r["source"] for r in mixed)
    assert by_source["big"] == 901
    assert by_source["small"] == pytest.approx(200, abs=4)
    assert all(0 <= r["place"] <= 1 for r in mixed)
    early = Counter(r["source"] for r in mixed if r["place"] < 0.5)
    assert early["small"] / by_source["small"] == pytest.approx(early["big"] / by_source["big"], abs=0.15)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    shares = spark.createDataFrame([("a", 0.9), ("b", 0.1)], "s string, share double")
    exponent = mixing.mixing_exponent(shares, target_entropy=0.6)
    weights = np.array([0.9, 0.1]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.6, abs=1e-3)


def test_urls_follow_rules_then_templates(spark):
    rules = [("allow", "org/"), ("block", "example.org/bad/"), ("block", "com/spam/"), ("allow", "com/fine/")]
    urls = [f"https://a.example.com/spam/{i}" for i in range(40)] + [f"https://a.example.com/fine/{i}" for i in range(40)]
    urls += ["HTTP://X.Example.ORG/bad/1?q#f", "http://example.org/good", "https://other.net/spam/77", "https://other.net/fine/78", None, "no url", "http://org", "http://notexample.org/bad/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert tuple(found[80][c] for c in ("host", "path", "rule", "verdict")) == ("x.example.org", "/bad/1", "example.org/bad/", "block")
    assert [found[i]["verdict"] for i in (81, 82, 83, 87)] == ["allow", "block", "allow", "allow"]
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in (84, 85, 86)] == [("", "", None), ("", "", None), ("org", "", None)]


def verdicts(spark, urls, rules):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r["page_id"]]: r["verdict"] for r in url_templates.judge_urls(pages, rules).collect()}


def test_a_blocked_section_stands_out_among_many_of_its_size(spark):
    rules = [("block", "a.org/s0/"), *(("allow", f"a.org/s{i}/x") for i in range(1, 12))]
    urls = [f"http://a.org/s{i}/x{j}" for i in range(12) for j in range(100)]
    # The same sections without rules on another host.
    found = verdicts(spark, [*urls, *(f"http://b.org/s{i}/new" for i in range(12))], rules)
    assert [found[f"http://b.org/s{i}/new"] for i in range(12)] == ["block"] + ["allow"] * 11


def test_single_blocked_pages_do_not_stand_out_among_many(spark):
    host, path = F.lit("a.org").alias("host"), F.concat(F.lit("/"), "id").alias("path")
    urls = spark.range(2000).select(host, path, (F.col("id") % 500 == 0).cast("int").alias("blocked"))
    assert [r["template"] for r in url_templates.url_templates(urls).select("template").distinct().collect()] == ["/*"]


def test_urls_that_part_deep_in_their_paths_are_told_apart(spark):
    days = [f"http://a.org/2024/{i % 12}/{i}" for i in range(60)]
    rules = [*(("block", f"{day[7:]}/casino/x") for day in days), *(("allow", f"{day[7:]}/news/x") for day in days)]
    urls = [f"{day}/{topic}/x" for day in days for topic in ("casino", "news")]
    trap = "http://a.org" + "/again" * 300  # too few labels to go down to its end
    found = verdicts(spark, [*urls, "http://a.org/2025/1/1/casino/new", "http://a.org/2025/1/1/news/new", trap], rules)
    assert found["http://a.org/2025/1/1/casino/new"] == "block"
    assert found["http://a.org/2025/1/1/news/new"] == "allow"
    assert trap in found


@pytest.mark.parametrize("lines, kept", [("AAAAAA", "AAA"), ("AAAAA", "AAAAA"), ("ABABABABABAB", "ABAB"), ("xABCyABCz", "xABCyz")])
def test_a_run_that_repeats_in_its_own_document_stays_whole_once(spark, lines, kept):
    text = {c: " ".join(f"{c}{i}" for i in range(20)) if c.isupper() else c for c in "ABCxyz"}
    docs = spark.createDataFrame([(1, "\n".join(text[c] for c in lines))], "doc_id long, text string")
    assert line_runs.delete_repeated_runs(docs, min_words=50).first()["text"] == "\n".join(text[c] for c in kept)


def test_mixing_counts_words_whatever_separates_them(spark):
    texts = ["a b c", "a\tb c", "a" + " " * 50 + "b", " \n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count()).collect()
    assert [r[0] for r in rows] == [3, 3, 2, 0, 0]
