"""Dense surrogate ids: 1..N, one per row, reproducible under any partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from viaduct.operators.keys import number_rows


def _rows(spark):
    # Made-up rows: a big group of identical copies, NULLs and distinct rows.
    rows = [("A", "1")] * 7 + [(None, "2"), (None, "2"), ("B", None), ("C", "3"), ("", "")]
    return spark.createDataFrame(rows, "k string, v string")


def test_ids_are_exactly_one_to_n_and_keep_rows(spark):
    df = _rows(spark)
    for chunk in (2, 1 << 16):
        out = number_rows(df, "id", buckets=16, chunk=chunk).collect()
        assert sorted(r.id for r in out) == list(range(1, df.count() + 1))
        assert Counter((r.k, r.v) for r in out) == Counter(tuple(r) for r in df.collect())


def test_assignment_does_not_depend_on_partitioning(spark):
    df = _rows(spark)
    a = {(r.k, r.v, r.id) for r in number_rows(df.repartition(1), "id", buckets=16).collect()}
    b = {(r.k, r.v, r.id) for r in number_rows(df.repartition(7, "v"), "id", buckets=16).collect()}
    c = {(r.k, r.v, r.id) for r in number_rows(df.orderBy(F.rand(3)), "id", buckets=16, chunk=3).collect()}
    assert a == b == c


def test_rows_are_shuffled_once_unless_one_has_very_many_copies(spark):
    df = _rows(spark)

    def shuffles(**sizes):
        return number_rows(df, "id", buckets=16, **sizes)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    assert shuffles() == 1 < shuffles(chunk=2)


def test_salted_join_equals_plain_join(spark):
    from viaduct.operators.joins import has_parent_flag, join_parent_child, salted_join

    # Made-up rows: key "h" is hot (12 children), a NULL key, a key without parent, repeated parents.
    child = spark.createDataFrame(
        [("h", i) for i in range(12)] + [("h", 0), ("a", 1), (None, 2), ("x", 3)], "k string, v int")
    parent = spark.createDataFrame([("h", "P"), ("a", "A"), ("a", "A2"), ("z", "Z")], "k string, p string")
    for how in ("inner", "left", "left_anti"):
        plain = Counter(tuple(r) for r in child.join(parent, "k", how).collect())
        salted = Counter(tuple(r) for r in salted_join(child, parent, "k", how, hot_rows=5).collect())
        assert salted == plain
    both = salted_join(child.withColumn("m", F.lit(1)), parent.withColumn("m", F.lit(1)), ["k", "m"], hot_rows=5)
    assert both.count() == child.join(parent, "k").count()
    flags = Counter(tuple(r) for r in has_parent_flag(child, parent.select("k").distinct(), "k", hot_rows=5).collect())
    assert flags[("x", 3, False)] == 1 and flags[(None, 2, False)] == 1 and flags[("h", 0, True)] == 2
    pc = join_parent_child(parent, child, "k", hot_rows=5)
    assert pc.columns == ["k", "p", "v"] and pc.count() == 13 + 2


def test_global_rank_equals_a_single_window(spark):
    from pyspark.sql import Window

    from viaduct.operators.grouping import global_rank

    # Made-up groups with tied counts, a NULL label and more rows than partitions.
    df = spark.createDataFrame([(f"u{i:03d}" if i % 17 else None, (i * 7) % 23) for i in range(300)], "label string, n long")
    df = df.groupBy("label").agg(F.sum("n").alias("n"))
    order = [F.col("n").desc(), F.col("label").asc_nulls_last()]
    expected = {tuple(r) for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", "label", "n").collect()}
    got = {tuple(r) for r in global_rank(df, order).collect()}
    assert got == expected
