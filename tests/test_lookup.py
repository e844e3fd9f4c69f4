"""Wide rows are marked by short lists of keys without being shuffled."""

from collections import Counter

from viaduct.operators import joins
from viaduct.travel.silver import classify_child, orphan_ids
from viaduct.travel.model import PAYMENTS


def test_lookup_leaves_rows_in_place_unless_the_list_is_long(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int")
    known = spark.createDataFrame([("a", True)], "k string, seen boolean")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = joins.lookup_join(rows, known, "k")
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(joins, "COPIED_KEYS", 0)
        shuffled = joins.lookup_join(rows, known, "k")
        expected = {("a", 1, True), ("a", 2, True), ("b", 3, None), (None, 4, None)}
        assert {tuple(r) for r in found.collect()} == {tuple(r) for r in shuffled.collect()} == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stored_orphans_give_the_same_reasons(spark):
    ids = ["1", "1", "2", None, ""]
    raw = spark.createDataFrame([tuple(i if c == "trip_id" else "5" for c in PAYMENTS.raw_columns) for i in ids], PAYMENTS.raw_schema())
    trips = spark.createDataFrame([("1",), ("3",)], "trip_id string")
    plain = classify_child(raw, PAYMENTS, trips)
    stored = classify_child(raw, PAYMENTS, trips, orphans=orphan_ids(raw, trips))
    assert sorted(map(repr, stored.select("trip_id", "reasons").collect())) == sorted(map(repr, plain.select("trip_id", "reasons").collect()))


def test_only_rows_with_copies_are_shuffled_to_find_distinct_ones(spark, monkeypatch):
    rows = spark.createDataFrame([("a", "1"), ("a", "1"), (None, "1"), ("1", None), (None, None), (None, None), ("b", "2")], "k string, v string")
    repeated = joins.repeated_contents(rows).localCheckpoint()
    plain = Counter(tuple(r) for r in rows.distinct().collect())
    found = joins.distinct_rows(rows, repeated)
    assert Counter(tuple(r) for r in found.collect()) == plain
    single = found._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "LeftAnti" in single and "Aggregate" not in single
    monkeypatch.setattr(joins, "COPIED_KEYS", 0)
    assert Counter(tuple(r) for r in joins.distinct_rows(rows, repeated).collect()) == plain
