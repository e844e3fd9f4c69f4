"""Jobs on the golden fixture: quarantine laws, strict refresh, gold publish and reruns."""

import uuid

import pytest
from golden import golden_raw
from pyspark.sql import functions as F

from viaduct.plans import jobs, tables
from viaduct.sources.catalog import Warehouse
from viaduct.travel.model import ALL, TRIPS
from viaduct.travel.silver import RawTables


def _wh(spark):
    return Warehouse(spark, database=f"t_{uuid.uuid4().hex[:8]}")


def _dirty(spark):
    raw = golden_raw(spark)
    # Made-up bad rows: a repeated trip id, a malformed amount, an orphan leg.
    extra_trip = raw.trips.where(F.col("trip_id") == "005")
    bad_payment = raw.payments.where(F.col("trip_id") == "001").limit(1).withColumn("amount", F.lit("abc"))
    orphan_leg = raw.legs.where(F.col("trip_id") == "001").limit(1).withColumn("trip_id", F.lit("999"))
    return RawTables(raw.trips.unionByName(extra_trip), raw.tickets, raw.payments.unionByName(bad_payment),
                     raw.legs.unionByName(orphan_leg))


def test_quarantine_loses_no_row(spark):
    wh = _wh(spark)
    raw = _dirty(spark)
    counts = {(r.table_name, r.reason): r.rows for r in jobs.silver_quarantine(spark, raw, wh).collect()}
    for spec in ALL:
        n = raw.of(spec).count()
        assert counts[(spec.raw_name, "accepted")] + counts[(spec.raw_name, "rejected")] == n
        assert wh.table(spec.silver_name).count() == counts[(spec.raw_name, "accepted")]
    assert counts[("raw_trips", "key")] == 2
    assert counts[("raw_payments", "type")] == 1
    # Children of the rejected trip 005 lose their parent too.
    assert counts[("raw_payments", "parent")] == 1 and counts[("raw_legs", "parent")] == 1
    assert wh.table(jobs.REJECTS_TABLE).count() == sum(v for (t, r), v in counts.items() if r == "rejected")


def test_strict_refresh_changes_nothing_on_violation(spark):
    wh = _wh(spark)
    first = {r.table_name: r.rows for r in jobs.silver_refresh(spark, golden_raw(spark), wh).collect()}
    assert first == {"silver_trips": 5, "silver_tickets": 3, "silver_payments": 6, "silver_legs": 7}
    with pytest.raises(jobs.ConstraintViolation, match="raw_trips.*key"):
        jobs.silver_refresh(spark, _dirty(spark), wh)
    assert {s.silver_name: wh.table(s.silver_name).count() for s in ALL} == first


def test_gold_publish_and_read_back(spark):
    wh = _wh(spark)
    jobs.silver_quarantine(spark, golden_raw(spark), wh)
    published = {r.name: r.rows for r in jobs.gold_publish(spark, jobs.silver_tables(wh), wh).collect()}
    assert published["top_agencies_by_cost"] == 3 and len(published) == 7
    view = [tuple(r) for r in jobs.read_gold(wh, "top_agencies_by_cost").collect()]
    table = [tuple(r) for r in jobs.read_gold(wh, "top_agencies_by_cost", from_view=False).collect()]
    assert view == table and [r[1] for r in view] == ["Educação", "Saúde", "Defesa"]


def test_append_reload_and_partitioned_write(spark):
    wh = _wh(spark)
    raw = golden_raw(spark)
    twice = tables.append_twice(spark, raw.payments, wh, "p").collect()
    assert sum(r.copies for r in twice) == 2 * raw.payments.count() and all(r.copies % 2 == 0 for r in twice)
    again = tables.reload_times(spark, raw.tickets, wh, "t", times=3).collect()
    assert sorted(r.copies for r in again) == [1, 2]
    parts = tables.partitioned_trips(spark, jobs.RawTables and _accepted_trips(spark, raw), wh, "by_month").collect()
    assert {(r.start_year, r.start_month): r.trips for r in parts} == {(2025, 3): 2, (2025, 2): 1, (2025, 1): 2}


def _accepted_trips(spark, raw):
    from viaduct.travel.silver import quarantine

    return quarantine(raw).accepted(TRIPS)


def test_audit_report_reports_unreadable_tables(spark):
    from viaduct.travel.audit import audit_report
    from viaduct.travel.silver import quarantine

    raw = golden_raw(spark)
    q = quarantine(raw)

    def broken_silver(entity):
        if entity == "legs":
            return spark.table("no_such_db.no_such_table")
        return q.accepted({s.entity: s for s in ALL}[entity])

    report = audit_report(spark, lambda e: raw.of({s.entity: s for s in ALL}[e]), broken_silver).collect()
    errors = [r for r in report if r.error]
    assert errors and all(r.value is None for r in errors)
    assert any(r.section == "trip_quality" and r.name == "R04" and r.value == 1 for r in report)


def test_a_result_stays_readable_while_its_table_is_replaced(spark):
    wh = _wh(spark)
    old = wh.replace(spark.range(5), "numbers")
    held = wh.table("numbers")
    wh.replace(spark.range(7), "numbers")
    assert (old.count(), held.count(), wh.table("numbers").count()) == (5, 5, 7)
    wh.replace(spark.range(2).withColumnRenamed("id", "other"), "numbers")
    assert wh.table("numbers").columns == ["other"] and old.count() == 5


def test_a_failed_write_leaves_the_old_table(spark):
    wh = _wh(spark)
    wh.replace(spark.range(5), "numbers")
    with pytest.raises(Exception, match="made to fail"):
        wh.replace(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), "numbers")
    assert wh.table("numbers").count() == 5


def test_tables_are_recreated_with_their_declared_schema(spark):
    wh = _wh(spark)
    wh.replace(spark.range(5), TRIPS.raw_name)
    first = jobs.table_create(spark, wh).collect()
    assert first == jobs.table_create(spark, wh).collect() and {r.rows for r in first} == {0}
    assert [r.column_name for r in first if r.table_name == TRIPS.raw_name] == TRIPS.raw_columns
