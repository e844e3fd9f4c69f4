"""Physical plan checks: no Python in the hot path, pruned scans, fused rule suites."""

import os

from viaduct.travel import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_queries_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for fn in (q.top_agencies_by_cost, q.top_destinations_by_avg_cost, q.audit_trip_quality, q.silver_trips, q.surrogate_key):
        plan = _plan(fn(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = q.group_count(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<transport:string,mission:string>" in plan or "struct<transport:string,mission:string>" in plan


def test_rule_suite_is_one_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(q.audit_raw_formats(spark, folder))
    assert plan.count("FileScan parquet") == 1


def test_top_k_windows_see_only_k_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for fn in (q.top_agencies_by_cost, q.top_destination_states, q.top_k, q.route_pairs_ranking, q.profile_status):
        plan = _plan(fn(spark, folder))
        lines = plan.splitlines()
        windows = [i for i, line in enumerate(lines) if "Window [" in line or line.strip().startswith("Window")]
        assert windows, fn.__name__
        for i in windows:
            below = "\n".join(lines[i + 1:])
            assert "TakeOrderedAndProject" in below or "GlobalLimit" in below, fn.__name__


def test_rankings_collapse_children_before_joining_trips(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(q.top_agencies_by_payment(spark, folder))
    # Payments are aggregated per trip (partial + final) before the join with trips.
    join_at = min(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    assert "HashAggregate" in "\n".join(plan.splitlines()[join_at:])


def test_children_are_counted_per_trip_before_they_meet_the_trips(spark, data_dir):
    for fn in (q.check_foreign_key, q.audit_orphans):
        lines = _plan(fn(spark, os.path.join(data_dir, "sf0.001"))).splitlines()
        joins = [i for i, line in enumerate(lines) if "LeftOuter" in line]
        assert len(joins) == 3, fn.__name__
        for i in joins:
            assert "HashAggregate(keys=[trip_id" in lines[i + 1] and "count(1)" in lines[i + 1]
