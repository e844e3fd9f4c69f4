"""Every query with reference SQL matches DuckDB on the same tables, including the odd copy."""

import os

import pytest
from differential import diff, duckdb_rows

from viaduct.travel import queries as q
from viaduct.travel import reference_sql as sql

CASES = {
    "silver_trips": (q.silver_trips, sql.SILVER_TRIPS),
    "silver_payments": (q.silver_payments, sql.SILVER_PAYMENTS),
    "silver_legs": (q.silver_legs, sql.SILVER_LEGS),
    "quarantine_counts": (q.quarantine_counts, sql.QUARANTINE_COUNTS),
    "top_agencies_by_cost": (q.top_agencies_by_cost, sql.TOP_AGENCIES_BY_COST),
    "top_destinations_by_avg_cost": (q.top_destinations_by_avg_cost, sql.TOP_DESTINATIONS_BY_AVG_COST),
    "top_destinations_by_avg_cost_per_trip": (q.top_destinations_by_avg_cost_per_trip, sql.TOP_DESTINATIONS_BY_AVG_COST_PER_TRIP),
    "longest_trip": (q.longest_trip, sql.LONGEST_TRIP),
    "avg_payment_by_type": (q.avg_payment_by_type, sql.AVG_PAYMENT_BY_TYPE),
    "legs_by_transport": (q.legs_by_transport, sql.LEGS_BY_TRANSPORT),
    "top_destination_states": (q.top_destination_states, sql.TOP_DESTINATION_STATES),
    "top_agencies_by_payment": (q.top_agencies_by_payment, sql.TOP_AGENCIES_BY_PAYMENT),
    "top_payers_by_payment": (q.top_payers_by_payment, sql.TOP_PAYERS_BY_PAYMENT),
    "top_k": (q.top_k, sql.TOP_TRIPS_BY_COST),
    "audit_row_counts": (q.audit_row_counts, sql.AUDIT_ROW_COUNTS),
    "audit_trip_quality": (q.audit_trip_quality, sql.AUDIT_TRIP_QUALITY),
    "audit_raw_formats": (q.audit_raw_formats, sql.AUDIT_RAW_FORMATS),
    "audit_reconcile": (q.audit_reconcile, sql.AUDIT_RECONCILE),
    "audit_orphans": (q.audit_orphans, sql.AUDIT_ORPHANS),
    "audit_child_quality": (q.audit_child_quality, sql.AUDIT_CHILD_QUALITY),
    "profile_status": (q.profile_status, sql.PROFILE_STATUS),
    "profile_redactions": (q.profile_redactions, sql.PROFILE_REDACTIONS),
    "profile_bad_dates": (q.profile_bad_dates, sql.PROFILE_BAD_DATES),
    "check_primary_key": (q.check_primary_key, sql.CHECK_PRIMARY_KEY),
    "check_not_null": (q.check_not_null, sql.CHECK_NOT_NULL),
    "check_condition": (q.check_condition, sql.CHECK_CONDITION),
    "check_foreign_key": (q.check_foreign_key, sql.CHECK_FOREIGN_KEY),
    "check_unique": (q.check_unique, sql.CHECK_UNIQUE),
    "blank_to_null": (q.blank_to_null, sql.BLANK_TO_NULL),
    "parse_locale_decimal": (q.parse_locale_decimal, sql.PARSE_LOCALE_DECIMAL),
    "parse_dayfirst_date": (q.parse_dayfirst_date, sql.PARSE_DAYFIRST_DATE),
    "parse_int": (q.parse_int, sql.PARSE_INT),
    "net_total": (q.net_total, sql.NET_TOTAL),
    "duration_days": (q.duration_days, sql.DURATION_DAYS),
    "place_label": (q.place_label, sql.PLACE_LABEL),
    "byte_length": (q.byte_length, sql.BYTE_LENGTH),
    "filter_missing": (q.filter_missing, sql.FILTER_MISSING),
    "filter_compare": (q.filter_compare, sql.FILTER_COMPARE),
    "filter_sentinel": (q.filter_sentinel, sql.FILTER_SENTINEL),
    "filter_bad_shape": (q.filter_bad_shape, sql.FILTER_BAD_SHAPE),
    "filter_contains_any": (q.filter_contains_any, sql.FILTER_CONTAINS_ANY),
    "join_parent_child": (q.join_parent_child, sql.JOIN_PARENT_CHILD),
    "join_orphans": (q.join_orphans, sql.JOIN_ORPHANS),
    "count_where": (q.count_where, sql.COUNT_WHERE),
    "duplicate_count": (q.duplicate_count, sql.DUPLICATE_COUNT),
    "group_count": (q.group_count, sql.GROUP_COUNT),
    "group_sum": (q.group_sum, sql.GROUP_SUM),
    "group_avg": (q.group_avg, sql.GROUP_AVG),
    "group_max_text": (q.group_max_text, sql.GROUP_MAX_TEXT),
    "rank_all": (q.rank_all, sql.RANK_ALL),
    "monthly_spend_trend": (q.monthly_spend_trend, sql.MONTHLY_SPEND_TREND),
    "payments_vs_trip_total": (q.payments_vs_trip_total, sql.PAYMENTS_VS_TRIP_TOTAL),
    "duplicate_payment_candidates": (q.duplicate_payment_candidates, sql.DUPLICATE_PAYMENT_CANDIDATES),
    "route_pairs_ranking": (q.route_pairs_ranking, sql.ROUTE_PAIRS_RANKING),
    "agency_transport_matrix": (q.agency_transport_matrix, sql.AGENCY_TRANSPORT_MATRIX),
    "agency_payment_type_totals": (q.agency_payment_type_totals, sql.AGENCY_PAYMENT_TYPE_TOTALS),
    "redaction_share_by_agency": (q.redaction_share_by_agency, sql.REDACTION_SHARE_BY_AGENCY),
    "legs_outside_trip_dates": (q.legs_outside_trip_dates, sql.LEGS_OUTSIDE_TRIP_DATES),
    "tickets_issued_after_trip": (q.tickets_issued_after_trip, sql.TICKETS_ISSUED_AFTER_TRIP),
    "urgent_trip_share_by_agency": (q.urgent_trip_share_by_agency, sql.URGENT_TRIP_SHARE_BY_AGENCY),
    "table_append": (q.table_append, sql.TABLE_APPEND),
    "raw_reload": (q.raw_reload, sql.RAW_RELOAD),
    "silver_partitioned_write": (q.silver_partitioned_write, sql.SILVER_PARTITIONED_WRITE),
    "gold_publish": (q.gold_publish, sql.GOLD_PUBLISH),
    "audit_report": (q.audit_report, sql.AUDIT_REPORT),
    "table_query": (q.table_query, sql.TOP_AGENCIES_BY_COST),
}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, dataset, name):
    folder = os.path.join(data_dir, dataset)
    fn, text = CASES[name]
    df = fn(spark, folder)
    names, expected = duckdb_rows(folder, text)
    assert df.columns == names
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
