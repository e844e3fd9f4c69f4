"""Ready-to-run travel queries: each takes a SparkSession and the folder holding
the raw tables as ``raw_trips.parquet``, ``raw_tickets.parquet``,
``raw_payments.parquet`` and ``raw_legs.parquet``, and returns a DataFrame.

Queries over "accepted" rows read the rows the quarantine (raw -> silver with
every constraint checked) accepts; the transform runs once per set of raw files
and its silver output is reused by every later query over the same files.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from viaduct.travel import anomalies, audit, checks, fields, forecast, fraud, insights, rankings, routes, trace, trend
from viaduct.travel.model import ALL, LEGS, PAYMENTS, TICKETS, TRIPS
from viaduct.travel.silver import RawTables, Silver, number_tickets, project, quarantine, read_raw_parquet


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return read_raw_parquet(spark, folder)


def _silver(spark: SparkSession, folder: str) -> Silver:
    """Accepted silver rows of the raw tables in ``folder`` (transformed once, then reused).

    If the transform's output cannot be stored (no writable checkpoint or
    warehouse folder), the accepted rows are computed in place instead.
    """
    from viaduct.plans.jobs import materialized_silver

    try:
        return materialized_silver(spark, folder)
    except OSError as e:
        logging.getLogger(__name__).warning("cannot keep the transformed silver tables (%s); computing in place", e)
    except Exception as e:
        if "Permission denied" not in str(e) and "AccessDenied" not in str(e):
            raise
        logging.getLogger(__name__).warning("cannot keep the transformed silver tables (%s); computing in place", e)
    q = quarantine(_raw(spark, folder))
    return Silver(*(q.accepted(spec) for spec in ALL))


# Raw -> silver ---------------------------------------------------------------

def silver_trips(spark, folder):
    return project(_raw(spark, folder).trips, TRIPS)


def silver_tickets(spark, folder):
    return project(_raw(spark, folder).tickets, TICKETS)


def silver_payments(spark, folder):
    return project(_raw(spark, folder).payments, PAYMENTS)


def silver_legs(spark, folder):
    return project(_raw(spark, folder).legs, LEGS)


def surrogate_key(spark, folder):
    numbered = number_tickets(_raw(spark, folder).tickets)
    return numbered.selectExpr("CAST(ticket_id AS INT) AS ticket_id", "trip_id", "fare", "issue_date")


def quarantine_counts(spark, folder):
    """Rows per table and rejection reason (lazy; writes nothing)."""
    return quarantine(_raw(spark, folder)).counts()


# Gold rankings and variants ---------------------------------------------------

def top_agencies_by_cost(spark, folder):
    return rankings.top_agencies_by_cost(_silver(spark, folder).trips)


def top_destinations_by_avg_cost(spark, folder):
    s = _silver(spark, folder)
    return rankings.top_destinations_by_avg_cost(s.trips, s.legs)


def top_destinations_by_avg_cost_per_trip(spark, folder):
    s = _silver(spark, folder)
    return rankings.top_destinations_by_avg_cost_per_trip(s.trips, s.legs)


def longest_trip(spark, folder):
    s = _silver(spark, folder)
    return rankings.longest_trip(s.trips, s.legs)


def avg_payment_by_type(spark, folder):
    return rankings.avg_payment_by_type(_silver(spark, folder).payments)


def legs_by_transport(spark, folder):
    return rankings.legs_by_transport(_silver(spark, folder).legs)


def top_destination_states(spark, folder):
    return rankings.top_destination_states(_silver(spark, folder).legs)


def top_agencies_by_payment(spark, folder):
    s = _silver(spark, folder)
    return rankings.top_agencies_by_payment(s.payments, s.trips)


def top_payers_by_payment(spark, folder):
    return rankings.top_payers_by_payment(_silver(spark, folder).payments)


def top_k(spark, folder):
    return rankings.top_trips_by_cost(_silver(spark, folder).trips)


# Audit -----------------------------------------------------------------------

def audit_row_counts(spark, folder):
    return audit.audit_row_counts(_raw(spark, folder), _silver(spark, folder))


def audit_trip_quality(spark, folder):
    return audit.audit_trip_quality(_silver(spark, folder).trips)


def audit_raw_formats(spark, folder):
    return audit.audit_raw_formats(_raw(spark, folder).trips)


def audit_reconcile(spark, folder):
    return audit.audit_reconcile(_raw(spark, folder), _silver(spark, folder))


def audit_orphans(spark, folder):
    return audit.audit_orphans(_silver(spark, folder))


def audit_child_quality(spark, folder):
    return audit.audit_child_quality(_silver(spark, folder))


def profile_status(spark, folder):
    return audit.profile_status(_silver(spark, folder).trips)


def profile_redactions(spark, folder):
    return audit.profile_redactions(_silver(spark, folder).trips)


def profile_bad_dates(spark, folder):
    return audit.profile_bad_dates(_raw(spark, folder).trips)


# Constraints -----------------------------------------------------------------

def check_primary_key(spark, folder):
    return checks.check_primary_key(_raw(spark, folder).trips)


def check_not_null(spark, folder):
    return checks.check_not_null(_raw(spark, folder))


def check_condition(spark, folder):
    return checks.check_condition(_raw(spark, folder))


def check_foreign_key(spark, folder):
    return checks.check_foreign_key(_raw(spark, folder))


def check_column_type(spark, folder):
    return checks.check_column_type(_raw(spark, folder))


def check_unique(spark, folder):
    return checks.check_unique(_raw(spark, folder).legs)


# Field-level views -----------------------------------------------------------

def blank_to_null(spark, folder):
    return fields.blank_to_null_values(_raw(spark, folder).payments)


def parse_locale_decimal(spark, folder):
    return fields.parse_locale_decimal_values(_raw(spark, folder))


def parse_dayfirst_date(spark, folder):
    return fields.parse_dayfirst_date_values(_raw(spark, folder))


def parse_int(spark, folder):
    return fields.parse_int_values(_raw(spark, folder).legs)


def net_total(spark, folder):
    return fields.net_totals(_raw(spark, folder).trips)


def duration_days(spark, folder):
    return fields.trip_durations(_raw(spark, folder).trips)


def place_label(spark, folder):
    return fields.place_labels(_raw(spark, folder).legs)


def byte_length(spark, folder):
    return fields.byte_lengths(_raw(spark, folder).trips)


def filter_missing(spark, folder):
    return fields.missing_per_column(_raw(spark, folder).tickets)


def filter_compare(spark, folder):
    return fields.reversed_trips(_raw(spark, folder).trips)


def filter_sentinel(spark, folder):
    return fields.redacted_travelers(_raw(spark, folder).trips)


def filter_bad_shape(spark, folder):
    return fields.misshapen_dates(_raw(spark, folder).trips)


def filter_contains_any(spark, folder):
    return fields.travelers_matching(_raw(spark, folder).trips)


def join_parent_child(spark, folder):
    raw = _raw(spark, folder)
    return fields.trips_with_legs(raw.trips, raw.legs)


def join_orphans(spark, folder):
    raw = _raw(spark, folder)
    return fields.orphan_legs(raw.trips, raw.legs)


def count_where(spark, folder):
    return fields.counts_where(_raw(spark, folder))


def duplicate_count(spark, folder):
    return fields.duplicate_counts(_raw(spark, folder))


def group_count(spark, folder):
    return fields.legs_by_transport_and_mission(_raw(spark, folder).legs)


def group_sum(spark, folder):
    return fields.payments_by_payer(_raw(spark, folder).payments)


def group_avg(spark, folder):
    return fields.mean_days_by_transport(_raw(spark, folder).legs)


def group_max_text(spark, folder):
    return fields.last_city_per_trip(_raw(spark, folder).legs)


def rank_all(spark, folder):
    return fields.requesters_ranked(_raw(spark, folder).trips)


# Further analyses --------------------------------------------------------------

def monthly_spend_trend(spark, folder):
    return insights.monthly_spend_trend(_silver(spark, folder).trips)


def payments_vs_trip_total(spark, folder):
    s = _silver(spark, folder)
    return insights.payments_vs_trip_total(s.trips, s.payments)


def duplicate_payment_candidates(spark, folder):
    return insights.duplicate_payment_candidates(_silver(spark, folder).payments)


def route_pairs_ranking(spark, folder):
    return insights.route_pairs_ranking(_silver(spark, folder).legs)


def agency_transport_matrix(spark, folder):
    s = _silver(spark, folder)
    return insights.agency_transport_matrix(s.trips, s.legs)


def agency_payment_type_totals(spark, folder):
    s = _silver(spark, folder)
    return insights.agency_payment_type_totals(s.trips, s.payments)


def redaction_share_by_agency(spark, folder):
    return insights.redaction_share_by_agency(_silver(spark, folder).trips)


def legs_outside_trip_dates(spark, folder):
    s = _silver(spark, folder)
    return insights.legs_outside_trip_dates(s.trips, s.legs)


def tickets_issued_after_trip(spark, folder):
    s = _silver(spark, folder)
    return insights.tickets_issued_after_trip(s.trips, s.tickets)


def urgent_trip_share_by_agency(spark, folder):
    return insights.urgent_trip_share_by_agency(_silver(spark, folder).trips)


def approx_trip_cost_quantiles(spark, folder):
    return insights.approx_trip_cost_quantiles(_silver(spark, folder).trips)


def approx_distinct_destinations_by_agency(spark, folder):
    s = _silver(spark, folder)
    return insights.approx_distinct_destinations_by_agency(s.trips, s.legs)


# Archives of earlier years: ``past_trips.parquet`` and so on ---------------------


def route_distance_costs(spark, folder):
    s = _silver(spark, folder)
    return routes.route_distance_costs(s.trips, s.legs, spark.read.parquet(f"{folder}/places.parquet"))


def cost_anomaly_alerts(spark, folder):
    return anomalies.cost_anomaly_alerts(_silver(spark, folder).trips)


def fraud_risk_scoring(spark, folder):
    s = _silver(spark, folder)
    return fraud.fraud_risk_scoring(s.trips, s.payments, s.legs)


# Jobs that write catalog tables --------------------------------------------------
# These run against the session's warehouse database ``travel``.

def _warehouse(spark):
    from viaduct.sources.catalog import Warehouse

    return Warehouse(spark)


def silver_quarantine(spark, folder):
    """Transform job: writes accepted silver tables and rejected rows; returns counts per reason.

    The transform of these raw files runs once (see ``materialized_quarantine``)
    and is published to the catalog tables.
    """
    from viaduct.plans import jobs

    return jobs.publish_transformed(spark, jobs.materialized_quarantine(spark, folder), _warehouse(spark))


def gold_publish(spark, folder):
    """Publish the seven rankings of the accepted silver rows as gold tables and views."""
    from viaduct.plans import jobs

    return jobs.gold_publish(spark, _silver(spark, folder), _warehouse(spark))


def table_query(spark, folder):
    """Publish gold, then read the top-agencies view back in rank order."""
    from viaduct.plans import jobs

    gold_publish(spark, folder).collect()
    return jobs.read_gold(_warehouse(spark), "top_agencies_by_cost")


def silver_repair(spark, folder):
    """Mends the raw tables and converts them; counts what was repaired, accepted and rejected."""
    from viaduct.plans import repair
    from viaduct.sources.catalog import Warehouse

    return repair.silver_repair(spark, _raw(spark, folder), Warehouse(spark, database="travel_repaired"))


def transformation_log(spark, folder):
    """Logs every carried value of the raw tables with what became of it; returns the counts per table, column and outcome."""
    raw = _raw(spark, folder)
    return trace.outcome_counts(_warehouse(spark).replace(trace.transformation_log(raw), trace.LOG_TABLE), raw)


def rejects_by_reason(spark, folder):
    """Every rejected raw row once per reason, with its fields in their raw order."""
    from viaduct.plans import jobs

    silver_quarantine(spark, folder)
    return jobs.rejects_by_reason(_warehouse(spark))


def audit_report(spark, folder):
    """Publish the audit report over the raw tables and their accepted silver rows."""
    from viaduct.plans import jobs

    raw = _raw(spark, folder)
    silver = _silver(spark, folder)
    return jobs.publish_audit_report(spark, lambda e: getattr(raw, e), lambda e: getattr(silver, e), _warehouse(spark))


def table_append(spark, folder):
    """Append raw payments twice (and an empty input) to one table; content with copies."""
    from viaduct.plans import tables

    return tables.append_twice(spark, _raw(spark, folder).payments, _warehouse(spark), "raw_payments_appended")


def raw_reload(spark, folder):
    """Reload raw legs three times into the raw_legs table; content with copies."""
    from viaduct.plans import tables

    return tables.reload_times(spark, _raw(spark, folder).legs, _warehouse(spark), LEGS.raw_name, times=3)


def silver_partitioned_write(spark, folder):
    """Accepted silver trips written partitioned by start year and month, summarised per partition."""
    from viaduct.plans import tables

    trips = _silver(spark, folder).trips
    return tables.partitioned_trips(spark, trips, _warehouse(spark), "silver_trips_by_month")
