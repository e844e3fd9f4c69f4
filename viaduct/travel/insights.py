"""Further analyses of accepted silver data: trends, reconciliation, anomalies and sketches.

Child tables are collapsed per trip (or per trip and key) before they meet the
trips, so a trip that owns a large share of all legs or payments shrinks to a
few rows ahead of the join. Row-level outputs (late legs and tickets) join
whole tables on trip_id with hot trips salted across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.functions import equals_ignoring_case_accents, fold, is_before, is_missing, place_label
from viaduct.operators.grouping import folded_aggregate, ranked, rows, total
from viaduct.operators.joins import salted_join
from viaduct.travel.model import REDACTION_MARKER


def monthly_spend_trend(trips: DataFrame) -> DataFrame:
    """Trips started and summed net cost per start month and agency."""
    df = trips.select(F.trunc("start_date", "month").alias("month"), "agency", "total_cost")
    return folded_aggregate(df, ["month", "agency"], [rows("trips"), total("total_cost", "total_cost")], folded=["agency"])


def payments_vs_trip_total(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Every trip's net cost next to its matched payments and the difference."""
    paid = payments.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")
    )
    joined = trips.select("trip_id", "total_cost").join(paid, "trip_id", "left")
    return joined.select(
        "trip_id",
        "total_cost",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.col("paid").cast("decimal(20,2)").alias("paid"),
        (F.col("total_cost") - F.col("paid")).cast("decimal(21,2)").alias("difference"),
    )


def duplicate_payment_candidates(payments: DataFrame) -> DataFrame:
    """Same trip, payment type and amount recorded more than once."""
    present = payments.where(F.col("trip_id").isNotNull() & F.col("amount").isNotNull())
    groups = present.groupBy("trip_id", "payment_type", "amount").agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return groups.where(F.col("copies") > 1)


def route_pairs_ranking(legs: DataFrame, k: int = 20) -> DataFrame:
    """The k most travelled origin -> destination routes by number of legs."""
    keys = ["from_city", "from_state", "to_city", "to_state"]
    g = folded_aggregate(legs, keys, [rows("legs")])
    out = g.select(
        place_label("from_city", "from_state").alias("origin"),
        place_label("to_city", "to_state").alias("destination"),
        "legs",
    )
    return ranked(out, [F.col("legs").desc(), F.col("origin").asc_nulls_last(), F.col("destination").asc_nulls_last()], k)


def agency_transport_matrix(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs per trip agency and means of transport."""
    per_trip = legs.where(F.col("trip_id").isNotNull()).groupBy("trip_id", "transport").agg(F.count(F.lit(1)).alias("_legs"))
    joined = per_trip.join(trips.select("trip_id", "agency"), "trip_id")
    return folded_aggregate(joined, ["agency", "transport"], [total("legs", "_legs", "bigint")])


def agency_payment_type_totals(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and their exact sum per trip agency and payment type."""
    per_trip = payments.where(F.col("trip_id").isNotNull()).groupBy("trip_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount")
    )
    joined = per_trip.join(trips.select("trip_id", "agency"), "trip_id")
    return folded_aggregate(
        joined, ["agency", "payment_type"], [total("payments", "_n", "bigint"), total("total_amount", "_amount")]
    )


def redaction_share_by_agency(trips: DataFrame) -> DataFrame:
    """Share of each agency's trips whose traveler is redacted."""
    flagged = trips.select("agency", F.when(equals_ignoring_case_accents("traveler", REDACTION_MARKER), 1).otherwise(0).alias("_r"))
    g = folded_aggregate(flagged, ["agency"], [rows("trips"), total("redacted", "_r", "bigint")])
    return g.select("agency", "trips", "redacted", (F.col("redacted") / F.col("trips")).cast("double").alias("share"))


def legs_outside_trip_dates(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Legs dated before their trip's start or after its end."""
    joined = salted_join(legs.select("trip_id", "leg_no", "from_date"), trips.select("trip_id", "start_date", "end_date"), "trip_id")
    outside = is_before("from_date", "start_date") | is_before("end_date", "from_date")
    return joined.where(outside).select("trip_id", "leg_no", "from_date", "start_date", "end_date")


def tickets_issued_after_trip(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    """Tickets issued after their trip ended, with the days of delay."""
    joined = salted_join(tickets.select("trip_id", "issue_date", "fare"), trips.select("trip_id", "end_date"), "trip_id")
    late = joined.where(is_before("end_date", "issue_date"))
    return late.select("trip_id", "issue_date", "end_date", F.datediff("issue_date", "end_date").alias("days_late"), "fare")


def approx_trip_cost_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of net trip cost per agency.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1 / accuracy) and merges sketches map-side, so a huge agency costs no
    more memory than a small one.
    """
    labels = folded_aggregate(trips, ["agency"], [rows("_all")]).select(fold("agency").alias("_k"), "agency")
    sketch = trips.groupBy(fold("agency").alias("_k")).agg(
        F.count("total_cost").cast("bigint").alias("trips"),
        F.percentile_approx("total_cost", [0.5, 0.9], accuracy).alias("_q"),
    )
    out = sketch.join(labels, "_k")
    return out.select(
        "agency",
        "trips",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
    )


def approx_distinct_destinations_by_agency(trips: DataFrame, legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Legs and an estimated count of distinct destinations per trip agency.

    Destinations collapse per trip first (exact), then a HyperLogLog sketch
    (``approx_count_distinct``) estimates distinct labels per agency.
    """
    per_trip = legs.where(F.col("trip_id").isNotNull()).groupBy(
        "trip_id", fold(place_label("to_city", "to_state")).alias("_dest")
    ).agg(F.count(F.lit(1)).alias("_legs"))
    joined = per_trip.join(trips.select("trip_id", "agency"), "trip_id")
    labels = folded_aggregate(joined, ["agency"], [total("legs", "_legs", "bigint")]).select(fold("agency").alias("_k"), "agency", "legs")
    sketch = joined.groupBy(fold("agency").alias("_k")).agg(F.approx_count_distinct("_dest", rsd).alias("_est"))
    out = labels.join(sketch, "_k")
    return out.select("agency", "legs", F.least(F.col("_est"), F.col("legs")).cast("bigint").alias("destinations"))


def urgent_trip_share_by_agency(trips: DataFrame) -> DataFrame:
    """Urgent trips per agency, their share, and urgent trips that carry no justification.

    A trip is urgent when its flag, trimmed, reads 'Sim' ignoring case and
    accents; a justification is missing when it is NULL or blank.
    """
    urgent = equals_ignoring_case_accents("urgent", "Sim")
    flagged = trips.select(
        "agency",
        F.when(urgent, 1).otherwise(0).alias("_u"),
        F.when(urgent & is_missing("justification"), 1).otherwise(0).alias("_unjustified"),
    )
    g = folded_aggregate(flagged, ["agency"], [rows("trips"), total("urgent_trips", "_u", "bigint"),
                                                total("unjustified", "_unjustified", "bigint")])
    return g.select(
        "agency",
        "trips",
        "urgent_trips",
        (F.col("urgent_trips") / F.col("trips")).cast("double").alias("urgent_share"),
        F.col("unjustified").alias("urgent_without_justification"),
    )
