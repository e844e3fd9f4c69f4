"""The business rankings over silver tables (the gold layer) and their variants.

Labels such as agency, destination or transport group without regard to case
and accents and show the group's smallest spelling. Child rows are always
pre-aggregated per trip before they meet the trips, so a trip owning a large
share of all legs or payments becomes a handful of rows before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.functions import fold, place_label
from viaduct.operators.grouping import exact_mean, folded_aggregate, mean, ranked, rows, total

def top_agencies_by_cost(trips: DataFrame, k: int = 5) -> DataFrame:
    """The k agencies with the highest summed net trip cost (all statuses)."""
    g = folded_aggregate(trips, ["agency"], [total("total_cost", "total_cost")])
    return ranked(g, [F.col("total_cost").desc_nulls_last(), F.col("agency").asc_nulls_last()], k)


def _legs_per_trip_destination(legs: DataFrame) -> DataFrame:
    """(trip_id, to_city, to_state, legs): legs collapsed per trip and exact destination."""
    return legs.where(F.col("trip_id").isNotNull()).groupBy("trip_id", "to_city", "to_state").agg(F.count(F.lit(1)).alias("_legs"))


def _destination_ranking(weighted: DataFrame, k: int) -> DataFrame:
    g = folded_aggregate(
        weighted,
        ["to_city", "to_state"],
        [total("_wsum", "_wsum", "decimal(38,2)"), total("_wcnt", "_wcnt", "bigint")],
    )
    out = g.select(
        place_label("to_city", "to_state").alias("destination"),
        exact_mean(F.col("_wsum"), F.col("_wcnt")).alias("avg_cost"),
    )
    return ranked(out, [F.col("avg_cost").desc_nulls_last(), F.col("destination").asc_nulls_last()], k)


def top_destinations_by_avg_cost(trips: DataFrame, legs: DataFrame, k: int = 3) -> DataFrame:
    """Destinations by mean trip cost, a trip counting once per leg it has there."""
    per_trip = _legs_per_trip_destination(legs).join(trips.select("trip_id", "total_cost"), "trip_id")
    weighted = per_trip.select(
        "to_city",
        "to_state",
        (F.col("total_cost") * F.col("_legs")).alias("_wsum"),
        F.when(F.col("total_cost").isNotNull(), F.col("_legs")).alias("_wcnt"),
    )
    return _destination_ranking(weighted, k)


def top_destinations_by_avg_cost_per_trip(trips: DataFrame, legs: DataFrame, k: int = 3) -> DataFrame:
    """Destinations by mean trip cost, each trip counting once per destination."""
    spelled = _legs_per_trip_destination(legs)
    per_trip = spelled.groupBy("trip_id", fold("to_city").alias("_fc"), fold("to_state").alias("_fs")).agg(
        F.min("to_city").alias("to_city"), F.min("to_state").alias("to_state")
    )
    joined = per_trip.join(trips.select("trip_id", "total_cost"), "trip_id")
    weighted = joined.select(
        "to_city",
        "to_state",
        F.col("total_cost").alias("_wsum"),
        F.when(F.col("total_cost").isNotNull(), F.lit(1)).alias("_wcnt"),
    )
    return _destination_ranking(weighted, k)


def greatest_text(label):
    """Aggregate: greatest text ignoring case and accents, ties by plain code point."""
    return F.max(F.struct(fold(label).alias("k"), label.alias("v")))["v"]


def longest_trip(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """The longest trip with at least one leg, its traveler, last destination, duration and cost.

    The winner is picked before any per-trip aggregation: trips semi-join the
    distinct leg trip ids, a top-1 sort picks one row, and only that trip's legs
    are read back through a broadcast of that single row.
    """
    leg_trips = legs.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
    with_legs = trips.join(leg_trips, "trip_id", "left_semi")
    winner = with_legs.orderBy(F.col("duration_days").desc_nulls_last(), F.col("trip_id").asc()).limit(1).select(
        "trip_id", "traveler", "duration_days", "total_cost"
    )
    its_legs = legs.join(F.broadcast(winner.select("trip_id")), "trip_id").select(
        "trip_id", place_label("to_city", "to_state").alias("_label")
    )
    dest = its_legs.groupBy("trip_id").agg(greatest_text(F.col("_label")).alias("destination"))
    return winner.join(dest, "trip_id", "left").select("trip_id", "traveler", "destination", "duration_days", "total_cost")


def avg_payment_by_type(payments: DataFrame) -> DataFrame:
    """Mean amount for every payment type, highest first."""
    g = folded_aggregate(payments, ["payment_type"], [mean("avg_amount", "amount")])
    return ranked(g, [F.col("avg_amount").desc_nulls_last(), F.col("payment_type").asc_nulls_last()])


def legs_by_transport(legs: DataFrame) -> DataFrame:
    """Leg count for every means of transport, most used first."""
    g = folded_aggregate(legs, ["transport"], [rows("legs")])
    return ranked(g, [F.col("legs").desc(), F.col("transport").asc_nulls_last()])


def top_destination_states(legs: DataFrame, k: int = 10) -> DataFrame:
    """The k destination states with the most legs ('' and NULL are states of their own)."""
    g = folded_aggregate(legs, ["to_state"], [rows("legs")])
    return ranked(g, [F.col("legs").desc(), F.col("to_state").asc_nulls_last()], k)


def _paid_per_trip(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.sum("amount").alias("_paid"), F.count(F.lit(1)).alias("_payments")
    )


def top_agencies_by_payment(payments: DataFrame, trips: DataFrame, k: int = 10) -> DataFrame:
    """The k agencies whose trips received the highest summed payments (trip's agency)."""
    joined = _paid_per_trip(payments).join(trips.select("trip_id", "agency"), "trip_id")
    g = folded_aggregate(joined, ["agency"], [total("total_paid", "_paid")])
    return ranked(g, [F.col("total_paid").desc_nulls_last(), F.col("agency").asc_nulls_last()], k)


def top_payers_by_payment(payments: DataFrame, k: int = 10) -> DataFrame:
    """The k paying agencies named on payments with the highest summed payments."""
    g = folded_aggregate(payments, ["payer"], [total("total_paid", "amount")])
    return ranked(g, [F.col("total_paid").desc_nulls_last(), F.col("payer").asc_nulls_last()], k)


def top_trips_by_cost(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k costliest trips by net total, ties by trip id."""
    out = trips.select("trip_id", "agency", "total_cost")
    return ranked(out, [F.col("total_cost").desc_nulls_last(), F.col("trip_id").asc()], k)


GOLD = (
    "top_agencies_by_cost",
    "top_destinations_by_avg_cost",
    "longest_trip",
    "avg_payment_by_type",
    "legs_by_transport",
    "top_destination_states",
    "top_agencies_by_payment",
)


def gold_tables(silver) -> dict[str, DataFrame]:
    """The seven gold rankings from a ``Silver`` bundle, by name."""
    return {
        "top_agencies_by_cost": top_agencies_by_cost(silver.trips),
        "top_destinations_by_avg_cost": top_destinations_by_avg_cost(silver.trips, silver.legs),
        "longest_trip": longest_trip(silver.trips, silver.legs),
        "avg_payment_by_type": avg_payment_by_type(silver.payments),
        "legs_by_transport": legs_by_transport(silver.legs),
        "top_destination_states": top_destination_states(silver.legs),
        "top_agencies_by_payment": top_agencies_by_payment(silver.payments, silver.trips),
    }
