"""What a kilometre costs on each route, from the distances between the places of a trip's legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.functions import fold
from viaduct.functions.geo import great_circle_km


def _place(city: str, state: str) -> Column:
    """'city/state' without surrounding spaces; NULL parts count as empty, as for places abroad."""
    return F.concat(F.coalesce(F.trim(city), F.lit("")), F.lit("/"), F.coalesce(F.trim(state), F.lit("")))


def located_routes(legs: DataFrame, places: DataFrame) -> DataFrame:
    """Legs per trip and route, with the route's length in km: NULL if one of its places has no coordinates.

    Places match whatever their case, accents and padding.
    """
    # A trip's legs collapse first, so one that owns many of them doesn't burden the joins.
    routes = legs.groupBy("trip_id", _place("from_city", "from_state").alias("origin"), _place("to_city", "to_state").alias("destination")).agg(F.count("*").alias("legs"))
    known = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(fold("place").alias("key"))
    located = known.agg(F.min(F.struct("place", "latitude", "longitude")).alias("at"))
    start, end = located.toDF("start_key", "start"), located.toDF("end_key", "end")
    found = routes.join(start, fold("origin") == F.col("start_key"), "left").join(end, fold("destination") == F.col("end_key"), "left")
    km = great_circle_km(F.col("start.latitude"), F.col("start.longitude"), F.col("end.latitude"), F.col("end.longitude"))
    return found.select("trip_id", fold("origin").alias("from"), fold("destination").alias("to"), "origin", "destination", "legs", km.alias("km"))


def route_distance_costs(trips: DataFrame, legs: DataFrame, places: DataFrame) -> DataFrame:
    """Per route: origin, destination, distance_km, legs, costed_legs, cost and cost_per_km.

    A trip's net cost is shared out among its legs by their length. That takes the length of all of them, a total
    above 0 km and a known cost; other trips' legs count in ``legs`` but not in ``costed_legs``. Routes with an
    unknown place are listed without distance and cost.
    """
    routes = located_routes(legs, places)
    lengths = routes.groupBy("trip_id").agg(F.sum(F.col("km") * F.col("legs")).alias("trip_km"), F.count_if(F.col("km").isNull()).alias("unknown"))
    costed = lengths.where("unknown = 0 and trip_km > 0").join(trips.where(F.col("total_cost").isNotNull()).select("trip_id", "total_cost"), "trip_id")
    rates = costed.select("trip_id", (F.col("total_cost").cast("double") / F.col("trip_km")).alias("rate"))
    priced = routes.join(rates, "trip_id", "left").withColumn("costed", F.when(F.col("rate").isNotNull(), F.col("legs")).otherwise(0))
    totals = priced.groupBy("from", "to").agg(
        F.min("origin").alias("origin"),
        F.min("destination").alias("destination"),
        F.round(F.max("km"), 1).alias("distance_km"),
        F.sum("legs").alias("legs"),
        F.sum("costed").alias("costed_legs"),
        F.round(F.sum(F.col("rate") * F.col("km") * F.col("costed")), 2).alias("cost"),
        F.round(F.try_divide(F.sum(F.col("rate") * F.col("km") * F.col("costed")), F.sum(F.col("km") * F.col("costed"))), 4).alias("cost_per_km"),
    )
    return totals.drop("from", "to")
