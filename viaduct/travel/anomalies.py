"""Alerts for trips that cost far more than comparable ones.

A trip's cost per day is compared with the median of its peers, in units of their spread. Both are taken from
quartiles of the logarithm, which outliers hardly move. Peers are trips of the same agency, first destination
and length; where these are too few, the agency's trips of that length; else all trips of that length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viaduct.functions import fold

#: Upper ends of the classes of trip length, in days; longer trips form the last class.
LENGTHS = (1, 3, 7, 30)
LEVELS = ("agency, destination and length", "agency and length", "length")
#: Quartiles lie so many standard deviations apart, if logarithms are normal.
QUARTILE_RANGE = 1.349


def cost_anomaly_alerts(trips: DataFrame, least_peers: int = 30, threshold: float = 5.0) -> DataFrame:
    """trip_id, agency, total_cost, cost_per_day, compared_by, peers, typical_cost_per_day and score of conspicuous trips.

    A score of ``threshold`` means that the cost per day lies so many spreads above the median. Trips without
    agency, dates or a positive cost are not compared, nor are those whose length has fewer than ``least_peers`` trips.
    """
    days = F.col("duration_days") + 1
    length = F.coalesce(*[F.when(days <= upto, upto) for upto in LENGTHS], F.lit(0))
    place = fold(F.trim(F.split_part("destinations", F.lit(","), F.lit(1))))
    agency = fold(F.trim("agency"))
    groups = ((length, agency, place), (length, agency), (length,))
    keys = F.array(*[F.struct(F.lit(level).alias("level"), F.xxhash64(*group).alias("key")) for level, group in enumerate(groups)])
    usable = trips.where(F.col("agency").isNotNull() & (F.col("total_cost") > 0) & (days > 0))
    rated = usable.select("trip_id", F.col("agency"), "total_cost", F.log(F.col("total_cost").cast("double") / days).alias("log_cost"), F.inline(keys))
    quartiles = F.percentile_approx("log_cost", [0.25, 0.5, 0.75], 1000)
    groups = rated.groupBy("level", "key").agg(F.count("*").alias("peers"), quartiles.alias("q")).where(F.col("peers") >= least_peers)
    compared = rated.join(groups, ["level", "key"])
    # The narrowest group that is large enough decides.
    nearest = compared.groupBy("trip_id", "agency", "total_cost", "log_cost").agg(F.min(F.struct("level", "peers", "q")).alias("by"))
    spread = F.greatest((F.col("by.q")[2] - F.col("by.q")[0]) / QUARTILE_RANGE, F.lit(0.05))
    scored = nearest.withColumn("score", (F.col("log_cost") - F.col("by.q")[1]) / spread).where(F.col("score") >= threshold)
    return scored.select(
        "trip_id", "agency", "total_cost", F.round(F.exp("log_cost"), 2).alias("cost_per_day"),
        F.array(*map(F.lit, LEVELS))[F.col("by.level")].alias("compared_by"), "by.peers", F.round(F.exp(F.col("by.q")[1]), 2).alias("typical_cost_per_day"), F.round("score", 2).alias("score"),
    )
