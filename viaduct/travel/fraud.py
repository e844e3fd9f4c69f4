"""Risk scores for trips and payments: evidence found on each trip, passed along to others by the people and offices involved.

Evidence on a trip: the same payment made more than once, days on which its traveler was also on another
trip, and legs that end before they begin or lie outside the trip. Each kind makes fraud likelier; together they
give the trip's own risk. Travelers and paying offices are as suspicious as their trips on average
(held back where these are few), and pass part of that on to their other trips, round after round,
until the scores settle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viaduct.functions import fold, is_missing
from viaduct.sources.catalog import staged_table
from viaduct.travel.archives import overlapping_trips

#: How likely one finding of each kind makes fraud, if nothing else is known.
EVIDENCE = {"repeated_payments": 0.6, "overlapping_trips": 0.5, "misdated_legs": 0.15}
#: The part of its traveler's and offices' suspicion that reaches a trip.
PASSED_ON = 0.3
#: Travelers and offices count as if they had so many further trips without risk.
INNOCENT = 3.0
SETTLED = 0.001


def repeated_payments(payments: DataFrame) -> DataFrame:
    """Payments of one trip with equal type, payer and amount: trip_id, payment_type, amount and copies (2 or more)."""
    kind, payer = fold("payment_type"), fold("payer")
    paid = payments.where(F.col("trip_id").isNotNull() & (F.col("amount") > 0)).groupBy("trip_id", kind.alias("kind"), payer.alias("who"), "amount")
    return paid.agg(F.min("payment_type").alias("payment_type"), F.count("*").alias("copies")).where("copies > 1").select("trip_id", "payment_type", "amount", "copies")


def misdated_legs(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """trip_id and the number of its legs that end before they begin or lie outside the trip."""
    # Dates collapse per trip first, so a trip with very many legs joins as a few rows.
    dated = legs.groupBy("trip_id", "from_date", "to_date").agg(F.count("*").alias("n"))
    wrong = (F.col("to_date") < F.col("from_date")) | (F.col("from_date") < F.col("start_date")) | (F.col("to_date") > F.col("end_date"))
    return dated.join(trips.select("trip_id", "start_date", "end_date"), "trip_id").where(wrong).groupBy("trip_id").agg(F.sum("n").alias("misdated_legs"))


def _either(*risks: Column) -> Column:
    """The probability that at least one of several independent reasons holds."""
    innocent = F.lit(1.0)
    for r in risks:
        innocent = innocent * (1 - r)
    return 1 - innocent


def fraud_risk_scoring(trips: DataFrame, payments: DataFrame, legs: DataFrame) -> DataFrame:
    """One row per trip, and one per payment made repeatedly, with its ``risk`` from 0 to 1.

    subject ('trip' or 'payment'), trip_id, payment_type, amount and copies (of payments), the trip's counts of each
    kind of evidence, own_risk (from its evidence alone) and risk. Redacted travelers, who have no tax id, pass nothing on.
    """
    repeated = repeated_payments(payments)
    pairs = overlapping_trips(trips)
    overlaps = pairs.select(F.explode(F.array("trip_a", "trip_b")).alias("trip_id")).groupBy("trip_id").agg(F.count("*").alias("overlapping_trips"))
    copies = repeated.groupBy("trip_id").agg(F.sum(F.col("copies") - 1).alias("repeated_payments"))
    found = trips.select("trip_id", F.when(~is_missing("tax_id"), F.concat_ws("/", F.lit("traveler"), fold(F.trim("tax_id")), fold(F.trim("traveler")))).alias("traveler"))
    for evidence in (copies, overlaps, misdated_legs(trips, legs)):
        found = found.join(evidence, "trip_id", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in EVIDENCE}
    own = _either(*[1 - F.pow(F.lit(1 - weight), F.least(F.col(c), F.lit(5))) for c, weight in EVIDENCE.items()])

    scored = staged_table(found.withColumns(counts).withColumn("own_risk", own).withColumn("risk", F.col("own_risk")), "trip-evidence")
    offices = payments.where(F.col("payer_unit").isNotNull()).select("trip_id", F.concat_ws("/", F.lit("office"), fold("payer"), fold("payer_unit")).alias("party"))
    travelers = scored.where(F.col("traveler").isNotNull()).select("trip_id", F.col("traveler").alias("party"))
    involved = staged_table(offices.unionByName(travelers).distinct(), "trip-parties")
    while True:
        suspicion = involved.join(scored.select("trip_id", "risk"), "trip_id").groupBy("party").agg((F.sum("risk") / (F.count("*") + INNOCENT)).alias("suspicion"))
        received = involved.join(suspicion, "party").groupBy("trip_id").agg(F.max("suspicion").alias("received"))
        passed = F.coalesce(F.col("received"), F.lit(0.0)) * PASSED_ON
        update = scored.join(received, "trip_id", "left").withColumns({"before": F.col("risk"), "risk": _either(F.col("own_risk"), passed)}).drop("received")
        scored = staged_table(update, "trip-risks")
        change = scored.agg(F.max(F.abs(F.col("risk") - F.col("before")))).first()[0]
        scored = scored.drop("before")
        if change is None or change < SETTLED:
            break
    columns = [*EVIDENCE, F.round("own_risk", 6).alias("own_risk"), F.round("risk", 6).alias("risk")]
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("payment_type", "string"), ("amount", repeated.schema["amount"].dataType), ("copies", "bigint"))]
    of_trips = scored.select(F.lit("trip").alias("subject"), "trip_id", *nothing, *columns)
    of_payments = repeated.join(scored, "trip_id").select(F.lit("payment").alias("subject"), "trip_id", "payment_type", "amount", "copies", *columns)
    return of_trips.unionByName(of_payments)
