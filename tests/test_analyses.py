"""Forecasts, distances, alerts, risk scores, segments and the conversion log on rows made up for the tests."""

import math
import os
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from viaduct.functions.geo import great_circle_km
from viaduct.travel import anomalies, forecast, fraud, queries, routes, trace
from viaduct.travel.model import ALL

TRIPS = "trip_id string, status string, agency string, tax_id string, traveler string, job_title string, urgent string, destinations string, start_date date, end_date date, duration_days int, total_cost decimal(10,2)"
PAYMENTS = "trip_id string, payer string, payer_unit string, payment_type string, amount decimal(10,2)"
LEGS = "trip_id string, from_date date, to_date date, from_city string, from_state string, to_city string, to_state string"


def trip(i, cost=100, days=3, agency="Agency A", start=date(2024, 3, 1), who=None, **other):
    row = {
        "trip_id": f"{i:05}", "status": "Realizada", "agency": agency, "tax_id": f"***.{who or i}-**", "traveler": f"Person {who or i}",
        "job_title": "Clerk", "urgent": "Não", "destinations": "Here/AA, There/BB", "start_date": start, "end_date": start + timedelta(days - 1),
        "duration_days": days - 1, "total_cost": None if cost is None else Decimal(cost),
    }
    return tuple((row | other).values())


def test_distances_between_known_cities(spark):
    paris, london, rio, sao_paulo = (48.8566, 2.3522), (51.5074, -0.1278), (-22.9068, -43.1729), (-23.5505, -46.6333)
    rows = [(*paris, *london, 344.0), (*rio, *sao_paulo, 361.0), (*paris, *paris, 0.0), (0.0, 0.0, 0.0, 180.0, math.pi * 6371.0)]
    df = spark.createDataFrame([*rows, (None, 0.0, 0.0, 0.0, None)], "a double, b double, c double, d double, km double")
    for r in df.select("km", great_circle_km("a", "b", "c", "d").alias("found")).collect():
        assert r["found"] is r["km"] is None or abs(r["found"] - r["km"]) < 1.5


def test_costs_are_shared_out_by_distance_and_unknown_places_reported(spark):
    places = spark.createDataFrame([("Aá/X", 0.0, 0.0), ("B/X", 0.0, 1.0), ("C/X", 0.0, 3.0), ("Lost/X", None, None)], "place string, latitude double, longitude double")
    day = date(2024, 3, 1)
    legs = [("00001", day, day, "AA", " X", "B", "X"), ("00001", day, day, "B", "X", "C ", "x"), ("00002", day, day, "aá", "X", "B", "X"), ("00002", day, day, "B", "X", "Lost", "X"), ("00003", day, day, "B", None, "B", "X")]
    found = routes.route_distance_costs(spark.createDataFrame([trip(1, 300), trip(2, 500), trip(3, 9)], TRIPS), spark.createDataFrame(legs, LEGS), places)
    by_end = {(r["origin"].upper(), r["destination"].upper()): r for r in found.collect()}
    known, unknown = by_end["AA/X", "B/X"], by_end["B/X", "LOST/X"]
    assert len(by_end) == 4 and known["legs"] == 2 and known["costed_legs"] == 1 and abs(known["cost"] - 100) < 0.01 and abs(known["distance_km"] - 111.2) < 0.1
    assert abs(by_end["B/X", "C/X"]["cost_per_km"] - 300 / 333.6) < 0.001
    assert unknown["distance_km"] is None and unknown["cost"] is None and unknown["legs"] == 1 and unknown["costed_legs"] == 0


def test_forecast_follows_growth_and_season(spark):
    trips, i = [], 0
    for year in range(4):
        for month in range(12):
            for _ in range(round((40 if month == 5 else 10) * 1.2**year)):
                i += 1
                trips.append(trip(i, 100, agency="Grows" if i % 2 else "GROWS ", start=date(2020 + year, month + 1, 3)))
    trips += [trip(90000, None), trip(90001, 5, start=date(2031, 1, 1)), trip(90002, 7)]
    rows = {r["agency"].strip().lower(): r for r in forecast.annual_budget_forecast(spark.createDataFrame(trips, TRIPS), 2020, 2023).collect()}
    grows = rows["grows"]
    assert grows["year"] == 2024 and abs(grows["forecast"] / (150 * 1.2**4 * 100) - 1) < 0.05
    assert abs(grows["expected"] - grows["spent"]) < abs(grows["year_before"] - grows["spent"]) / 3


def test_alerts_single_out_planted_outliers(spark):
    draw = random.Random(2)
    usual = [trip(i, round(math.exp(draw.gauss(6, 0.4)), 2), days=draw.choice([1, 2, 5]), agency=f"A{i % 3}") for i in range(3000)]
    planted = [trip(9001, 90_000, days=2, agency="A1"), trip(9002, 95_000, days=1, agency="New agency"), trip(9003, None), trip(9004, 99_000, days=400)]
    found = anomalies.cost_anomaly_alerts(spark.createDataFrame(usual + planted, TRIPS)).collect()
    assert {r["trip_id"]: r["compared_by"] for r in found} == {"09001": "agency, destination and length", "09002": "length"}


def test_double_payments_and_impossible_trips_rank_first(spark):
    trips = [trip(i, start=date(2024, 1, 1) + timedelta(i * 5), who=i % 50 + 1) for i in range(400)]
    trips += [trip(9001, who=777), trip(9002, who=777), trip(9003, who=778), trip(9004, who=778, start=date(2020, 1, 1)), trip(9005, who=779)]
    payments = [(t[0], "Ministry", f"Unit {i % 9}", "Per diem", Decimal(50 + i)) for i, t in enumerate(trips)]
    payments += [("09003", "Ministry", "Unit 1", "Fare", Decimal(70)), ("09003", "MINISTRY", "Unit 2", "fare", Decimal(70)), (None, "x", "y", "z", Decimal(1))]
    legs = [(t[0], t[8], t[9], "A", "X", "B", "X") for t in trips] + [("09005", date(2024, 3, 2), date(2024, 3, 9), "A", "X", "B", "X")]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((trips, TRIPS), (payments, PAYMENTS), (legs, LEGS))]
    found = fraud.fraud_risk_scoring(*tables).collect()
    risk = {r["trip_id"]: r["risk"] for r in found if r["subject"] == "trip"}
    assert len(risk) == len(trips) and set(sorted(risk, key=risk.get)[-4:]) == {"09001", "09002", "09003", "09005"}
    assert risk["09004"] > max(v for k, v in risk.items() if k < "09000")  # the traveler's other trip is suspicious
    assert [(r["trip_id"], r["amount"], r["copies"]) for r in found if r["subject"] == "payment"] == [("09003", 70, 2)]


def test_every_raw_value_has_one_outcome(spark, data_dir):
    raw = queries._raw(spark, os.path.join(data_dir, "odd"))
    totals = Counter()
    for r in queries.transformation_log(spark, os.path.join(data_dir, "odd")).collect():
        totals[r["table_name"], r["column_name"]] += r["n"]
    assert totals == {(s.raw_name, c): raw.of(s).count() for s in ALL for c in s.raw_columns}


def test_outcomes_of_a_few_legs_and_payments(spark):
    legs, payments = ALL[3], ALL[2]
    values = {"trip_id": " 1", "leg_no": "1a", "from_date": "01/02/2024", "to_date": " ", "per_diem_days": "x", "from_city": None}
    rows = [tuple(values.get(c, "") for c in legs.raw_columns)] * 2
    log = trace.logged_values(spark.createDataFrame(rows, legs.raw_schema()), legs)
    found = {(r["row_id"], r["column_name"]): (r["silver_value"], r["outcome"]) for r in log.collect()}
    assert len(found) == 2 * len(legs.kept) and {i for i, _ in found} == {1, 2}
    assert [found[2, c] for c in values] == [(" 1", "unchanged"), (None, "invalid"), ("2024-02-01", "converted"), (None, "blanked"), (None, "invalid"), (None, "unchanged")]
    row = tuple({"payer": " P ", "payer_unit": " ", "payment_type": None}.get(c, "") for c in payments.raw_columns)
    log = trace.logged_values(spark.createDataFrame([row], payments.raw_schema()), payments)
    assert {r["column_name"]: r["outcome"] for r in log.where(F.col("column_name").startswith("pay")).collect()} == {"payer": "trimmed", "payer_unit": "blanked", "payment_type": "unchanged"}


def test_growth_is_found_in_a_clean_series():
    ahead, growth = forecast.fit_and_extend(np.repeat(1.1 ** np.arange(4), 12) * 10)
    assert abs(growth - math.log(1.1)) < 0.02 and abs(ahead / (120 * 1.1**4) - 1) < 0.03
