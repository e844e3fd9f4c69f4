"""Forecasts of each agency's annual travel spending, from the monthly history of its trips.

Spending is the number of trips times what a trip costs. Numbers are far steadier than costs, a few of which
are very high, so only they get a model over time: a level that grows by a constant rate, times a
factor for the calendar month. What an agency's few years don't tell reliably is drawn towards all agencies together: its
growth, the more so the noisier its months are, and its mean cost of a trip. Agencies are
fitted in parallel; one has a single row per month, however many trips it made.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viaduct.functions import fold
from viaduct.operators.grouping import folded_aggregate, rows, total

#: Yearly growth rates that are considered, as logarithms, and how far agencies' rates typically lie apart.
GROWTH = np.linspace(-0.5, 0.5, 201)
GROWTH_SPREAD = 0.08
#: An agency's month factors are drawn towards 1 as if so many even years had been seen as well.
FLAT_YEARS = 1.0
#: An agency's mean cost is drawn towards that of all agencies as if it had so many more trips at their mean.
AVERAGE_TRIPS = 300


def fit_and_extend(trips: np.ndarray, growth: float | None = None) -> tuple[float, float]:
    """The trips expected in the twelve months after a series of whole years, and the growth rate found.

    ``growth`` is the rate to draw towards; without one, the series speaks for itself.
    """
    years = trips.reshape(-1, 12)
    factor = (years.sum(axis=0) / max(years.sum() / 12, 1e-9) * len(years) + FLAT_YEARS) / (len(years) + FLAT_YEARS)
    season, time = np.tile(factor, len(years)), (np.arange(trips.size) + 0.5) / 12
    curves = np.exp(GROWTH[:, None] * time) * season
    scale = trips.sum() / curves.sum(axis=1)  # every curve has as many trips in all
    errors = ((trips - scale[:, None] * curves) ** 2 / season).sum(axis=1)  # months with more trips scatter more
    noise = max(errors.min() / max(1, trips.size - 2), 1e-9)
    penalty = 0 if growth is None else ((GROWTH - growth) / GROWTH_SPREAD) ** 2
    best = (errors / noise + penalty).argmin()
    ahead = scale[best] * np.exp(GROWTH[best] * (len(years) + (np.arange(12) + 0.5) / 12))
    return float((ahead * factor).sum()), float(GROWTH[best])


def monthly_spending(trips: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """agency, month (counted from January of the first year) and number and summed net cost of the trips that began in it."""
    month = (F.year("start_date") - first_year) * 12 + F.month("start_date") - 1
    dated = trips.where(F.year("start_date").between(first_year, last_year) & F.col("total_cost").isNotNull()).select("agency", month.alias("month"), "total_cost")
    return folded_aggregate(dated.withColumn("agency", F.trim("agency")), ["agency", "month"], [rows("trips"), total("spending", "total_cost")], folded=["agency"])


RESULT = "agency string, year int, forecast double, spent double, expected double, year_before double"


def no_forecast(spark: SparkSession) -> DataFrame:
    """The empty result of a history of less than two whole years."""
    return spark.createDataFrame([], RESULT)


def annual_budget_forecast(trips: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per agency: the spending forecast for the year after ``last_year``, and how the method would have done a year earlier.

    For that test the last year is held out: ``spent`` is what it cost, ``expected`` the forecast from the years
    before it, and ``year_before`` the forecast of those who just repeat the last known year. All years from the first to
    the last must be complete; at least two are needed. Agencies without trips in them have no row.
    """
    months = (last_year - first_year + 1) * 12
    monthly = monthly_spending(trips, first_year, last_year)

    def series(monthly: pd.DataFrame) -> np.ndarray:
        """Trips and spending, one column per month."""
        values = np.zeros((2, months))
        np.add.at(values, (slice(None), monthly["month"].to_numpy()), monthly[["trips", "spending"]].to_numpy(float).T)
        return values

    # One row per month.
    together = series(monthly.groupBy("month").agg(F.sum("trips").alias("trips"), F.sum("spending").alias("spending")).toPandas())

    def expected(own: np.ndarray, everyone: np.ndarray) -> float:
        cost = everyone[1].sum() / max(1, everyone[0].sum())
        return fit_and_extend(own[0], fit_and_extend(everyone[0])[1])[0] * (own[1].sum() + AVERAGE_TRIPS * cost) / (own[0].sum() + AVERAGE_TRIPS)

    def forecast(monthly: pd.DataFrame) -> pd.DataFrame:
        own = series(monthly)
        figures = expected(own, together), own[1, -12:].sum(), expected(own[:, :-12], together[:, :-12]), own[1, -24:-12].sum()
        return pd.DataFrame([[monthly["agency"].min(), last_year + 1, *(round(float(f), 2) for f in figures)]])

    named = monthly.withColumn("key", fold("agency"))
    return named.groupBy("key").applyInPandas(forecast, RESULT)
