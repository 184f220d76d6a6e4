"""Forecasts of a place's peak wind for a day from the days before it.

Each day is described by what was known the evening before: the last peak, and the mean peaks of the
last week, the last month and all earlier days. A linear model of these is fitted by least
squares from sums that Spark adds up in one pass.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["last_wind", "week_mean", "month_mean", "earlier_mean"]


def with_past_peaks(days: DataFrame) -> DataFrame:
    """``days`` (``lon, lat, date, max_wind``) with :data:`FEATURES` from the place's earlier days, null without any."""
    place = Window.partitionBy("lon", "lat").orderBy("date")
    mean = lambda rows: F.avg("max_wind").over(place.rowsBetween(rows, -1))
    return days.select("*", F.lag("max_wind").over(place).alias("last_wind"), mean(-7).alias("week_mean"), mean(-30).alias("month_mean"),
                       mean(Window.unboundedPreceding).alias("earlier_mean"))


def fit_peaks(days: DataFrame) -> list[float]:
    """Weights of 1 and of :data:`FEATURES` for ``max_wind``; those of the last peak alone when ``days`` is empty."""
    columns = [F.lit(1.0), *[F.col(name).cast("double") for name in FEATURES], F.col("max_wind").cast("double")]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = days.where("last_wind is not null").agg(*[F.sum(columns[i] * columns[j]) for i, j in pairs]).first()
    if sums[0] is None:
        return [0.0, 1.0] + [0.0] * (len(FEATURES) - 1)
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = value
    return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0].tolist()


def forecast_peaks(weights: list[float]) -> Column:
    """The forecast of :func:`fit_peaks`' ``weights``, at least 0."""
    total = F.lit(weights[0])
    for weight, name in zip(weights[1:], FEATURES, strict=True):
        total += weight * F.col(name)
    return F.greatest(total, F.lit(0.0))
