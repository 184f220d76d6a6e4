"""Wind roses: from which compass points the wind blows at a place, and how strongly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlytics.functions import trim_white

COMPASS_POINTS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]


def compass_point(direction: Column, wind: Column) -> Column:
    """The nearest compass point of a direction text in whole degrees, ``calm`` without wind, else ``unknown``."""
    text = trim_white(direction)
    degrees = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int"))
    width = 360 / len(COMPASS_POINTS)
    point = F.get(F.array(*map(F.lit, COMPASS_POINTS)), (F.floor(degrees / width + 0.5) % len(COMPASS_POINTS)).cast("int"))
    return F.when(wind == 0, "calm").when(degrees <= 360, point).otherwise("unknown")


def monthly_wind_rose(readings: DataFrame) -> DataFrame:
    """Readings per place, calendar month and compass point with their winds and share of the place's month.

    ``readings`` need ``lon, lat, date, wind, direction_raw``; those without a wind are left out. Years count together.
    """
    winds = readings.where("wind is not null")
    rose = (winds.groupBy("lon", "lat", F.substring("date", 5, 2).alias("month"), compass_point(F.col("direction_raw"), F.col("wind")).alias("direction"))
            .agg(F.count("*").alias("n"), F.avg("wind").alias("mean_wind"), F.max("wind").alias("max_wind")))
    return rose.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lon", "lat", "month")))
