"""Daily wind documents: one per location and day, peak wind plus the day's series.

A document is ``location = [lon, lat], date, maxWS, times, winds``; ``times`` and ``winds``
list every reading position by position, ordered by ``(time, wind)`` with a null wind first,
repeats kept. The key is the coordinates, so co-located stations share a document.

The series is gathered as ``(time, wind)`` structs so that null winds keep their place. When
the input is known to repeat readings exactly (load-test bursts, re-indexed documents),
``precombine=True`` first counts identical ``(location, date, time, wind)`` readings on the
map side and ships one counted struct per distinct reading; the series is expanded back to
full length only in the final row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["location", "date", "maxWS", "times", "winds"]
DAILY_KEY = ["lon", "lat", "date"]


def _shape(grouped: DataFrame) -> DataFrame:
    return grouped.select(F.array("lon", "lat").alias("location"), "date",
                          F.col("maxWS").cast("int").alias("maxWS"), "times", "winds")


def daily_series_columns(readings: DataFrame, precombine: bool = False) -> DataFrame:
    """``lon, lat, date, maxWS, times, winds`` per location-day of ``readings``.

    ``readings`` needs ``lon, lat, date, time, wind``.
    """
    r = readings.select("lon", "lat", "date", "time", F.col("wind").cast("int").alias("wind"))
    if not precombine:
        grouped = (r.groupBy(*DAILY_KEY)
                   .agg(F.max("wind").alias("maxWS"),
                        F.sort_array(F.collect_list(F.struct("time", "wind"))).alias("s")))
        return grouped.select(*DAILY_KEY, "maxWS",
                              F.col("s.time").alias("times"), F.col("s.wind").alias("winds"))
    counted = r.groupBy(*DAILY_KEY, "time", "wind").agg(F.count("*").alias("c"))
    grouped = (counted.groupBy(*DAILY_KEY)
               .agg(F.max("wind").alias("maxWS"),
                    F.sort_array(F.collect_list(F.struct("time", "wind", "c"))).alias("s")))
    times = F.flatten(F.transform("s", lambda x: F.array_repeat(x["time"], x["c"].cast("int"))))
    winds = F.flatten(F.transform("s", lambda x: F.array_repeat(x["wind"], x["c"].cast("int"))))
    return grouped.select(*DAILY_KEY, "maxWS", times.alias("times"), winds.alias("winds"))


def daily_documents(readings: DataFrame, precombine: bool = False) -> DataFrame:
    """Daily documents ``location, date, maxWS, times, winds`` of located readings."""
    return _shape(daily_series_columns(readings, precombine))


def keep_dated(readings: DataFrame) -> DataFrame:
    """Readings whose date text is longer than five characters (no calendar check)."""
    return readings.filter(F.length("date") > 5)


def documents_to_readings(docs: DataFrame) -> DataFrame:
    """The readings behind stored documents: ``lon, lat, date, time, wind``, one per position."""
    pairs = F.arrays_zip(F.col("times").alias("time"), F.col("winds").alias("wind"))
    return docs.select(F.col("location")[0].alias("lon"), F.col("location")[1].alias("lat"), "date",
                       F.explode(pairs).alias("p")).select("lon", "lat", "date", "p.time", "p.wind")


def daily_max(readings: DataFrame) -> DataFrame:
    """Per location-day: largest non-null wind, all readings and non-null winds."""
    return (readings.groupBy(*DAILY_KEY)
            .agg(F.max("wind").alias("maxWS"), F.count("*").alias("n_readings"),
                 F.count("wind").alias("n_winds")))


def monthly_rollup(readings: DataFrame) -> DataFrame:
    """Per location-month, from the daily documents of ``readings``.

    ``n_days`` documents, ``max_wind`` and ``mean_daily_max`` over non-null daily peaks and
    ``n_readings`` the total series length. Computed from the daily peaks and counts alone:
    the series themselves are never built.
    """
    days = readings.groupBy(*DAILY_KEY).agg(F.max("wind").alias("maxWS"), F.count("*").alias("n"))
    return (days.withColumn("month", F.substring("date", 1, 6))
            .groupBy("lon", "lat", "month")
            .agg(F.count("*").alias("n_days"), F.max("maxWS").cast("int").alias("max_wind"),
                 F.avg("maxWS").alias("mean_daily_max"), F.sum("n").alias("n_readings")))
