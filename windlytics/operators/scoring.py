"""Wind statistics and the stoke score, per location and per sliding window.

Statistics are plain two-phase aggregates (count, sum, mean, sample deviation): partial
aggregation happens before the shuffle and the state per group is fixed, so a location that
holds a large share of the readings costs no more than any other. The same functions serve
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlytics.functions import stoke_score
from windlytics.operators.dimensions import bounded_broadcast

SCORE_COLUMNS = ["lon", "lat", "window_start", "window_end", "n", "mean_wind", "sd_wind", "stoke"]


def wind_moments(wind: Column | str = "wind") -> list[Column]:
    """Count of non-null winds, sum, mean and sample standard deviation."""
    w = F.col(wind) if isinstance(wind, str) else wind
    return [F.count(w).alias("n"), F.sum(w).alias("sum_wind"), F.avg(w).alias("mean_wind"),
            F.stddev_samp(w).alias("sd_wind")]


def wind_stats(obs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, n, sum_wind, mean_wind, sd_wind``: null mean with no winds, null sd below two."""
    return obs.groupBy(*keys).agg(*wind_moments())


def with_stoke(stats: DataFrame) -> DataFrame:
    return stats.withColumn("stoke", stoke_score(F.col("mean_wind"), F.col("sd_wind")))


def sliding_windows(ts: str, length_s: int, slide_s: int) -> Column:
    """Epoch-aligned windows ``[s, s + length)`` with ``s`` a multiple of ``slide``."""
    return F.window(ts, f"{length_s} seconds", f"{slide_s} seconds")


def sliding_wind_stats(obs: DataFrame, ts: str, keys: list[str], length_s: int = 600,
                       slide_s: int = 300) -> DataFrame:
    """Wind statistics per window and key; each reading falls in ``length / slide`` windows."""
    g = obs.groupBy(sliding_windows(ts, length_s, slide_s).alias("window"), *keys).agg(*wind_moments())
    return g.select(*keys, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "n", "sum_wind", "mean_wind", "sd_wind")


def sliding_stoke(obs: DataFrame, ts: str, keys: list[str] | None = None, length_s: int = 600,
                  slide_s: int = 300) -> DataFrame:
    """Stoke score per window and location: the main scoring query, batch or stream."""
    keys = keys or ["lon", "lat"]
    stats = sliding_wind_stats(obs, ts, keys, length_s, slide_s)
    return with_stoke(stats).select(*keys, "window_start", "window_end", "n", "mean_wind", "sd_wind", "stoke")


def sliding_wind_sum(obs: DataFrame, ts: str, keys: list[str], length_s: int, slide_s: int) -> DataFrame:
    """Rolling wind sum: ``n`` non-null winds and ``sum_wind`` per window (and keys)."""
    g = (obs.groupBy(sliding_windows(ts, length_s, slide_s).alias("window"), *keys)
         .agg(F.count("wind").alias("n"), F.sum("wind").alias("sum_wind")))
    return g.select(*keys, F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "n", "sum_wind")


def min_sample_scores(obs: DataFrame, keys: list[str], min_n: int = 3) -> DataFrame:
    """Scores of groups with at least ``min_n`` winds; smaller groups are left out."""
    stats = wind_stats(obs, keys).filter(F.col("n") >= min_n)
    return with_stoke(stats).select(*keys, "n", "mean_wind", "sd_wind", "stoke")


def squared_deviations(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Each non-null reading with its group's mean and count and ``(wind - mean)^2``.

    The group statistics are aggregated first (partial aggregation, so a hot key is cheap)
    and joined back as a bounded broadcast, instead of a window over each group.
    """
    winds = obs.filter(F.col("wind").isNotNull())
    stats = bounded_broadcast(wind_stats(winds, keys).select(*keys, "mean_wind", "n"))
    joined = winds.join(stats, keys)
    return joined.withColumn("sq_dev", F.pow(F.col("wind") - F.col("mean_wind"), 2))
