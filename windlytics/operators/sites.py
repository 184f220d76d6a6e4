"""Sites: station ids that were listed at the same position, directly or through other ids.

Every id starts as its own site and takes the smallest site found at any of its positions, again and
again. Each pass also follows a site to that site's own, so a long chain of renumbered and moved
stations takes few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlytics.session import new_work_path


def _kept(df: DataFrame) -> DataFrame:
    path = new_work_path(df.sparkSession, "sites")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def station_sites(listed: DataFrame) -> DataFrame:
    """``wban, site, n_stations, n_positions`` for every id in ``listed`` (``wban, lat, lon``, repeats allowed).

    ``site`` is the smallest id of the site, which has ``n_stations`` ids at ``n_positions`` positions.
    """
    links = _kept(listed.select("wban", "lat", "lon").distinct())
    sites, changed = _kept(links.select("wban", F.col("wban").alias("site")).distinct()), True
    while changed:
        placed = links.join(sites, "wban")
        lowest = placed.groupBy("lat", "lon").agg(F.min("site").alias("low"))
        joined = links.join(lowest, ["lat", "lon"]).groupBy("wban").agg(F.min("low").alias("low"))
        onward = sites.select(F.col("wban").alias("low"), F.col("site").alias("next"))
        moved = joined.join(onward, "low").join(sites, "wban")
        moved = _kept(moved.select("wban", F.least("low", "next").alias("site"), (F.least("low", "next") < F.col("site")).alias("changed")))
        sites, changed = moved.drop("changed"), not moved.where("changed").isEmpty()
    sizes = links.join(sites, "wban").groupBy("site").agg(
        F.count_distinct("wban").alias("n_stations"), F.count_distinct("lat", "lon").alias("n_positions"))
    return sites.join(sizes, "site").select("wban", "site", "n_stations", "n_positions")
