"""Stored observation documents, as exported from the observation index.

Hits with the same ``_id`` are one document (exports may repeat a hit). ``location`` is
``[lon, lat]`` as text; documents without two parseable coordinates are left out. Documents
stored twice under different ids (an indexer rerun) count as two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlytics.functions import decimal_or_null, instant_from_text


def distinct_documents(hits: DataFrame) -> DataFrame:
    """One row per ``_id`` (hits sharing an ``_id`` are copies)."""
    return hits.dropDuplicates(["_id"])


def scan_documents(hits: DataFrame) -> DataFrame:
    """Typed observations ``_id, lon, lat, date, time, wind`` of the distinct documents."""
    docs = distinct_documents(hits).select("_id", "_source.*")
    lon = decimal_or_null(F.get("location", 0))
    lat = decimal_or_null(F.get("location", 1))
    typed = docs.select("_id", lon.alias("lon"), lat.alias("lat"), "date", "time", "wind")
    return typed.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def with_instant(obs: DataFrame) -> DataFrame:
    """Documents whose date and time form a real UTC instant, with it as ``event_time``."""
    return (obs.withColumn("event_time", instant_from_text("date", "time"))
            .filter(F.col("event_time").isNotNull()))


def duplicate_documents(hits: DataFrame) -> DataFrame:
    """Stored contents held by two or more distinct ids, with the id count.

    Grouping by the whole content (null equal to null) with a distinct count of ids: the
    distinct aggregation spreads a large group of identical documents over many tasks.
    """
    src = hits.select("_id", "_source.location", "_source.date", "_source.time", "_source.wind")
    g = src.groupBy("location", "date", "time", "wind").agg(F.count_distinct("_id").alias("n_ids"))
    return g.filter(F.col("n_ids") >= 2)
