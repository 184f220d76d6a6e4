"""Jobs over the exported observation index (``observation_hits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.operators import archive, daily, observations, scoring, stations
from windlytics.plans import jobs
from windlytics.session import new_work_path
from windlytics.sinks.documents import read_daily_documents
from windlytics.sources.tables import HOURLY_LINES, OBSERVATION_HITS, STATION_LINES, read_table


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBSERVATION_HITS)


def observation_doc_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported index as typed observations, one per document id."""
    return observations.scan_documents(_hits(spark, tables_dir))


def duplicate_observation_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored more than once under different ids."""
    return observations.duplicate_documents(_hits(spark, tables_dir))


def observation_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations rolled up into a store of daily documents, read back."""
    written = jobs.compact_observations(spark, tables_dir, new_work_path(spark, "compaction"))
    return read_daily_documents(spark, written["daily"])


def stored_observation_stoke(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding ten-minute stoke scores of the stored documents by their own date and time."""
    obs = observations.with_instant(observations.scan_documents(_hits(spark, tables_dir)))
    return scoring.sliding_stoke(obs, "event_time")


def all_source_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily documents combining archive readings and stored live observations.

    Archive times (``HHmm``) are extended to ``HHmmss`` so both sources sort together.
    """
    lines = read_table(spark, tables_dir, STATION_LINES)
    readings = archive.hourly_readings(read_table(spark, tables_dir, HOURLY_LINES))
    located = daily.keep_dated(archive.attach_coordinates(readings, stations.build_catalog(lines)))
    from_archive = located.select("lon", "lat", "date", F.concat("time", F.lit("00")).alias("time"),
                                  F.col("wind").cast("int").alias("wind"))
    docs = daily.keep_dated(observations.scan_documents(_hits(spark, tables_dir)))
    from_index = docs.select("lon", "lat", "date", "time", F.col("wind").cast("int").alias("wind"))
    return daily.daily_documents(from_archive.unionByName(from_index), precombine=True)
