"""Jobs over the legacy JSON catalog files (``catalog_files``) and the catalog written out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.operators import catalog, stations
from windlytics.plans import jobs
from windlytics.session import new_work_path
from windlytics.sinks.catalog import write_catalog
from windlytics.sinks.documents import read_daily_documents
from windlytics.sources.tables import CATALOG_FILES, STATION_LINES, read_table


def catalog_file_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy JSON catalog files as station rows."""
    return catalog.read_catalog_entries(read_table(spark, tables_dir, CATALOG_FILES))


def catalog_vs_snapshots_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the newest legacy catalog file and the snapshot merge."""
    newest = catalog.newest_catalog(read_table(spark, tables_dir, CATALOG_FILES))
    built = stations.build_catalog(read_table(spark, tables_dir, STATION_LINES))
    return catalog.compare_catalogs(newest, built)


def archive_daily_from_catalog_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily archive documents located with the newest legacy catalog file."""
    written = jobs.roll_up_archive_by_catalog_file(spark, tables_dir, new_work_path(spark, "archive-by-file"))
    return read_daily_documents(spark, written["daily"])


def catalog_json_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the built catalog as one JSON object file plus a Parquet working copy.

    Returns the written text as ``catalog`` with ``n_stations``, the number of its keys.
    """
    work = new_work_path(spark, "catalog")
    built = stations.build_catalog(read_table(spark, tables_dir, STATION_LINES))
    write_catalog(built, f"{work}/json", f"{work}/parquet")
    text = spark.read.option("wholetext", "true").text(f"{work}/json")
    keys = F.map_keys(F.from_json("value", "map<string, array<double>>"))
    return text.select(F.col("value").alias("catalog"), F.size(keys).cast("bigint").alias("n_stations"))
