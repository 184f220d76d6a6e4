"""Station snapshot and catalog jobs over ``station_lines`` (and ``hourly_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlytics.operators import archive, stations
from windlytics.plans import jobs
from windlytics.session import new_work_path
from windlytics.sources.tables import HOURLY_LINES, STATION_LINES, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STATION_LINES)


def snapshot_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header positions of id, latitude and longitude in each snapshot file."""
    return stations.snapshot_layouts(_lines(spark, tables_dir))


def station_snapshot_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station rows, one per accepted snapshot data line."""
    return stations.snapshot_rows(_lines(spark, tables_dir))


def station_snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot data lines that cannot become station rows, with the reason."""
    return stations.snapshot_rejects(_lines(spark, tables_dir))


def snapshot_last_line_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file and id, the id's last accepted line."""
    return stations.last_line_wins(stations.snapshot_rows(_lines(spark, tables_dir)))


def station_catalog_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged catalog of each station's latest coordinates over 2007-06..2017-01, as the
    catalog job wrote it beside its JSON file, rejected lines and missing months."""
    out = new_work_path(spark, "station-catalog")
    jobs.build_station_catalog(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/catalog")


def snapshot_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the merge range without a snapshot file."""
    return stations.month_gaps(_lines(spark, tables_dir))


def station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct station ids across the snapshot files of the merge range."""
    return stations.station_count(_lines(spark, tables_dir))


def stations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot month: data lines, accepted lines and distinct ids."""
    return stations.stations_per_month(_lines(spark, tables_dir))


def retired_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed in one snapshot and absent from the next available one."""
    return stations.retired_stations(_lines(spark, tables_dir))


def new_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids absent from one snapshot and listed in the next available one."""
    return stations.new_stations(_lines(spark, tables_dir))


def station_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate changes between consecutive months listing a station."""
    return stations.relocations(_lines(spark, tables_dir))


def station_catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity runs of each station's coordinates across snapshot months."""
    return stations.catalog_history(_lines(spark, tables_dir))


def co_located_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog coordinates shared by two or more stations."""
    return stations.co_located(stations.build_catalog(_lines(spark, tables_dir)))


def stations_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog stations with no reading anywhere in the hourly archive."""
    catalog = stations.build_catalog(_lines(spark, tables_dir))
    readings = archive.hourly_readings(read_table(spark, tables_dir, HOURLY_LINES))
    reporting = readings.select("wban").distinct()
    return catalog.join(reporting, "wban", "left_anti").select("wban", "lat", "lon")
