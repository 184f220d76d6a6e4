"""The remaining archive, station and catalog jobs against their reference SQL."""

import pytest

from windlytics.plans import archive, archive_sql, catalog, observations, stations
from windlytics.plans import live_sql
from tests.compare import assert_same, duck

CASES = [
    (stations.snapshot_file_layouts, archive_sql.SNAPSHOT_FILE_LAYOUTS_SQL),
    (stations.station_snapshot_rejects, archive_sql.STATION_SNAPSHOT_REJECTS_SQL),
    (stations.snapshot_month_gaps, archive_sql.SNAPSHOT_MONTH_GAPS_SQL),
    (stations.station_count, archive_sql.STATION_COUNT_SQL),
    (stations.stations_per_month, archive_sql.STATIONS_PER_MONTH_SQL),
    (stations.retired_stations, archive_sql.RETIRED_STATIONS_SQL),
    (stations.new_stations, archive_sql.NEW_STATIONS_SQL),
    (stations.station_relocations, archive_sql.STATION_RELOCATIONS_SQL),
    (stations.station_catalog_history, archive_sql.STATION_CATALOG_HISTORY_SQL),
    (stations.co_located_stations, archive_sql.CO_LOCATED_STATIONS_SQL),
    (stations.stations_without_readings, archive_sql.STATIONS_WITHOUT_READINGS_SQL),
    (archive.archive_drop_headers, archive_sql.ARCHIVE_DROP_HEADERS_SQL),
    (archive.archive_line_rejects, archive_sql.ARCHIVE_LINE_REJECTS_SQL),
    (archive.archive_object_inventory, archive_sql.ARCHIVE_OBJECT_INVENTORY_SQL),
    (archive.archive_late_rows, archive_sql.ARCHIVE_LATE_ROWS_SQL),
    (archive.wind_token_profile, archive_sql.WIND_TOKEN_PROFILE_SQL),
    (archive.daily_wind_series, archive_sql.DAILY_WIND_SERIES_SQL),
    (archive.windiest_location_days, archive_sql.WINDIEST_LOCATION_DAYS_SQL),
    (archive.unknown_station_summary, archive_sql.UNKNOWN_STATION_SUMMARY_SQL),
    (archive.archive_daily_summary_asof, archive_sql.ARCHIVE_DAILY_SUMMARY_ASOF_SQL),
    (catalog.catalog_file_read, archive_sql.CATALOG_FILE_READ_SQL),
    (catalog.catalog_vs_snapshots_diff, archive_sql.CATALOG_VS_SNAPSHOTS_DIFF_SQL),
    (catalog.archive_daily_from_catalog_file, archive_sql.ARCHIVE_DAILY_FROM_CATALOG_FILE_SQL),
    (observations.all_source_daily_summary, live_sql.ALL_SOURCE_DAILY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_tables, job, sql):
    assert_same(job(spark, medium_tables), duck(medium_tables), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), duck(odd_tables), sql)
