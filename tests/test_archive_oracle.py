"""Archive and station jobs against their reference SQL on the landed tables."""

import pytest

from windlytics.plans import archive, archive_sql, stations
from tests.compare import assert_same, duck

CASES = [
    (stations.station_catalog_build, archive_sql.STATION_CATALOG_BUILD_SQL),
    (stations.station_snapshot_parse, archive_sql.STATION_SNAPSHOT_PARSE_SQL),
    (stations.snapshot_last_line_wins, archive_sql.SNAPSHOT_LAST_LINE_WINS_SQL),
    (archive.archive_file_layouts, archive_sql.ARCHIVE_FILE_LAYOUTS_SQL),
    (archive.archive_hourly_readings, archive_sql.ARCHIVE_HOURLY_READINGS_SQL),
    (archive.archive_known_station_readings, archive_sql.ARCHIVE_KNOWN_STATION_READINGS_SQL),
    (archive.archive_unknown_station_readings, archive_sql.ARCHIVE_UNKNOWN_STATION_READINGS_SQL),
    (archive.archive_daily_summary, archive_sql.ARCHIVE_DAILY_SUMMARY_SQL),
    (archive.daily_max_wind, archive_sql.DAILY_MAX_WIND_SQL),
    (archive.archive_daily_stoke, archive_sql.ARCHIVE_DAILY_STOKE_SQL),
    (archive.monthly_wind_rollup, archive_sql.MONTHLY_WIND_ROLLUP_SQL),
    (archive.station_daily_coverage, archive_sql.STATION_DAILY_COVERAGE_SQL),
    (archive.archive_duplicate_readings, archive_sql.ARCHIVE_DUPLICATE_READINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_tables, job, sql):
    assert_same(job(spark, medium_tables), duck(medium_tables), sql)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), duck(odd_tables), sql)
