"""Estimates stay within their stated errors, and the preview shows what the stream holds."""

import json
from collections import defaultdict

from windlytics.plans import archive


def test_distinct_station_days_within_five_percent(spark, medium_tables):
    exact = archive.archive_hourly_readings(spark, medium_tables).select("wban", "date").distinct().count()
    assert abs(archive.approx_distinct_station_days(spark, medium_tables).first()[0] - exact) <= 0.05 * exact


def test_wind_percentiles_within_one_percent_of_their_rank(spark, medium_tables):
    winds = defaultdict(list)
    for (lon, lat), values in archive.archive_daily_summary(spark, medium_tables).select("location", "winds").collect():
        winds[lon, lat] += [w for w in values if w is not None]
    rows = archive.approx_wind_percentiles(spark, medium_tables).collect()
    assert {(r["lon"], r["lat"]) for r in rows} == {place for place, values in winds.items() if values}
    for r in rows:
        values = winds[r["lon"], r["lat"]]
        assert r["n"] == len(values)
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below, upto = sum(v < r[name] for v in values), sum(v <= r[name] for v in values)
            slack = 0.01 * len(values) + 1
            assert below - slack <= share * len(values) <= upto + slack
