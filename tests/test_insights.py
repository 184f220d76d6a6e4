"""Neighbours, sites, forecasts, live days in history, and the checks of text objects and of the topic."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from windlytics.functions import decimal_or_null
from windlytics.operators import archive, forecast, messages
from windlytics.operators.sites import station_sites
from windlytics.plans import archive as archive_jobs
from windlytics.plans import archive_sql
from windlytics.sinks.documents import read_daily_documents, write_daily_documents


def test_sites_join_through_long_chains(spark):
    rng = random.Random(2)
    rows = [(f"{i:03}", float(i // 2), 1.0) for i in range(1, 60)] + [(f"{i + 1:03}", float(i // 2), 1.0) for i in range(1, 59)]
    rows += [(f"{rng.randint(100, 180)}", float(rng.randint(100, 160)), 2.0) for _ in range(90)] + [("alone", 0.5, 0.5)] * 3
    site = {wban: wban for wban, *_ in rows}
    for _ in rows:
        for wban, *place in rows:
            low = min(site[w] for w, *p in rows if p == place)
            site[wban] = min(site[wban], low)
        if all(site[a] == site[b] for a, *p in rows for b, *q in rows if p == q):
            break
    group = lambda s: [r for r in rows if site[r[0]] == s]
    want = [(w, s, len({r[0] for r in group(s)}), len({r[1:] for r in group(s)})) for w, s in site.items()]
    rng.shuffle(rows)
    assert sorted(map(tuple, station_sites(spark.createDataFrame(rows, "wban string, lat double, lon double")).collect())) == sorted(want)


def test_forecast_sees_no_later_day(spark):
    days = [(1.0, 2.0, f"201601{d:02}", d * d % 17) for d in range(1, 29)]
    schema = "lon double, lat double, date string, max_wind int"
    full = {r["date"]: r for r in forecast.with_past_peaks(spark.createDataFrame(days, schema)).collect()}
    changed = days[:10] + [(*d[:3], 99) for d in days[10:]]
    for r in forecast.with_past_peaks(spark.createDataFrame(changed, schema)).collect():
        if r["date"] <= days[10][2]:
            assert [r[f] for f in forecast.FEATURES] == [full[r["date"]][f] for f in forecast.FEATURES]
    assert forecast.fit_peaks(spark.createDataFrame([], schema + ", last_wind int, week_mean double, month_mean double, earlier_mean double"))[1] == 1


def test_rerun_leaves_no_document_of_a_covered_date(spark, scratch):
    schema = "location array<double>, date string, maxWS int, times array<string>, winds array<int>"
    doc = lambda lon, date: ([lon, 1.0], date, 3, ["0100"], [3])
    docs = lambda *rows: spark.createDataFrame(rows, schema)
    dates = lambda *d: spark.createDataFrame([(x,) for x in d], "date string")
    write_daily_documents(docs(doc(1.0, "20160101"), doc(2.0, "20160101"), doc(1.0, "20160102"), doc(1.0, "20160103")), f"{scratch}/daily")
    for _ in range(2):
        write_daily_documents(docs(doc(9.0, "20160101")), f"{scratch}/daily", dates("20160101", "20160102", "20160102"))
        kept = sorted((r["location"][0], r["date"]) for r in read_daily_documents(spark, f"{scratch}/daily").collect())
        assert kept == [(1.0, "20160103"), (9.0, "20160101")]


def test_store_after_reruns_equals_the_summary(spark, small_tables):
    got = archive_jobs.daily_document_store_rerun(spark, small_tables)
    assert_same(got, duck(small_tables), archive_sql.ARCHIVE_DAILY_SUMMARY_SQL)


def test_lines_of_text_objects(spark):
    texts = [("a", "h\r\nx\n\n y"), ("b", "h\n"), ("c", ""), ("d", "\n\n"), ("e", "one")]
    got = archive.object_lines(spark.createDataFrame(texts, "file_name string, content string")).collect()
    assert sorted(map(tuple, got)) == [("a", 1, "h\r"), ("a", 2, "x"), ("a", 3, ""), ("a", 4, " y"), ("b", 1, "h"), ("d", 1, ""), ("d", 2, ""), ("e", 1, "one")]
    bad = archive.object_lines(spark.createDataFrame([("f", "no header here\n1,2,3,4,5,6,7")], "file_name string, content string"))
    with pytest.raises(Exception, match="without a usable separator"):
        archive.hourly_readings(bad).collect()


def test_coordinates_are_plain_decimals(spark):
    values = [0.0005, -0.00012345, 0.0, -93.06583, 5e-9, 180.0, 34.1, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", messages.plain_decimal(F.col("x")).alias("text"))
    got = rows.select("x", "text", decimal_or_null("text").alias("back")).collect()
    assert [r["text"] for r in got] == ["0.0005", "-0.00012345", "0.0", "-93.06583", "0.000000005", "180.0", "34.1", None]
    assert [r["back"] for r in got] == values
