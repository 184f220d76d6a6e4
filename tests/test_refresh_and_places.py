"""Hourly series, wind roses, nearest good wind, early warnings, archive corrections and records for other stores."""

import json
import random

import pytest
from pyspark.sql import functions as F
from windlytics.operators.wind_rose import compass_point
from windlytics.plans import archive, jobs
from windlytics.sinks.documents import read_daily_documents
from windlytics.sinks.records import to_records, write_records


def test_compass_points(spark):
    texts = {"0": "N", " 360 ": "N", "11": "N", "12": "NNE", "348": "NNW", "349": "N", "090": "E", "361": "unknown", "VRB": "unknown", "-10": "unknown",
             "9.0": "unknown", "": "unknown", None: "unknown", "99999999999": "unknown"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert dict(rows.select("t", compass_point(F.col("t"), F.lit(3))).collect()) == texts
    assert {r[0] for r in rows.select(compass_point(F.col("t"), F.lit(0))).collect()} == {"calm"}


def test_corrections_change_only_their_documents(spark, scratch):
    head = "WBAN,Date,Time,StationType,WindSpeed,Remarks"
    # Made-up objects: "a" loses a day and gains a reading, "b" is emptied, "c" stays, "d" is new.
    landed = {"a": ["1,20160101,0100,x,5,", "1,20160102,0100,x,6,"], "b": ["2,20160103,0100,x,7,"], "c": ["2,20160101,0100,x,8,", "1,20160104,0100,x,M,"]}
    again = {"a": "\n".join([head, "1,20160101,0100,x,5,", "1,20160101,0200,x,9,"]) + "\n", "b": "", "d": f"{head}\r\n1,20160105,0100,x,M,\r\n"}
    lines = spark.createDataFrame([(f, i, t) for f, rows in landed.items() for i, t in enumerate([head, *rows], 1)], "file_name string, line_no int, line string")
    objects = spark.createDataFrame(list(again.items()), "file_name string, content string")
    catalog = spark.createDataFrame([("1", 10.0, 20.0), ("2", 11.0, 21.0)], "wban string, lat double, lon double")
    store = f"{scratch}/daily"
    first = archive.daily.daily_documents(archive.archive.attach_coordinates(archive.archive.hourly_readings(lines), catalog))
    archive.write_daily_documents(first, store)
    changes = jobs.refresh_archive_documents(lines, objects, catalog, store)
    assert sorted(map(tuple, changes.collect())) == [
        ([20.0, 10.0], "20160101", "changed", 5, 9, 1, 2), ([20.0, 10.0], "20160102", "removed", 6, None, 1, 0),
        ([20.0, 10.0], "20160105", "added", None, None, 0, 1), ([21.0, 11.0], "20160103", "removed", 7, None, 1, 0)]
    kept = {(r["location"][0], r["date"]): r["winds"] for r in read_daily_documents(spark, store).collect()}
    assert kept == {(20.0, "20160101"): [5, 9], (21.0, "20160101"): [8], (20.0, "20160104"): [None], (20.0, "20160105"): [None]}
    files = sorted(spark.read.parquet(store).inputFiles())
    assert jobs.refresh_archive_documents(lines, objects, catalog, store).isEmpty()
    assert sorted(spark.read.parquet(store).inputFiles()) == files


def test_loading_records_again_replaces_them(spark, scratch):
    schema = "location array<double>, date string, maxWS int, winds array<int>"
    for wind in (3, None):
        write_records(to_records(spark.createDataFrame([([1.0, 2.0], "20160101", wind, [wind]), ([1.0, 2.0], "20160102", 4, [])], schema)), f"{scratch}/r", "json", compression="gzip")
        stored = spark.read.json(f"{scratch}/r").orderBy("date").collect()
        assert len(stored) == 2 and json.loads(stored[0]["body"]) == {"location": [1.0, 2.0], "date": "20160101", "maxWS": wind, "winds": [wind]}
        ids = {r["record_id"] for r in stored} if wind else ids
        assert ids == {r["record_id"] for r in stored}
