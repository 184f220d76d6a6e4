"""Sources read straight from files, and the batch jobs that write their results."""

import json
import os

from pyspark.sql import functions as F

from windlytics.operators import archive, observations
from windlytics.plans import archive as archive_jobs
from windlytics.plans import jobs, observations as observation_jobs, stations
from windlytics.sinks.documents import read_daily_documents
from windlytics.sources.index import read_hits
from windlytics.sources.tables import read_table
from windlytics.sources.text import scan_small_text_files, scan_text_lines
from windlytics.sources.topic import read_topic
from tests.compare import normalise, spark_rows


def test_text_scan_numbers_lines_across_splits(spark, scratch):
    # Made-up archive objects for the test, with CRLF ends and an empty line.
    files = {
        "a_hourly.txt": ["WBAN,Date,Time,StationType,WindSpeed,WindDirection"]
        + [f"00102,20170101,{h:02d}53,11,{h},180\r" for h in range(24)] * 40,
        "b_hourly.txt": ["Wban Number, YearMonthDay, Time, Wind Speed (kt), Station Type, Wind Direction", "",
                         "00109,20070601,0015,5.0,AO2,090"],
    }
    folder = os.path.join(scratch, "objects")
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = scan_text_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 2
        rows = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted((name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines))
    assert rows == want
    assert archive.hourly_readings(got).count() == 24 * 40 + 1


def test_catalog_files_from_storage(spark, scratch):
    folder = os.path.join(scratch, "catalogs")
    os.makedirs(folder)
    with open(os.path.join(folder, "all_stations_20170101.json"), "w") as fh:
        # A made-up catalog file for the test, with an extra and a missing coordinate.
        json.dump({"00102": [34.09972, -93.06583], "00108": [61.85, -165.567, 3.0], "00109": [None, None]}, fh)
    from windlytics.operators.catalog import read_catalog_entries
    rows = {r.wban: (r.lat, r.lon) for r in read_catalog_entries(scan_small_text_files(spark, folder)).collect()}
    assert rows == {"00102": (34.09972, -93.06583), "00108": (61.85, -165.567), "00109": (None, None)}


def test_exported_hits_from_json(spark, small_tables, scratch):
    hits = read_table(spark, small_tables, "observation_hits")
    path = os.path.join(scratch, "hits")
    hits.write.json(path)
    again = read_hits(spark, path)
    a = normalise(spark_rows(observations.scan_documents(hits)))
    b = normalise(spark_rows(observations.scan_documents(again)))
    assert a == b


def test_station_catalog_job(spark, small_tables, scratch):
    out = os.path.join(scratch, "catalog")
    summary = jobs.build_station_catalog(spark, small_tables, out)
    built = stations.station_catalog_build(spark, small_tables)
    assert summary["n_stations"] == built.count()
    assert summary["missing_months"] == sorted(r.month for r in stations.snapshot_month_gaps(spark, small_tables).collect())
    text = spark.read.text(os.path.join(out, "catalog_json")).collect()
    assert len(text) == 1 and len(json.loads(text[0].value)) == summary["n_stations"]
    assert len([f for f in os.listdir(os.path.join(out, "catalog_json")) if f.startswith("part-")]) == 1


def test_archive_job_is_rerunnable(spark, small_tables, scratch):
    out = os.path.join(scratch, "archive")
    jobs.roll_up_archive(spark, small_tables, out)
    jobs.roll_up_archive(spark, small_tables, out)
    got = normalise(spark_rows(read_daily_documents(spark, f"{out}/daily")))
    assert got == normalise(spark_rows(archive_jobs.archive_daily_summary(spark, small_tables)))
    assert spark.read.parquet(f"{out}/line_rejects").count() == archive_jobs.archive_line_rejects(spark, small_tables).count()


def test_compaction_job_keeps_input(spark, small_tables, scratch):
    out = os.path.join(scratch, "compacted")
    before = read_table(spark, small_tables, "observation_hits").count()
    jobs.compact_observations(spark, small_tables, out)
    jobs.compact_observations(spark, small_tables, out)
    got = normalise(spark_rows(read_daily_documents(spark, f"{out}/daily")))
    assert got == normalise(spark_rows(observation_jobs.observation_compaction(spark, small_tables)))
    assert read_table(spark, small_tables, "observation_hits").count() == before


def test_published_messages_parse_back(spark, small_tables, scratch):
    out = os.path.join(scratch, "api")
    summary = jobs.publish_api_winds(spark, small_tables, out)
    topic = read_topic(spark, summary["topic"])
    from windlytics.operators import messages
    parsed = messages.parse_messages(topic)
    assert parsed.count() == summary["n_messages"]
    assert messages.message_rejects(topic).count() == 0
    assert topic.filter(F.col("topic") == "wind_obs").count() == summary["n_messages"]


def test_publishing_again_adds_only_new_messages(spark, scratch):
    from windlytics.sinks.topic import publish_messages
    path = os.path.join(scratch, "topic")
    ddl = "response_id bigint, value string"
    publish_messages(spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], ddl), path)
    for _ in range(2):
        publish_messages(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], ddl), path)
    rows = read_topic(spark, path).select("offset", "value").collect()
    assert sorted(r.value for r in rows) == ["a", "a", "b", "c"]
    assert len({r.offset for r in rows}) == 4


def test_archive_job_over_text_objects_equals_the_table_job(spark, small_tables, scratch):
    def write_text_files(table, folder):
        os.makedirs(folder)
        rows = read_table(spark, small_tables, table).orderBy("file_name", "line_no").collect()
        by_file = {}
        for r in rows:
            by_file.setdefault(r.file_name, []).append(r.line)
        for name, lines in by_file.items():
            with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
                fh.write("\n".join(lines) + "\n")

    write_text_files("hourly_lines", os.path.join(scratch, "hourly"))
    write_text_files("station_lines", os.path.join(scratch, "stations"))
    out = os.path.join(scratch, "out")
    jobs.roll_up_archive_objects(spark, os.path.join(scratch, "hourly"), os.path.join(scratch, "stations"), out)
    got = normalise(spark_rows(read_daily_documents(spark, f"{out}/daily")))
    assert got == normalise(spark_rows(archive_jobs.archive_daily_summary(spark, small_tables)))
    rejects = spark.read.parquet(f"{out}/line_rejects")
    assert normalise(spark_rows(rejects)) == normalise(spark_rows(archive_jobs.archive_line_rejects(spark, small_tables)))


def test_strict_catalog_build_fails_on_missing_months(spark, small_tables, scratch):
    import pytest
    if not stations.snapshot_month_gaps(spark, small_tables).take(1):
        pytest.skip("no month is missing in this table set")
    with pytest.raises(ValueError, match="missing for months"):
        jobs.build_station_catalog(spark, small_tables, os.path.join(scratch, "strict"), strict=True)
