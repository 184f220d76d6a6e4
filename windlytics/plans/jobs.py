"""Batch jobs that write their results: the catalog build, the archive roll-up, compaction and
message publishing. Each reads a folder of landed tables and writes under ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.operators import archive, catalog, daily, observations, responses, stations
from windlytics.operators.dimensions import bounded_broadcast, stored_once
from windlytics.session import new_work_path
from windlytics.sinks.catalog import write_catalog
from windlytics.sinks.documents import compare_documents, read_daily_documents, write_daily_documents
from windlytics.sinks.topic import publish_messages
from windlytics.sources.tables import (
    API_RESPONSES, CATALOG_FILES, HOURLY_LINES, OBSERVATION_HITS, STATION_LINES, read_table)
from windlytics.sources.text import scan_text_lines


def build_station_catalog(spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = False,
                          first: str = stations.FIRST_MONTH, last: str = stations.LAST_MONTH) -> dict:
    """Merge all snapshot files of ``first..last`` in one pass and write the catalog.

    Writes ``catalog_json/`` (one JSON object file), ``catalog/`` (Parquet working copy),
    ``rejects/`` (rejected snapshot lines with reasons) and ``missing_months/``. With
    ``strict`` a month without a snapshot file fails the job. Returns the station count and
    the missing months.
    """
    lines = read_table(spark, tables_dir, STATION_LINES)
    gaps = stations.month_gaps(lines, first, last)
    missing = [r.month for r in gaps.orderBy("month").collect()]
    if strict and missing:
        raise ValueError(f"station snapshots missing for months {', '.join(missing)}")
    gaps.write.mode("overwrite").parquet(f"{out_dir}/missing_months")
    classified, path = stations.classify_snapshot_lines(lines), new_work_path(spark, "station-lines")
    classified.write.parquet(path)
    classified = spark.read.schema(classified.schema).parquet(path)
    stations.snapshot_rejects(classified).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    built = stations.build_catalog(classified, first, last)
    write_catalog(built, f"{out_dir}/catalog_json", f"{out_dir}/catalog")
    n = spark.read.parquet(f"{out_dir}/catalog").count()
    return {"n_stations": n, "missing_months": missing}


def roll_up_archive(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Turn the raw hourly archive into daily documents, partitioned by date.

    One pass over all objects; short lines go to ``line_rejects/`` and readings of stations
    missing from the catalog to ``unknown_station_readings/``. A rerun replaces all dates of the archive as a whole.
    """
    built = stations.build_catalog(read_table(spark, tables_dir, STATION_LINES))
    return _roll_up_lines(read_table(spark, tables_dir, HOURLY_LINES), built, out_dir)


def _roll_up_lines(lines: DataFrame, built: DataFrame, out_dir: str) -> dict:
    # The text is parsed once; all outputs come from the stored, typed rows.
    parsed = stored_once(archive.classify_lines(lines), "archive-lines")
    archive.short_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/line_rejects")
    readings = parsed.where("complete").select(*archive.READING_COLUMNS)
    archive.unknown_station_readings(readings, built).write.mode("overwrite").parquet(f"{out_dir}/unknown_station_readings")
    dated = daily.keep_dated(readings)
    write_daily_documents(daily.daily_documents(archive.attach_coordinates(dated, built)), f"{out_dir}/daily", dated)
    return {"daily": f"{out_dir}/daily"}


def roll_up_archive_by_catalog_file(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Turn the hourly archive into daily documents, located by the newest JSON catalog file.

    Documents are partitioned by date; a rerun replaces whole days.
    """
    newest = catalog.newest_catalog(read_table(spark, tables_dir, CATALOG_FILES))
    located_by = newest.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    dated = daily.keep_dated(archive.hourly_readings(read_table(spark, tables_dir, HOURLY_LINES)))
    write_daily_documents(daily.daily_documents(archive.attach_coordinates(dated, located_by)), f"{out_dir}/daily", dated)
    return {"daily": f"{out_dir}/daily"}


def compact_observations(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Roll the exported observation index up into daily documents in their own store.

    The index export is only read; a rerun replaces whole days.
    """
    docs = daily.keep_dated(observations.scan_documents(read_table(spark, tables_dir, OBSERVATION_HITS)))
    write_daily_documents(daily.daily_documents(docs, precombine=True), f"{out_dir}/daily")
    return {"daily": f"{out_dir}/daily"}


def publish_api_winds(spark: SparkSession, tables_dir: str, out_dir: str, kafka_options: dict | None = None) -> dict:
    """Quarantine unreadable responses and publish one wind message per readable one."""
    landed = read_table(spark, tables_dir, API_RESPONSES)
    responses.response_rejects(landed).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    msgs = responses.extract_wind_messages(landed)
    publish_messages(msgs, path=None if kafka_options else f"{out_dir}/topic", kafka_options=kafka_options)
    return {"topic": f"{out_dir}/topic", "n_messages": msgs.count()}


def roll_up_archive_objects(spark: SparkSession, archive_path: str, stations_path: str, out_dir: str) -> dict:
    """:func:`roll_up_archive` over text objects straight from storage.

    ``archive_path`` and ``stations_path`` are folders or globs of hourly objects and of
    ``YYYYMMstation.txt`` snapshot files (any Hadoop URI); lines are numbered per file by a
    distributed count, so the same operators apply.
    """
    built = stations.build_catalog(scan_text_lines(spark, stations_path))
    return _roll_up_lines(scan_text_lines(spark, archive_path), built, out_dir)


def refresh_archive_documents(landed: DataFrame, objects: DataFrame, catalog: DataFrame, store: str) -> DataFrame:
    """Bring the daily documents at ``store`` up to date after archive objects were uploaded again with corrections.

    Each of ``objects`` (``file_name, content``) takes the place of the landed object of that name, or is new.
    Only dates on which readings came or went are built anew, and only those with a changed document are
    written, so that applying the same objects again writes nothing. Returns the changed documents, see
    :func:`windlytics.sinks.documents.compare_documents`.
    """
    located = lambda lines: archive.attach_coordinates(daily.keep_dated(archive.hourly_readings(lines)), catalog)
    names = bounded_broadcast(objects.select("file_name").distinct().withColumn("replaced", F.lit(True)))
    before = located(landed).join(names, "file_name", "left")
    after = located(archive.object_lines(objects))
    reading = ["lon", "lat", "date", "time", "wind"]
    moved = (before.where("replaced").select(*reading, F.lit(-1).alias("n")).unionByName(after.select(*reading, F.lit(1).alias("n")))
             .groupBy(*reading).agg(F.sum("n").alias("n")).where("n != 0"))
    dates = bounded_broadcast(moved.select("date").distinct())
    in_force = before.where("replaced is null").select(*reading).unionByName(after.select(*reading))
    docs = stored_once(daily.daily_documents(in_force.join(dates, "date", "left_semi")), "refreshed-documents")
    stored = read_daily_documents(landed.sparkSession, store).join(dates, "date", "left_semi")
    changes = stored_once(compare_documents(stored, docs), "document-changes")
    changed_dates = changes.select("date").distinct()
    if not changes.isEmpty():
        write_daily_documents(docs.join(changed_dates, "date", "left_semi"), store, changed_dates)
    return changes
