"""Hourly archive jobs over ``hourly_lines`` and the station catalog.

The flagship is :func:`archive_daily_summary`: the raw archive in one pass, bound per object,
headers and short lines removed, located through the catalog (a bounded broadcast) and rolled
up to daily documents with one shuffle of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlytics.functions import clean_wind, instant_from_text
from windlytics.operators import archive, daily, hourly, stations
from windlytics.operators.dimensions import bounded_broadcast
from windlytics.operators.scoring import wind_moments, with_stoke
from windlytics.operators.wind_rose import monthly_wind_rose
from windlytics.plans import jobs
from windlytics.session import new_work_path
from windlytics.sinks.documents import merge_daily_documents, read_daily_documents, read_documents, write_daily_documents
from windlytics.sources.tables import HOURLY_LINES, STATION_LINES, TEXT_OBJECTS, read_table

EIGHT_DIGITS = r"^[0-9]{8}$"


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOURLY_LINES)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.build_catalog(read_table(spark, tables_dir, STATION_LINES))


def _archive_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly archive's text objects, without the station snapshots stored beside them."""
    return read_table(spark, tables_dir, TEXT_OBJECTS).where(~F.col("file_name").rlike(stations.SNAPSHOT_FILE))


def located_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive readings of catalog stations with the catalog's coordinates."""
    readings = archive.hourly_readings(_hourly(spark, tables_dir))
    return archive.attach_coordinates(readings, _catalog(spark, tables_dir))


def archive_file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separator and column positions of each archive object's header."""
    return archive.archive_layouts(_hourly(spark, tables_dir)).select(*archive.LAYOUT_COLUMNS)


def archive_drop_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive without its header lines, wherever they occur."""
    return archive.drop_header_lines(_hourly(spark, tables_dir)).select("file_name", "line_no", "line")


def archive_hourly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every archive data line, bound by its own object's header."""
    return archive.hourly_readings(_hourly(spark, tables_dir)).select(*archive.READING_COLUMNS)


def archive_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive data lines too short to reach the needed fields."""
    return archive.line_rejects(_hourly(spark, tables_dir))


def archive_object_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object: headers, readings, rejects and CRLF line ends."""
    return archive.object_inventory(_hourly(spark, tables_dir))


def archive_known_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of catalog stations with the catalog's newest coordinates."""
    return located_readings(spark, tables_dir).select(*archive.READING_COLUMNS, "lat", "lon")


def archive_unknown_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose station id is not in the catalog."""
    readings = archive.hourly_readings(_hourly(spark, tables_dir))
    return archive.unknown_station_readings(readings, _catalog(spark, tables_dir)).select(*archive.READING_COLUMNS)


def archive_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily wind documents per location and day from the raw archive (the flagship job)."""
    return daily.daily_documents(daily.keep_dated(located_readings(spark, tables_dir)))


def daily_wind_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned time and wind series per location-day, every date text included."""
    docs = daily.daily_documents(located_readings(spark, tables_dir))
    return docs.select("location", "date", "times", "winds")


def daily_max_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak wind and reading counts per location-day, every date text included."""
    return daily.daily_max(located_readings(spark, tables_dir))


def archive_daily_stoke(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stoke score of each location-day of the archive."""
    r = daily.keep_dated(located_readings(spark, tables_dir))
    stats = r.groupBy(*daily.DAILY_KEY).agg(*wind_moments())
    return with_stoke(stats).select(*daily.DAILY_KEY, "n", "mean_wind", "sd_wind", "stoke")


def monthly_wind_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily documents rolled up to months per location."""
    return daily.monthly_rollup(daily.keep_dated(located_readings(spark, tables_dir)))


def windiest_location_days(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` location-days with the highest peak wind, ranked.

    Ties are broken by longitude, latitude and date. The peak is computed without building
    the series, and the top-k runs as a per-partition top-k followed by a merge.
    """
    days = daily.daily_max(daily.keep_dated(located_readings(spark, tables_dir)))
    order = [F.col("maxWS").desc(), F.col("lon").asc(), F.col("lat").asc(), F.col("date").asc()]
    best = days.filter(F.col("maxWS").isNotNull()).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", F.array("lon", "lat").alias("location"), "date",
                         F.col("maxWS").cast("int").alias("maxWS"))


def archive_daily_summary_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily documents where each reading takes the coordinates in force in its own month.

    They are those of the latest snapshot month that lists the station and isn't after the reading's
    month (the first six characters of its date). A station's moves are one short array, in which each
    reading looks up its own month.
    """
    history = stations.catalog_history(read_table(spark, tables_dir, STATION_LINES))
    moves = history.groupBy("wban").agg(F.sort_array(F.collect_list(F.struct("first_month", "lat", "lon"))).alias("moves"))
    readings = daily.keep_dated(archive.hourly_readings(_hourly(spark, tables_dir)))
    so_far = F.filter("moves", lambda move: move["first_month"] <= F.substring("date", 1, 6))
    located = (readings.join(bounded_broadcast(moves), "wban").withColumn("place", F.get(so_far, F.size(so_far) - 1))
               .where("place is not null").select("date", "time", "wind", "place.lat", "place.lon"))
    return daily.daily_documents(located)


def archive_text_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's readings from its raw text objects, each compared with that of the landed line table."""
    objects = _archive_objects(spark, tables_dir)
    return archive.compare_readings(archive.hourly_readings(archive.object_lines(objects)), archive.hourly_readings(_hourly(spark, tables_dir)))


def daily_document_store_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily document store after runs with an old and with the rebuilt catalog, the second one repeated.

    Each run replaces all dates of the archive, so nothing of the first one is left.
    """
    out = new_work_path(spark, "daily-documents")
    jobs.roll_up_archive_by_catalog_file(spark, tables_dir, out)
    jobs.roll_up_archive(spark, tables_dir, out)
    return read_daily_documents(spark, jobs.roll_up_archive(spark, tables_dir, out)["daily"])


def corrected_archive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days of the daily document store that change when archive objects are uploaded again with corrections."""
    store = new_work_path(spark, "daily-documents")
    write_daily_documents(archive_daily_summary(spark, tables_dir), store)
    return jobs.refresh_archive_documents(_hourly(spark, tables_dir), _archive_objects(spark, tables_dir), _catalog(spark, tables_dir), store)


def gap_free_hourly_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A regular hourly wind series per place, gaps of up to six hours filled."""
    readings = located_readings(spark, tables_dir)
    at = F.when(F.col("time").rlike("^[0-9]{4}$"), instant_from_text("date", F.concat("time", F.lit("00"))))
    return hourly.fill_short_gaps(hourly.hourly_means(readings.withColumn("at", at), "at"))


def seasonal_wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From which directions the wind blows at each place in each calendar month, how often and how strongly."""
    readings = archive.hourly_readings(_hourly(spark, tables_dir), keep_direction=True).where(F.col("date").rlike(EIGHT_DIGITS))
    return monthly_wind_rose(archive.attach_coordinates(readings, _catalog(spark, tables_dir)))


def archive_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-times reported more than once, with all their winds in ascending order.

    Identical readings are counted on the map side first, so a station-time repeated many
    times ships one counted row per distinct wind; the full list is built only in the result.
    """
    r = archive.hourly_readings(_hourly(spark, tables_dir))
    counted = r.groupBy("wban", "date", "time", "wind").agg(F.count("*").alias("c"))
    g = (counted.groupBy("wban", "date", "time")
         .agg(F.sum("c").alias("n_rows"), F.sort_array(F.collect_list(F.struct("wind", "c"))).alias("w")))
    winds = F.flatten(F.transform("w", lambda x: F.array_repeat(x["wind"], x["c"].cast("int"))))
    return g.filter(F.col("n_rows") >= 2).select("wban", "date", "time", "n_rows", winds.alias("winds"))


def archive_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings filed in an object of another month than their date."""
    r = archive.hourly_readings(_hourly(spark, tables_dir)).filter(F.col("date").rlike(EIGHT_DIGITS))
    r = r.withColumn("file_month", F.substring("file_name", 1, 6))
    return (r.filter(F.substring("date", 1, 6) != F.col("file_month"))
            .select("file_name", "line_no", "wban", "date", "file_month"))


def station_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each station reported on each day."""
    r = archive.hourly_readings(_hourly(spark, tables_dir)).filter(F.col("date").rlike(EIGHT_DIGITS))
    return (r.groupBy("wban", "date")
            .agg(F.count("*").alias("n_lines"), F.count("wind").alias("n_winds"),
                 F.count_distinct("time").alias("n_times"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def wind_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw wind text of the archive, what it cleans to, and how often."""
    r = archive.hourly_readings(_hourly(spark, tables_dir), keep_raw=True)
    g = r.groupBy(F.col("wind_raw").alias("raw")).agg(F.count("*").alias("n"))
    return g.select("raw", clean_wind(F.col("raw")).alias("wind"), "n")


def unknown_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station id missing from the catalog: readings, objects, days and date span."""
    readings = archive.hourly_readings(_hourly(spark, tables_dir))
    unknown = archive.unknown_station_readings(readings, _catalog(spark, tables_dir))
    dated = F.when(F.col("date").rlike(EIGHT_DIGITS), F.col("date"))
    return (unknown.groupBy("wban")
            .agg(F.count("*").alias("n_readings"), F.count_distinct("file_name").alias("n_objects"),
                 F.count_distinct("date").alias("n_days"),
                 F.min(dated).alias("first_date"), F.max(dated).alias("last_date")))


def approx_distinct_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct (station, date) pairs, HyperLogLog++ at 1% error."""
    r = archive.hourly_readings(_hourly(spark, tables_dir))
    key = F.concat_ws("\u0001", "wban", "date")
    return r.agg(F.approx_count_distinct(key, 0.01).cast("double").alias("n_station_days"))


def approx_wind_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile wind per archive location."""
    r = daily.keep_dated(located_readings(spark, tables_dir)).filter(F.col("wind").isNotNull())
    g = (r.groupBy("lon", "lat")
         .agg(F.count("*").alias("n"),
              F.percentile_approx("wind", [0.5, 0.9, 0.99], 10000).alias("p")))
    return g.select("lon", "lat", "n", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p90"), F.col("p")[2].cast("int").alias("p99"))


# Objects of months up to this one form the initial load of the document store.
INITIAL_LOAD_LAST_MONTH = "201606"


def archive_daily_upsert(spark: SparkSession, tables_dir: str,
                         initial_last_month: str = INITIAL_LOAD_LAST_MONTH) -> DataFrame:
    """Keep the daily document store current as archive objects arrive.

    The store is loaded from the objects of months up to ``initial_last_month``, then the
    later objects are merged in as a second batch: days they touch (late corrections
    included) gain their readings, other days stay as they were. The second batch is then
    applied once more, which changes nothing. Returns the final store.
    """
    store = new_work_path(spark, "archive_daily_store")
    lines = _hourly(spark, tables_dir)
    catalog = _catalog(spark, tables_dir)
    month = F.substring("file_name", 1, 6)
    batches = [lines.filter(month <= initial_last_month), lines.filter(month > initial_last_month)]
    for batch_id, batch in [(0, batches[0]), (1, batches[1]), (1, batches[1])]:
        located = archive.attach_coordinates(archive.hourly_readings(batch), catalog)
        merge_daily_documents(daily.keep_dated(located), store, batch_id, granularity="month")
    return read_documents(spark, store)
