"""Monthly station snapshots: parsing, per-file dedupe and the merged station catalog.

Snapshot files ``YYYYMMstation.txt`` are pipe-delimited with a header whose names and order
differ between files. All files are parsed in one pass: headers become a small per-file
layout table that is broadcast to the data lines. The catalog keeps, per station id, the
coordinates of the latest month that lists it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlytics.functions import decimal_or_null, strip_trailing_cr, trim_white
from windlytics.operators.archive import first_position

# Snapshot file names and the month they hold.
SNAPSHOT_FILE = r"^([0-9]{6})station\.txt$"

# Header names accepted for each needed column, in priority order (case-sensitive).
ID_ALIASES = ["WBAN", "Wban Number", "wban"]
LAT_ALIASES = ["Latitude", "latitude"]
LON_ALIASES = ["Longitude", "longitude"]

# The months merged into the catalog: June 2007 to January 2017, 116 months.
FIRST_MONTH = "200706"
LAST_MONTH = "201701"


def snapshot_lines(station_lines: DataFrame) -> DataFrame:
    """Lines of snapshot files only, with the file's ``month`` (``YYYYMM``)."""
    return (station_lines.filter(F.col("file_name").rlike(SNAPSHOT_FILE))
            .withColumn("month", F.regexp_extract("file_name", SNAPSHOT_FILE, 1)))


def _alias_found(names: Column, aliases: list[str]) -> Column:
    return F.coalesce(*[F.when(F.array_contains(names, F.lit(a)), F.lit(a)) for a in aliases])


def _required(value: Column, what: str) -> Column:
    message = F.concat(F.lit(f"station file header without {what}: "), F.col("file_name"))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def snapshot_layouts(station_lines: DataFrame) -> DataFrame:
    """One row per snapshot file: month, id alias found, 1-based positions, header width.

    The header is line 1 split on ``|`` with names trimmed (a trailing carriage return does
    not matter). The job fails on a file without a line 1 and on a header lacking an id,
    latitude or longitude column.
    """
    files = snapshot_lines(station_lines).select("file_name", "month").distinct()
    headers = snapshot_lines(station_lines).filter(F.col("line_no") == 1).select("file_name", "line")
    head = files.join(headers, "file_name", "left").select(
        "file_name", "month", F.when(F.col("line").isNull(), F.raise_error(F.concat(F.lit("station file without a header line: "), F.col("file_name")))).otherwise(F.col("line")).alias("line"))
    names = F.transform(F.split("line", r"\|"), trim_white)
    bound = head.select("file_name", "month", names.alias("names"))
    return bound.select(
        "file_name", "month",
        _required(_alias_found(F.col("names"), ID_ALIASES), "a station id column").alias("id_name"),
        first_position(F.col("names"), ID_ALIASES).alias("id_pos"),
        _required(first_position(F.col("names"), LAT_ALIASES), "a latitude column").alias("lat_pos"),
        _required(first_position(F.col("names"), LON_ALIASES), "a longitude column").alias("lon_pos"),
        F.size("names").alias("n_fields"),
    )


def classify_snapshot_lines(station_lines: DataFrame) -> DataFrame:
    """Every data line (``line_no > 1``) of every snapshot file with its parse and verdict.

    ``reason`` is null for an accepted line, else the first that applies:
    ``too_few_fields``, ``empty_id``, ``bad_coordinate``. Lines that were classified before are returned
    as they are, so that several outputs can share one parse.
    """
    if "reason" in station_lines.columns:
        return station_lines
    lines = snapshot_lines(station_lines)
    # File names are YYYYMMstation.txt, so there is at most one layout per calendar month:
    # a bounded table that is broadcast without counting it first.
    layouts = F.broadcast(snapshot_layouts(station_lines).drop("month"))
    data = lines.filter(F.col("line_no") > 1).join(layouts, "file_name", "left")
    missing = F.concat(F.lit("station file without a header line: "), F.col("file_name"))
    fields = F.split(strip_trailing_cr(F.col("line")), r"\|")
    parsed = data.select(
        "file_name", "month", "line_no", "line",
        F.when(F.col("id_pos").isNull(), F.raise_error(missing)).otherwise(fields).alias("fields"),
        "id_pos", "lat_pos", "lon_pos")
    f = F.col("fields")
    wban = F.get(f, F.col("id_pos") - 1)
    lat = decimal_or_null(F.get(f, F.col("lat_pos") - 1))
    lon = decimal_or_null(F.get(f, F.col("lon_pos") - 1))
    widest = F.greatest("id_pos", "lat_pos", "lon_pos")
    reason = (F.when(F.size(f) < widest, F.lit("too_few_fields"))
              .when(wban == "", F.lit("empty_id"))
              .when(lat.isNull() | lon.isNull(), F.lit("bad_coordinate")))
    return parsed.select("file_name", "month", "line_no", "line",
                         wban.alias("wban"), lat.alias("lat"), lon.alias("lon"), reason.alias("reason"))


def snapshot_rows(station_lines: DataFrame) -> DataFrame:
    """Accepted station rows: ``file_name, month, line_no, wban, lat, lon``."""
    return (classify_snapshot_lines(station_lines).filter(F.col("reason").isNull())
            .select("file_name", "month", "line_no", "wban", "lat", "lon"))


def snapshot_rejects(station_lines: DataFrame) -> DataFrame:
    """Rejected data lines as given, with the reason."""
    return (classify_snapshot_lines(station_lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def in_merge_range(df: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    return df.filter(F.col("month").between(first, last))


def last_line_wins(rows: DataFrame) -> DataFrame:
    """One row per (file, station id): the accepted line with the greatest line number."""
    best = F.max_by(F.struct("line_no", "lat", "lon"), "line_no")
    return (rows.groupBy("file_name", "month", "wban").agg(best.alias("b"))
            .select("file_name", "month", "wban", "b.line_no", "b.lat", "b.lon"))


def merge_snapshots(latest_rows: DataFrame) -> DataFrame:
    """Keyed union of per-file rows: per id, the coordinates of the latest month listing it."""
    best = F.max_by(F.struct("lat", "lon", "month"), "month")
    return (latest_rows.groupBy("wban").agg(best.alias("b"))
            .select("wban", "b.lat", "b.lon", "b.month"))


def build_catalog(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """The station catalog ``wban, lat, lon, month`` from the snapshots of ``first..last``."""
    return merge_snapshots(last_line_wins(in_merge_range(snapshot_rows(station_lines), first, last)))


def range_months(spark, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """The calendar months ``first..last`` as ``YYYYMM`` text, one row each."""
    start = F.to_date(F.lit(first), "yyyyMM")
    stop = F.to_date(F.lit(last), "yyyyMM")
    months = spark.range(1).select(F.explode(F.sequence(start, stop, F.expr("interval 1 month"))).alias("d"))
    return months.select(F.date_format("d", "yyyyMM").alias("month"))


def month_gaps(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Months of the merge range without a snapshot file."""
    present = snapshot_lines(station_lines).select("month").distinct()
    return range_months(station_lines.sparkSession, first, last).join(present, "month", "left_anti")


def require_no_gaps(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> None:
    """Raise when a month of the range has no snapshot file (the strict catalog build)."""
    missing = [r.month for r in month_gaps(station_lines, first, last).orderBy("month").collect()]
    if missing:
        raise ValueError(f"station snapshots missing for months {', '.join(missing)}")


def consecutive_months(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Each month of the range that has a file, paired with the next month that has one.

    The table is the list of file months (at most one row per calendar month), so ordering
    it in one window is cheap.
    """
    months = in_merge_range(snapshot_lines(station_lines).select("month").distinct(), first, last)
    return (months.select(F.col("month").alias("earlier_month"),
                          F.lead("month").over(Window.orderBy("month")).alias("later_month"))
            .filter(F.col("later_month").isNotNull()))


def _listed(station_lines: DataFrame, first: str, last: str) -> DataFrame:
    return in_merge_range(snapshot_rows(station_lines), first, last).select("month", "wban").distinct()


def retired_stations(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Ids listed in a month but absent from the next month that has a file."""
    pairs = F.broadcast(consecutive_months(station_lines, first, last))
    listed = _listed(station_lines, first, last)
    earlier = listed.join(pairs, listed.month == pairs.earlier_month).select("earlier_month", "later_month", "wban")
    later = listed.select(F.col("month").alias("later_month"), "wban")
    return earlier.join(later, ["later_month", "wban"], "left_anti").select("earlier_month", "later_month", "wban")


def new_stations(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Ids absent from a month but listed in the next month that has a file."""
    pairs = F.broadcast(consecutive_months(station_lines, first, last))
    listed = _listed(station_lines, first, last)
    later = listed.join(pairs, listed.month == pairs.later_month).select("earlier_month", "later_month", "wban")
    earlier = listed.select(F.col("month").alias("earlier_month"), "wban")
    return later.join(earlier, ["earlier_month", "wban"], "left_anti").select("earlier_month", "later_month", "wban")


def relocations(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Each change of a station's coordinates between consecutive months that list it."""
    rows = last_line_wins(in_merge_range(snapshot_rows(station_lines), first, last))
    w = Window.partitionBy("wban").orderBy("month")
    prev = rows.select("wban", "month", "lat", "lon",
                       F.lag("month").over(w).alias("from_month"),
                       F.lag("lat").over(w).alias("old_lat"),
                       F.lag("lon").over(w).alias("old_lon"))
    moved = F.col("from_month").isNotNull() & ((F.col("lat") != F.col("old_lat")) | (F.col("lon") != F.col("old_lon")))
    return prev.filter(moved).select("wban", "from_month", F.col("month").alias("to_month"),
                                     "old_lat", "old_lon", F.col("lat").alias("new_lat"),
                                     F.col("lon").alias("new_lon"))


def catalog_history(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Validity runs of each station's coordinates over the months that list it.

    A run is a maximal sequence of consecutive listed months with equal coordinates; months
    where the station is not listed neither break nor extend it.
    """
    rows = last_line_wins(in_merge_range(snapshot_rows(station_lines), first, last))
    w = Window.partitionBy("wban").orderBy("month")
    changed = (F.lag("month").over(w).isNull()
               | (F.lag("lat").over(w) != F.col("lat")) | (F.lag("lon").over(w) != F.col("lon")))
    flagged = rows.select("wban", "month", "lat", "lon", F.when(changed, 1).otherwise(0).alias("starts"))
    runs = flagged.withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("wban", "run")
            .agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"),
                 F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count("*").alias("n_months"))
            .select("wban", "lat", "lon", "first_month", "last_month", "n_months"))


def stations_per_month(station_lines: DataFrame) -> DataFrame:
    """Per file month: data lines, accepted lines and distinct ids among accepted lines."""
    c = classify_snapshot_lines(station_lines)
    ok = F.col("reason").isNull()
    return (c.groupBy("month")
            .agg(F.count("*").alias("n_lines"), F.count_if(ok).alias("n_accepted"),
                 F.count_distinct(F.when(ok, F.col("wban"))).alias("n_stations")))


def station_count(station_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Distinct station ids over the accepted lines of the merge range, as one row."""
    rows = in_merge_range(snapshot_rows(station_lines), first, last)
    return rows.agg(F.count_distinct("wban").alias("n_stations"))


def co_located(catalog: DataFrame) -> DataFrame:
    """Coordinates held by two or more catalog stations, with their ids in text order."""
    return (catalog.groupBy("lat", "lon")
            .agg(F.count("*").alias("n_stations"), F.sort_array(F.collect_list("wban")).alias("wbans"))
            .filter(F.col("n_stations") >= 2))
