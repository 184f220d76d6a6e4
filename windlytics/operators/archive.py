"""The hourly archive: per-object layouts, header removal, typed readings and rejects.

Archive objects differ in column names and order, so each object is bound by its own first
line. Layouts are one row per object, built from the object names and their line 1,
computed once and broadcast to the scan of the data lines (a shuffle join only if the object
count exceeds the broadcast bound). All objects are processed in one pass; nothing is done
per file on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlytics.functions import clean_wind, strip_trailing_cr, trim_white
from windlytics.operators.dimensions import bounded_broadcast

# First fields (text before the first comma) that mark a header line, also mid-object.
HEADER_FIRST_FIELDS = ["WBAN", "wban", "Wban", " WBAN", " wban", "Wban Number"]

# Header names accepted for each needed column, in priority order (case-sensitive).
WBAN_ALIASES = ["WBAN", "Wban Number", "wban"]
DATE_ALIASES = ["Date", "YearMonthDay"]
TIME_ALIASES = ["Time"]
WIND_ALIASES = ["WindSpeed", "Wind Speed (kt)"]
DIRECTION_ALIASES = ["WindDirection", "Wind Direction"]

LAYOUT_COLUMNS = ["file_name", "header_sep", "wban_pos", "date_pos", "time_pos", "wind_pos"]
READING_COLUMNS = ["file_name", "line_no", "wban", "date", "time", "wind"]


def first_position(names: Column, aliases: list[str]) -> Column:
    """1-based position of the first alias present in ``names``; null when none is."""
    return F.coalesce(*[F.nullif(F.array_position(names, F.lit(a)), F.lit(0)) for a in aliases]).cast("int")


def _required(value: Column, what: str) -> Column:
    message = F.concat(F.lit(f"archive header without {what}: "), F.col("file_name"))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def is_header_line(line: Column | str) -> Column:
    """True for a header line: its first comma field is one of the header names."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring_index(line, ",", 1).isin(HEADER_FIRST_FIELDS)


def archive_layouts(lines: DataFrame, with_direction: bool = False) -> DataFrame:
    """One row per object: the separator of its header and the 1-based column positions.

    ``with_direction`` adds ``direction_pos``, null for an object without a wind direction column.

    The header (line 1) splits on ``", "`` if that gives more than five fields, else on
    ``","`` if that does; names are trimmed. The job fails on an object without a line 1 and
    on a header that splits neither way or lacks an id, date, time or wind column. Every
    object named in ``lines`` gets a row, so the check does not depend on how later joins are
    planned.
    """
    objects = lines.select("file_name").distinct()
    headers = lines.filter(F.col("line_no") == 1).select("file_name", "line")
    head = objects.join(headers, "file_name", "left").select(
        "file_name", F.when(F.col("line").isNull(), F.raise_error(F.concat(F.lit("archive object without a header line: "), F.col("file_name")))).otherwise(F.col("line")).alias("line"))
    by_comma_space = F.split("line", ", ")
    by_comma = F.split("line", ",")
    sep = (F.when(F.size(by_comma_space) > 5, F.lit(", "))
           .when(F.size(by_comma) > 5, F.lit(",")))
    names = F.transform(F.when(sep == ", ", by_comma_space).otherwise(by_comma), trim_white)
    bound = head.select("file_name", sep.alias("sep"), names.alias("names"))
    return bound.select(
        "file_name",
        _required(F.col("sep"), "a usable separator").alias("header_sep"),
        _required(first_position(F.col("names"), WBAN_ALIASES), "a station id column").alias("wban_pos"),
        _required(first_position(F.col("names"), DATE_ALIASES), "a date column").alias("date_pos"),
        _required(first_position(F.col("names"), TIME_ALIASES), "a time column").alias("time_pos"),
        _required(first_position(F.col("names"), WIND_ALIASES), "a wind column").alias("wind_pos"),
        *([first_position(F.col("names"), DIRECTION_ALIASES).alias("direction_pos")] if with_direction else []),
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a header line, unchanged; empty lines stay."""
    return lines.filter(~is_header_line(F.col("line")))


def _field(fields: Column, pos: str) -> Column:
    return F.get(fields, F.col(pos) - 1)


def bind_lines(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Non-header lines with their object's layout and split fields.

    Adds ``fields`` (the line without a trailing carriage return, split on every comma) and
    ``complete`` (the line reaches all four positions). Layouts are broadcast within the
    dimension bound. A line of an object without a layout fails the job.
    """
    if layouts is None:
        layouts = archive_layouts(lines)
    body = drop_header_lines(lines)
    joined = body.join(bounded_broadcast(layouts), "file_name", "left")
    missing = F.concat(F.lit("archive object without a header line: "), F.col("file_name"))
    fields = F.split(strip_trailing_cr(F.col("line")), ",")
    widest = F.greatest("wban_pos", "date_pos", "time_pos", "wind_pos")
    return joined.select(
        "file_name", "line_no", "line", "header_sep",
        F.when(F.col("wban_pos").isNull(), F.raise_error(missing)).otherwise(fields).alias("fields"),
        "wban_pos", "date_pos", "time_pos", "wind_pos", *[c for c in layouts.columns if c == "direction_pos"],
    ).withColumn("complete", F.size("fields") >= widest)


def _typed_columns() -> list[Column | str]:
    f = F.col("fields")
    return [
        "file_name", "line_no",
        _field(f, "wban_pos").alias("wban"),
        _field(f, "date_pos").alias("date"),
        _field(f, "time_pos").alias("time"),
        clean_wind(_field(f, "wind_pos")).alias("wind"),
    ]


def _readings_from_bound(bound: DataFrame, keep_raw: bool = False, keep_direction: bool = False) -> DataFrame:
    f = F.col("fields")
    cols = _typed_columns()
    if keep_raw:
        cols.append(_field(f, "wind_pos").alias("wind_raw"))
    if keep_direction:
        cols.append(_field(f, "direction_pos").alias("direction_raw"))
    return bound.filter("complete").select(*cols)


def hourly_readings(lines: DataFrame, keep_raw: bool = False, keep_direction: bool = False) -> DataFrame:
    """Typed readings ``file_name, line_no, wban, date, time, wind`` of every data line.

    Fields are taken at the object's positions as untrimmed text; ``wind`` is an integer or
    null (``M``, empty, ``12.0``). ``keep_raw`` adds the wind field text as ``wind_raw`` and
    ``keep_direction`` that of the direction as ``direction_raw``, null where the line has none.
    """
    layouts = archive_layouts(lines, with_direction=True) if keep_direction else None
    return _readings_from_bound(bind_lines(lines, layouts), keep_raw, keep_direction)


def line_rejects(lines: DataFrame) -> DataFrame:
    """Non-header lines too short to reach the id, date, time or wind field, as given."""
    return bind_lines(lines).filter(~F.col("complete")).select("file_name", "line_no", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line once: typed as by :func:`hourly_readings`, with its text where it is not ``complete``."""
    return bind_lines(lines).select(*_typed_columns(), "complete", F.when(~F.col("complete"), F.col("line")).alias("line"))


def short_lines(classified: DataFrame) -> DataFrame:
    """The :func:`line_rejects` among the rows of :func:`classify_lines`."""
    return classified.where("not complete").select("file_name", "line_no", "line")


def object_inventory(lines: DataFrame) -> DataFrame:
    """Per object: separator, and counts of lines, headers, readings, rejects and CRLF ends.

    One scan and one aggregation: every line is classified, then counted per object.
    """
    layouts = bounded_broadcast(archive_layouts(lines))
    fields = F.split(strip_trailing_cr(F.col("line")), ",")
    widest = F.greatest("wban_pos", "date_pos", "time_pos", "wind_pos")
    header = is_header_line(F.col("line"))
    missing = F.concat(F.lit("archive object without a header line: "), F.col("file_name"))
    classified = (lines.join(layouts, "file_name", "left")
                  .select("file_name", "header_sep", header.alias("is_header"),
                          F.when(F.col("wban_pos").isNull(), F.raise_error(missing))
                          .otherwise(F.size(fields) >= widest).alias("complete"),
                          F.col("line").endswith("\r").alias("crlf")))
    return (classified.groupBy("file_name")
            .agg(F.first("header_sep").alias("header_sep"),
                 F.count("*").alias("n_lines"),
                 F.count_if("is_header").alias("n_headers"),
                 F.count_if(~F.col("is_header") & F.col("complete")).alias("n_readings"),
                 F.count_if(~F.col("is_header") & ~F.col("complete")).alias("n_rejects"),
                 F.count_if("crlf").alias("n_crlf")))


def attach_coordinates(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings of catalog stations with the catalog's ``lat, lon`` (exact id text)."""
    dim = bounded_broadcast(stations.select("wban", "lat", "lon"))
    return readings.join(dim, "wban", "inner")


def unknown_station_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose station id is in no catalog row (exact id text)."""
    dim = bounded_broadcast(stations.select("wban"))
    return readings.join(dim, "wban", "left_anti")


def object_lines(objects: DataFrame) -> DataFrame:
    """The lines of whole text objects (``file_name, content``) as ``file_name, line_no, line``.

    A line ends at a line feed, the last one also at the end of the text; a carriage return stays in
    its line. An empty text has no lines.
    """
    parts = F.split("content", "\n")
    lines = F.slice(parts, F.lit(1), F.size(parts) - F.when(F.element_at(parts, -1) == "", 1).otherwise(0))
    return (objects.select("file_name", F.posexplode(lines).alias("at", "line"))
            .select("file_name", (F.col("at") + 1).alias("line_no"), "line"))


def compare_readings(text: DataFrame, landed: DataFrame) -> DataFrame:
    """Readings of two scans of the archive side by side, one row for each line with a reading in either.

    ``status`` is ``same``, ``changed``, ``text_only`` or ``landed_only``; the values are those of ``text``
    where it has the reading.
    """
    values = ["wban", "date", "time", "wind"]
    side = lambda df, name: df.select("file_name", "line_no", F.struct(*values).alias(name))
    both = side(text, "text").join(side(landed, "landed"), ["file_name", "line_no"], "full_outer")
    status = (F.when(F.col("text").isNull(), "landed_only").when(F.col("landed").isNull(), "text_only")
              .when(F.col("text") == F.col("landed"), "same").otherwise("changed"))
    given = F.coalesce("text", "landed")
    return both.select("file_name", "line_no", *[given[v].alias(v) for v in values], status.alias("status"))
