"""Legacy JSON catalog files ``{wban: [lat, lon]}`` and comparisons with the built catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlytics.functions import decimal_or_null
from windlytics.operators.dimensions import bounded_broadcast

# Coordinates closer than this (degrees) count as the same position.
SAME_POSITION_DEGREES = 0.01


def read_catalog_entries(files: DataFrame) -> DataFrame:
    """One row per (file, key): ``file_name, written_at, wban, lat, lon``.

    Values are arrays whose first element is latitude and second longitude; a missing, null
    or non-numeric element gives null and further elements are ignored. The map is parsed
    with text values so that one odd entry cannot void the file.
    """
    entries = F.explode(F.from_json("content", "map<string, array<string>>"))
    rows = files.select("file_name", "written_at", entries.alias("wban", "v"))
    return rows.select("file_name", "written_at", "wban",
                       decimal_or_null(F.get("v", 0)).alias("lat"),
                       decimal_or_null(F.get("v", 1)).alias("lon"))


def newest_catalog(files: DataFrame) -> DataFrame:
    """Entries of the catalog file with the greatest ``written_at``."""
    newest = files.agg(F.max_by("file_name", "written_at").alias("file_name"))
    chosen = files.join(F.broadcast(newest), "file_name", "left_semi")
    return read_catalog_entries(chosen)


def compare_catalogs(file_entries: DataFrame, built: DataFrame) -> DataFrame:
    """Per differing id: ``only_in_file``, ``only_in_snapshots``, ``no_position`` or ``moved``."""
    f = file_entries.select("wban", F.col("lat").alias("file_lat"), F.col("lon").alias("file_lon"),
                            F.lit(True).alias("in_file"))
    b = built.select("wban", "lat", "lon", F.lit(True).alias("in_built"))
    j = f.join(b, "wban", "full_outer")
    far = ((F.abs(F.col("file_lat") - F.col("lat")) > SAME_POSITION_DEGREES)
           | (F.abs(F.col("file_lon") - F.col("lon")) > SAME_POSITION_DEGREES))
    status = (F.when(F.col("in_built").isNull(), F.lit("only_in_file"))
              .when(F.col("in_file").isNull(), F.lit("only_in_snapshots"))
              .when(F.col("file_lat").isNull() | F.col("file_lon").isNull(), F.lit("no_position"))
              .when(far, F.lit("moved")))
    return (j.select("wban", status.alias("status"), "file_lat", "file_lon", "lat", "lon")
            .filter(F.col("status").isNotNull()))


def catalog_json(built: DataFrame) -> DataFrame:
    """One row: ``catalog`` (a JSON object from id to ``[lat, lon]``) and ``n_stations``.

    Entries are rendered in parallel; only the short entry texts meet in the final row,
    which the one-object form requires.
    """
    entry = F.concat(F.to_json(F.array("wban")).substr(F.lit(2), F.length(F.to_json(F.array("wban"))) - 2),
                     F.lit(": "), F.to_json(F.array("lat", "lon")))
    entries = built.select(entry.alias("e"))
    return entries.agg(F.concat(F.lit("{"), F.concat_ws(", ", F.collect_list("e")), F.lit("}")).alias("catalog"),
                       F.count("*").alias("n_stations"))


def stations_by_position(built: DataFrame) -> DataFrame:
    """Catalog ids per exact position: ``lon, lat, wbans`` (ids in text order)."""
    return (built.groupBy("lon", "lat")
            .agg(F.sort_array(F.collect_list("wban")).alias("wbans")))


def locate_positions(positions: DataFrame, built: DataFrame) -> DataFrame:
    """``positions`` (with ``lon, lat``) plus ``wbans``: the catalog ids at exactly that
    position, empty when there are none. The catalog side is a bounded broadcast."""
    by_position = bounded_broadcast(stations_by_position(built))
    joined = positions.join(by_position, ["lon", "lat"], "left")
    return joined.withColumn("wbans", F.coalesce("wbans", F.array().cast("array<string>")))
