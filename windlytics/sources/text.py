"""Text objects (snapshot files, hourly archive objects) read straight from storage.

``spark.read.text`` gives no line numbers. :func:`scan_text_lines` restores them without
moving whole files: every scan split counts its lines, a running sum over the splits of each
file gives each split's first line number, and each row adds its position inside the split.
This costs a second scan of the text (for the per-split counts) but never a shuffle of the
lines themselves.
The result has the same shape as the landed line tables, ``(file_name, line_no, line)``, so
every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windlytics.operators.dimensions import MAX_BROADCAST_BYTES
from windlytics.sinks.paths import files_and_bytes

_SIZE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
# A generous size of one split's row: its file name and three numbers.
SPLIT_BYTES = 128


def _bytes_setting(spark: SparkSession, key: str, default: str) -> int:
    text = str(spark.conf.get(key, default)).strip().lower()
    digits = text.rstrip("abcdefghijklmnopqrstuvwxyz")
    return int(digits) * _SIZE_UNITS[text[len(digits):]]


def split_bound(spark: SparkSession, path: str) -> int:
    """An upper bound on the number of scan splits of the text files under ``path``."""
    files, size = files_and_bytes(spark, path)
    smallest = min(_bytes_setting(spark, "spark.sql.files.maxPartitionBytes", "128mb"),
                   _bytes_setting(spark, "spark.sql.files.openCostInBytes", "4mb"))
    return files + size // max(1, smallest) + 1


def scan_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """All lines of all text objects under ``path`` (any Hadoop URI), numbered from 1.

    ``line_sep`` defaults to a bare newline so that a carriage return before it stays part of
    the line, as in the landed tables.
    """
    raw = (spark.read.option("lineSep", line_sep).text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    # One row per scan split: its first row id and its line count.
    splits = (raw.groupBy("file_name", "block_start")
              .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n_lines")))
    file_order = Window.partitionBy("file_name").orderBy("block_start")
    offsets = splits.select(
        "file_name", "block_start", "first_row_id",
        (F.sum("n_lines").over(file_order) - F.col("n_lines")).alias("lines_before"))
    # One row per scan split. The split count is bounded before reading anything: at most one
    # per file plus one per smallest split size of stored bytes. Within the broadcast bound the
    # offsets are broadcast inside this same plan (so they always match its own splits).
    numbered = raw.join(F.broadcast(offsets) if SPLIT_BYTES * split_bound(spark, path) <= MAX_BROADCAST_BYTES else offsets,
                        ["file_name", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).cast("int").alias("line_no"),
        "line")


def scan_small_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole small files (catalog JSON files): ``file_name, written_at, content``."""
    return (spark.read.option("wholetext", "true").text(path)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("written_at"),
                    F.col("value").alias("content")))
