"""Small file-system helpers on the driver (listing and existence through Hadoop)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` where it does not exist."""
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder); 0 when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files and bytes under ``path``, which may be a glob."""
    p, fs = _fs(spark, path)
    statuses = fs.globStatus(p) or []
    files = size = 0
    for status in statuses:
        summary = fs.getContentSummary(status.getPath())
        files += int(summary.getFileCount())
        size += int(summary.getLength())
    return files, size
