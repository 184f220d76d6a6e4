"""The daily document store, merged by (location, date) one batch at a time.

Documents are stored as Parquet partitioned by a period of their date: the day for a store
fed by the live stream, or the month for a store fed by monthly archive uploads, so that a
batch rewrites the few partitions it touches and nothing else. Writes use dynamic partition
overwrite: a run replaces exactly the partitions it covers and a rerun never duplicates.

:func:`merge_daily_documents` folds a batch of new readings into the store: only the touched
partitions are read and rewritten, a touched document gains the new readings, and every
document records the last batch merged into it, by source and number, which makes re-applying
the newest batch a no-op even after a failure half-way through a write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.operators.daily import DAILY_KEY, daily_series_columns, documents_to_readings
from windlytics.session import shared_dir
from windlytics.sinks.paths import exists

STORE_DDL = ("lon double, lat double, date string, maxWS int, times array<string>, winds array<int>, "
             "last_batch bigint, period string")
STORE_COLUMNS = ["lon", "lat", "date", "maxWS", "times", "winds", "last_batch", "period"]
PERIOD_LENGTH = {"day": 8, "month": 6}


def _period(granularity: str) -> Column:
    return F.substring("date", 1, PERIOD_LENGTH[granularity])


def _dynamic_overwrite(df: DataFrame, path: str, column: str) -> None:
    # Rows of a partition are brought together, but a large partition is spread over several tasks.
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def write_daily_documents(docs: DataFrame, path: str, dates: DataFrame | None = None) -> None:
    """Write documents ``location, date, maxWS, times, winds`` partitioned by ``date``, replacing whole days.

    Every ``date`` in ``dates`` is replaced too, also where the run has no document for it. Each of these has
    a row without a location, which :func:`read_daily_documents` leaves out.
    """
    docs = docs.select("location", "maxWS", "times", "winds", "date")
    if dates is not None:
        docs = docs.unionByName(dates.select("date").distinct(), allowMissingColumns=True)
    _dynamic_overwrite(docs, path, "date")


def read_daily_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by :func:`write_daily_documents`."""
    ddl = "location array<double>, maxWS int, times array<string>, winds array<int>, date string"
    return (spark.read.schema(ddl).parquet(path).where("location is not null")
            .select("location", "date", "maxWS", "times", "winds"))


def compare_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Location-days whose documents differ: ``added``, ``removed`` or ``changed``, with peaks and numbers of readings."""
    side = lambda docs, name: docs.select("location", "date", F.struct("maxWS", "times", "winds").alias(name))
    both = side(old, "old").join(side(new, "new"), ["location", "date"], "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    readings = lambda name: F.when(F.col(name).isNull(), 0).otherwise(F.size(f"{name}.times")).cast("bigint")
    return both.select("location", "date", status.alias("status"), F.col("old.maxWS").alias("old_max"), F.col("new.maxWS").alias("new_max"),
                       readings("old").alias("n_old"), readings("new").alias("n_new"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The merged store's raw rows (see :data:`STORE_COLUMNS`)."""
    if not exists(spark, path):
        return spark.createDataFrame([], STORE_DDL)
    return spark.read.schema(STORE_DDL).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The merged store's documents ``location, date, maxWS, times, winds``."""
    s = read_store(spark, path)
    return s.select(F.array("lon", "lat").alias("location"), "date", "maxWS", "times", "winds")


def merge_daily_documents(readings: DataFrame, path: str, batch_id: int, granularity: str = "day",
                          precombine: bool = False, source: str = "") -> None:
    """Fold ``readings`` (``lon, lat, date, time, wind``) into the store at ``path``.

    ``granularity`` (``day`` or ``month``) is the store's partition period. Partitions the
    batch does not touch are neither read nor written. A document whose last batch is this one
    is left as it is, so applying the newest batch again changes nothing. ``source`` names where
    batches are numbered (a stream's checkpoint): a new stream that starts again at 0 brings
    new batches.
    """
    spark = readings.sparkSession
    shared_dir(spark)
    batch = F.xxhash64(F.lit(source), F.lit(batch_id).cast("bigint"))
    new = readings.select("lon", "lat", "date", "time", F.col("wind").cast("int").alias("wind"))
    new = new.withColumn("period", _period(granularity))
    if not exists(spark, path):
        # First batch: nothing stored yet, so the documents are written as they are.
        _dynamic_overwrite(_documents(new.drop("period"), batch, granularity, precombine), path, "period")
        return
    periods = new.select("period").distinct()
    existing = read_store(spark, path).join(F.broadcast(periods), "period", "left_semi")
    applied = existing.filter(F.col("last_batch") == batch).select(*DAILY_KEY)
    fresh = new.join(applied, DAILY_KEY, "left_anti").drop("period")
    touched = fresh.select(*DAILY_KEY).distinct()
    untouched = existing.join(touched, DAILY_KEY, "left_anti")
    reopened = documents_to_readings(
        existing.join(touched, DAILY_KEY, "left_semi")
        .select(F.array("lon", "lat").alias("location"), "date", "times", "winds"))
    merged = _documents(reopened.unionByName(fresh), batch, granularity, precombine)
    result = untouched.select(*STORE_COLUMNS).unionByName(merged)
    # Cut the lineage before overwriting the partitions the result was read from.
    frozen = result.checkpoint(eager=True)
    _dynamic_overwrite(frozen, path, "period")


def _documents(readings: DataFrame, batch: Column, granularity: str, precombine: bool) -> DataFrame:
    return (daily_series_columns(readings, precombine)
            .withColumn("maxWS", F.col("maxWS").cast("int"))
            .withColumn("last_batch", batch)
            .withColumn("period", _period(granularity))
            .select(*STORE_COLUMNS))
