"""The wind message topic, read in batch or as a stream.

Messages carry ``lon,lat,wind,date,time`` in ``value``; ``broker_time`` is the arrival time.
Against a broker the Kafka source is used (its ``timestamp`` is the broker's log-append time);
offline the topic is a folder of Parquet files in the landed form, read with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.sources.tables import WIND_MESSAGES_DDL


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset",
                     F.col("timestamp").alias("broker_time"),
                     F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None) -> DataFrame:
    """The whole topic as a batch DataFrame."""
    if kafka_options:
        return _from_kafka(spark.read.format("kafka").options(**kafka_options).load())
    return spark.read.schema(WIND_MESSAGES_DDL).parquet(path)


def stream_topic(spark: SparkSession, folder: str | None = None, kafka_options: dict | None = None,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a streaming DataFrame with a fixed schema.

    ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` ...) selects the broker;
    otherwise ``folder`` holds Parquet files of the landed form, optionally only those whose
    name matches ``file_glob``. New files in the folder are picked up as they arrive.
    """
    if kafka_options:
        return _from_kafka(spark.readStream.format("kafka").options(**kafka_options).load())
    reader = spark.readStream.schema(WIND_MESSAGES_DDL)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
