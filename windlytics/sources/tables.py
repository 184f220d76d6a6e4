"""Named Parquet tables in one folder, as landed by the ingest side.

Each table ``name`` lives at ``{folder}/{name}.parquet``. Reading through Parquet keeps
column pruning and predicate pushdown: a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlytics.sinks.paths import total_bytes

STATION_LINES = "station_lines"
CATALOG_FILES = "catalog_files"
HOURLY_LINES = "hourly_lines"
API_RESPONSES = "api_responses"
WIND_MESSAGES = "wind_messages"
OBSERVATION_HITS = "observation_hits"
TEXT_OBJECTS = "text_objects"
PUBLISHED_MESSAGES = "published_messages"

# Schemas of the landed tables, as DDL, for streaming reads that need them up front.
LINES_DDL = "file_name string, line_no int, line string"
CATALOG_FILES_DDL = "file_name string, written_at timestamp, content string"
API_RESPONSES_DDL = ("response_id bigint, lat double, lon double, fetched_at timestamp, "
                     "http_status int, body string")
WIND_MESSAGES_DDL = "topic string, partition int, offset bigint, broker_time timestamp, value string"
OBSERVATION_HITS_DDL = ("_id string, _index string, _type string, _score double, "
                        "_source struct<location: array<string>, date: string, time: string, wind: bigint>")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Key columns of each landed table: hash-partitioning on them spreads rows evenly.
TABLE_KEYS = {
    STATION_LINES: ["file_name", "line_no"],
    HOURLY_LINES: ["file_name", "line_no"],
    CATALOG_FILES: ["file_name"],
    API_RESPONSES: ["response_id"],
    WIND_MESSAGES: ["partition", "offset"],
    OBSERVATION_HITS: ["_id"],
    TEXT_OBJECTS: ["file_name"],
    PUBLISHED_MESSAGES: ["partition", "offset"],
}


# Stored bytes per partition when a narrow scan is spread out (compressed Parquet).
BYTES_PER_PARTITION = 256 << 10


def spread_small_scan(df: DataFrame, keys: list[str], stored_bytes: int) -> DataFrame:
    """Rebalance a scan that yields fewer partitions than its size deserves.

    A file with a single large row group is read by one task, which then also does all of the
    per-row parsing. The target is one partition per ``BYTES_PER_PARTITION`` stored bytes,
    capped at the default parallelism; when the scan has fewer partitions than that, rows are
    hash-partitioned on their key. Large inputs already have enough partitions and tiny ones
    need no more than one, so neither is shuffled for this.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target = min(parallelism, max(1, -(-stored_bytes // BYTES_PER_PARTITION)))
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, rebalanced if the scan is narrower than the cluster."""
    path = table_path(folder, name)
    df = spark.read.parquet(path)
    keys = TABLE_KEYS.get(name)
    return spread_small_scan(df, keys, total_bytes(spark, path)) if keys else df
