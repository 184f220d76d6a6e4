"""Small dimension tables used on the build side of joins.

A dimension (archive layouts, the station catalog, per-location statistics) is computed once
and written under the shared folder, then broadcast when its files are within a size bound;
above the bound the join falls back to a shuffle join. The fact side is then never shuffled for
a dimension that fits in memory, and a dimension that grows with the data cannot break the
executors. Every call takes the input as it is then: nothing is kept by path between jobs, so
files that landed meanwhile count, and a lost executor takes no dimension with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlytics.session import new_work_path
from windlytics.sinks.paths import total_bytes

# Upper bound on the stored bytes of a broadcast dimension.
MAX_BROADCAST_BYTES = 32 << 20


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back from a new folder under the shared one."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` computed once, marked for broadcast when it is stored in at most ``max_bytes``."""
    spark = df.sparkSession
    path = new_work_path(spark, "dimension")
    df.write.parquet(path)
    kept = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(kept) if total_bytes(spark, path) <= max_bytes else kept
