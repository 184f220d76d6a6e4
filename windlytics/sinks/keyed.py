"""Result tables of streaming jobs: plain appends, read back as the newest row of each key.

Every micro-batch appends its rows with the stream it comes from (the checkpoint), its number there and
the time. A batch that is written again after a failure only repeats its rows.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.sinks.paths import child_names

WRITTEN_DDL = "written_at timestamp, stream string, batch_id bigint"


def append_batch(batch: DataFrame, path: str, stream: str, batch_id: int) -> None:
    """Append a micro-batch's rows to the table at ``path``."""
    (batch.withColumns({"written_at": F.lit(datetime.now(UTC)), "stream": F.lit(stream), "batch_id": F.lit(batch_id).cast("bigint")})
     .write.mode("append").parquet(path))


def read_newest(spark: SparkSession, path: str, keys: list[str], ddl: str, order: tuple[str, ...] = ()) -> DataFrame:
    """Per key the row that is greatest by ``order``, and of these the one written last.

    ``ddl`` describes a row. Empty before the first batch.
    """
    if not any(name.endswith(".parquet") for name in child_names(spark, path)):
        return spark.createDataFrame([], ddl)
    rows = spark.read.schema(f"{ddl}, {WRITTEN_DDL}").parquet(path)
    values = [c for c in rows.columns if c not in (*keys, "written_at", "stream", "batch_id")]
    newest = F.max_by(F.struct(*values), F.struct(*order, "written_at", "batch_id")).alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")
