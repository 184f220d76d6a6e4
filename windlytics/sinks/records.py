"""JSON records for stores outside Spark, such as a search index or a key-value store.

A record has an id made from its location and date alone. A store that writes by id (an index with the
id as its document id, a key-value store with it as its key) then replaces a record when it is loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_records(rows: DataFrame) -> DataFrame:
    """``rows`` as ``location, date, record_id, body``: all their columns as one JSON object in ``body``, nulls included.

    ``date`` is null for rows that have none, such as current scores.
    """
    date = F.col("date") if "date" in rows.columns else F.lit(None).cast("string")
    whole = lambda *columns: F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return rows.select("location", date.alias("date"), F.sha2(whole("location", date.alias("date")), 256).alias("record_id"),
                       whole(*rows.columns).alias("body"))


def write_records(records: DataFrame, target: str, format: str = "parquet", mode: str = "overwrite", **options: str) -> None:
    """Write a collection of records to ``target`` through any Spark ``format`` with its ``options``.

    Files are replaced as a whole. For a store that replaces records by id, give ``mode="append"`` and the option that
    names ``record_id`` as the id or key.
    """
    records.write.format(format).mode(mode).options(**options).save(target)
