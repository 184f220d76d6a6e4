"""Writing the station catalog: one JSON object file plus a columnar working copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windlytics.operators.catalog import catalog_json


def write_catalog(built: DataFrame, json_dir: str, parquet_path: str) -> None:
    """Write ``{wban: [lat, lon]}`` as a single text file under ``json_dir`` and the
    catalog rows as Parquet at ``parquet_path``."""
    built.write.mode("overwrite").parquet(parquet_path)
    catalog_json(built).select("catalog").coalesce(1).write.mode("overwrite").text(json_dir)
