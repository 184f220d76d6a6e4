"""Exported hits of the observation index.

An export holds one record per hit: ``_id, _index, _type, _score, _source`` with
``_source = {location: [lon, lat], date, time, wind}``. Exports are read with a fixed schema so
that coordinates stay text, whatever form they were stored in; nothing is pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windlytics.sources.tables import OBSERVATION_HITS_DDL


def read_hits(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read exported hits (``json`` lines or ``parquet``) with the fixed hit schema."""
    return spark.read.format(fmt).schema(OBSERVATION_HITS_DDL).load(path)
