"""Jobs over the landed weather-service responses (``api_responses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.operators import messages, responses
from windlytics.plans import jobs
from windlytics.session import new_work_path
from windlytics.sinks.topic import LANDED_DDL
from windlytics.sources.tables import API_RESPONSES, PUBLISHED_MESSAGES, read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, API_RESPONSES)


def api_wind_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message ``lon,lat,wind,date,time`` of every readable response, as published to a topic,
    with its fields. Unreadable responses are quarantined."""
    topic = jobs.publish_api_winds(spark, tables_dir, new_work_path(spark, "api-winds"))["topic"]
    types = {"lon": "double", "lat": "double", "wind": "int", "date": "string", "time": "string"}
    texts = F.split("value", ",")
    fields = [F.nullif(texts[i], F.lit("")).try_cast(t).alias(name) for i, (name, t) in enumerate(types.items())]
    return spark.read.schema(LANDED_DDL).parquet(topic).select(F.col("source_id").alias("response_id"), *fields, "value")


def api_response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses whose body is null or not JSON."""
    return responses.response_rejects(_responses(spark, tables_dir))


def station_down_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per polled position: unreadable responses and winds that defaulted to 0."""
    return responses.station_down_report(_responses(spark, tables_dir))


def api_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which readable responses reached the topic they were published to, and which messages there have no response."""
    expected = responses.extract_wind_messages(_responses(spark, tables_dir))
    return messages.reconcile_messages(expected, read_table(spark, tables_dir, PUBLISHED_MESSAGES))
