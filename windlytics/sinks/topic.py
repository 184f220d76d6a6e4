"""Publishing wind messages to the topic, unkeyed.

With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the Kafka sink is used;
otherwise messages are appended as Parquet in the landed topic form under ``path``, with the id
of what each message was made from, so that publishing again adds only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windlytics.sinks.paths import exists

LANDED_DDL = "topic string, partition int, offset bigint, broker_time timestamp, value string, source_id bigint"


def publish_messages(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None,
                     topic: str = "wind_obs", source_id: str = "response_id") -> None:
    """Publish the ``value`` column of ``messages`` to the topic.

    In the landed form, messages whose ``source_id`` is in the topic already are left out, and
    offsets go on from the greatest one there. A broker takes every message as a new one.
    """
    if kafka_options:
        messages.select(F.col("value").cast("string")).write.format("kafka").options(**kafka_options).save()
        return
    spark, first = messages.sparkSession, 0
    if exists(spark, path):
        known = spark.read.schema(LANDED_DDL).parquet(path)
        first = (known.agg(F.max("offset")).first()[0] or 0) + 1
        ids = known.select(F.col("source_id").alias(source_id)).distinct()
        messages = messages.join(ids, source_id, "left_anti")
    landed = messages.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
                             (F.monotonically_increasing_id() + first).alias("offset"),
                             F.current_timestamp().alias("broker_time"), "value",
                             F.col(source_id).cast("bigint").alias("source_id"))
    landed.write.mode("append").parquet(path)
