"""Topic messages ``lon,lat,wind,date,time``: parsing, rejects and encoding.

Works on batch and streaming DataFrames alike. A message is valid when its value holds
exactly five comma fields, finite decimal coordinates, and a date and time that form a real
UTC instant (the event time). Coordinates become doubles, so ``34.1`` and ``34.10`` are one
location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlytics.functions import clean_wind, decimal_or_null, instant_from_text, seconds_between

PARSED_COLUMNS = ["partition", "offset", "broker_time", "lon", "lat", "wind", "date", "time", "event_time"]


def classify_messages(msgs: DataFrame) -> DataFrame:
    """Every message with its fields parsed and ``reason`` (null when valid).

    Reasons, the first that applies: ``null_value``, ``field_count`` (not exactly five
    fields, the empty text included), ``bad_coordinate``, ``bad_time``. Messages that were
    classified before, as stored by the live intake, are returned as they are.
    """
    if "reason" in msgs.columns:
        return msgs
    fields = F.split(F.col("value"), ",")
    f = msgs.select("*", fields.alias("_f"))
    lon_text, lat_text = F.get("_f", 0), F.get("_f", 1)
    lon, lat = decimal_or_null(lon_text), decimal_or_null(lat_text)
    date, time = F.get("_f", 3), F.get("_f", 4)
    event_time = instant_from_text(date, time)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.size("_f") != 5, F.lit("field_count"))
              .when(lon.isNull() | lat.isNull(), F.lit("bad_coordinate"))
              .when(event_time.isNull(), F.lit("bad_time")))
    return f.select(*msgs.columns,
                    lon.alias("lon"), lat.alias("lat"), clean_wind(F.get("_f", 2)).alias("wind"),
                    date.alias("date"), time.alias("time"), event_time.alias("event_time"),
                    lon_text.alias("lon_text"), lat_text.alias("lat_text"), reason.alias("reason"))


def parse_messages(msgs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Valid messages as typed observations (see :data:`PARSED_COLUMNS`)."""
    extra = ["lon_text", "lat_text"] if keep_text else []
    return classify_messages(msgs).filter(F.col("reason").isNull()).select(*PARSED_COLUMNS, *extra)


def message_rejects(msgs: DataFrame) -> DataFrame:
    """Invalid messages with the reason: ``partition, offset, value, reason``."""
    return (classify_messages(msgs).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "value", "reason"))


def with_delay(obs: DataFrame) -> DataFrame:
    """Adds ``delay_s``: arrival minus event time in seconds (negative when early)."""
    return obs.withColumn("delay_s", seconds_between("broker_time", "event_time"))


def plain_decimal(number: Column) -> Column:
    """The shortest text that reads back as the double ``number``, without an exponent."""
    text = number.cast("string")
    spelled = F.regexp_replace(text.try_cast("decimal(38,24)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(spelled, text)).otherwise(text)


def encode_messages(obs: DataFrame) -> DataFrame:
    """Observations rendered as message text ``lon,lat,wind,date,time`` in ``value``.

    Every field is cast to text and a null becomes the empty field, so the field count never
    shifts. Doubles print in their shortest round-trip form, as plain decimals.
    """
    texts = [plain_decimal(F.col(c)) for c in ["lon", "lat"]] + [F.col(c).cast("string") for c in ["wind", "date", "time"]]
    parts = [F.coalesce(text, F.lit("")) for text in texts]
    return obs.withColumn("value", F.concat_ws(",", *parts))


def to_observation_documents(obs: DataFrame) -> DataFrame:
    """Observation documents ``partition, offset, location = [lon, lat], date, time, wind``."""
    return obs.select("partition", "offset", F.array("lon", "lat").alias("location"), "date", "time", "wind")


def location_spellings(obs_with_text: DataFrame) -> DataFrame:
    """Locations written in two or more text forms, with the forms and message count."""
    spelling = F.concat("lon_text", F.lit(","), "lat_text")
    g = (obs_with_text.groupBy("lon", "lat")
         .agg(F.sort_array(F.collect_set(spelling)).alias("spellings"), F.count("*").alias("n_messages")))
    return g.filter(F.size("spellings") >= 2)


def reconcile_messages(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Each distinct ``value`` on either side: ``value, response_ids, n_messages, status``.

    ``expected`` has ``response_id, value``, ``published`` the topic's ``value``; null values are one
    value. Repeated messages are counted where they lie, so a burst of one message is no hot spot.
    """
    both = expected.select("value", "response_id").unionByName(
        published.select("value", F.lit(True).alias("arrived")), allowMissingColumns=True)
    merged = both.groupBy("value").agg(F.sort_array(F.collect_list("response_id")).alias("response_ids"), F.count("arrived").alias("n_messages"))
    status = (F.when(F.col("n_messages") == 0, "unpublished").when(F.size("response_ids") == 0, "unbacked").otherwise("published"))
    return merged.withColumn("status", status)
