"""Landed weather-service responses: JSON check, current wind, message rendering.

A body must be one complete JSON value. The wind is read as a variant, so its JSON type is known:
a number truncates toward zero, a string must hold an integer, and anything else (absent,
null, ``"NA"``, ``"12.7"``) gives the default 0, as the poller did for a station that is down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlytics.functions import INTEGER_TEXT, clean_int, stamp_date_time
from windlytics.operators.messages import encode_messages

WIND_DDL = "currentobservation struct<Winds: variant>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
DEFAULT_WIND = 0


def is_complete_json(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing after it; keys may repeat.

    Spark's JSON functions stop after the first value. So the text is read as the first item of
    an array whose second item is the text's own hash: only a complete value leads up to it.
    """
    mark = F.sha2(text, 256)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce(F.get(items, F.lit(1)) == mark, F.lit(False))


def _wind_parts(body: Column):
    readable = is_complete_json(body)
    node = F.from_json(body, WIND_DDL, STRICT_JSON)["currentobservation"]["Winds"]
    kind = F.schema_of_variant(node)
    as_number = F.try_variant_get(node, "$", "double").try_cast("int")
    as_text = F.try_variant_get(node, "$", "string")
    is_number = kind.rlike(NUMBER_TYPES)
    is_int_text = (kind == "STRING") & as_text.rlike(INTEGER_TEXT)
    reported = F.when(is_number, as_number).when(is_int_text, clean_int(as_text))
    return readable, reported


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``reason`` (``no_body``, ``not_json`` or null) and its wind.

    ``wind`` is the reported value, or 0 when the body is JSON but reports none;
    ``defaulted`` tells the two apart.
    """
    readable, reported = _wind_parts(F.col("body"))
    reason = (F.when(F.col("body").isNull(), F.lit("no_body"))
              .when(~readable, F.lit("not_json")))
    return responses.select("*", reason.alias("reason"),
                            F.coalesce(reported, F.lit(DEFAULT_WIND)).alias("wind"),
                            (readable & reported.isNull()).alias("defaulted"))


def response_rejects(responses: DataFrame) -> DataFrame:
    """Responses whose body is null or not JSON: ``response_id, http_status, reason``."""
    c = classify_responses(responses)
    return c.filter(F.col("reason").isNotNull()).select("response_id", "http_status", "reason")


def extract_wind_messages(responses: DataFrame) -> DataFrame:
    """One message per JSON response: ``response_id, lon, lat, wind, date, time, value``."""
    c = classify_responses(responses).filter(F.col("reason").isNull())
    date, time = stamp_date_time(F.col("fetched_at"))
    obs = c.select("response_id", "lon", "lat", "wind", date.alias("date"), time.alias("time"))
    return encode_messages(obs)


def station_down_report(responses: DataFrame) -> DataFrame:
    """Per polled position: responses, unreadable ones, and those whose wind defaulted to 0."""
    c = classify_responses(responses)
    return (c.groupBy("lat", "lon")
            .agg(F.count("*").alias("n_responses"),
                 F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
                 F.count_if(F.col("reason").isNull() & F.col("defaulted")).alias("n_defaulted")))
