"""Scalar expressions: wind cleaning, decimals, instants and the stoke formula."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from windlytics.functions import clean_wind, decimal_or_null, instant_from_text, stamp_date_time, stoke_score


def test_clean_wind_accepts_sign_padding_and_zeros(spark):
    cases = [(" 5 ", 5), ("+5", 5), ("-3", -3), ("007", 7), ("5.0", None), ("1e1", None), ("M", None),
             ("", None), ("3000000000", None), (None, None), ("12", 12), ("\t12\r", 12)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(clean_wind("s")).collect()]
    assert got == [e for _, e in cases]


def test_clean_wind_default(spark):
    df = spark.createDataFrame([("NA",), ("9",)], "s string")
    assert [r[0] for r in df.select(clean_wind("s", default=0)).collect()] == [0, 9]


def test_decimal_or_null(spark):
    cases = [("34.1", 34.1), ("34.10", 34.1), (" 34.1 ", 34.1), ("-93.06583", -93.06583), ("M", None),
             ("N/A", None), ("", None), ("NaN", None), ("Infinity", None), ("1.0d", None), ("-", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(decimal_or_null("s")).collect()] == [e for _, e in cases]


def test_instant_from_text_is_strict(spark):
    rows = [("20170201", "120000"), ("20170230", "120000"), ("20170201", "240000"), ("20170201", "125960"),
            ("2017021", "120000"), ("20170201", "1200")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(instant_from_text("d", "t")).collect()]
    assert got[0] == dt.datetime(2017, 2, 1, 12, 0, 0)
    assert got[1:] == [None] * 5


def test_instant_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("20170201", "120000")], "d string, t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        micros = df.select(F.unix_micros(instant_from_text("d", "t"))).first()[0]
        day, time = stamp_date_time(F.timestamp_micros(F.lit(micros)))
        stamped = df.select(day, time).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2017, 2, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert tuple(stamped) == ("20170201", "120000")


@pytest.mark.parametrize("sd,mean,expected", [
    (0, 0, 0.0), (0, 8, 0.0), (0, 9, 15.0625), (0, 20, 200.0), (3, 20, 50.0), (0, 60, 1000.0),
    (None, 20, None), (1, None, None)])
def test_stoke_score(spark, sd, mean, expected):
    df = spark.createDataFrame([(None if sd is None else float(sd), None if mean is None else float(mean))],
                               "sd double, mean double")
    assert df.select(stoke_score("mean", "sd")).first()[0] == expected


def test_infinite_decimals_and_clock_gaps(spark):
    from pyspark.sql import functions as F

    from windlytics.functions.scalars import decimal_or_null, stamp_date_time
    assert [r[0] for r in spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "t string").select(decimal_or_null("t")).collect()] \
        == [None, None, 1000.0]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        date, time = stamp_date_time(F.timestamp_seconds(F.lit(1489285800)))  # 02:30 UTC, a time New York skipped that day
        assert tuple(spark.range(1).select(date, time).first()) == ("20170312", "023000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
