"""Properties: cleaning rules against plain Python, document invariants, plan shape."""

import io
import contextlib
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from windlytics.functions import clean_int, decimal_or_null
from windlytics.operators import daily as daily_operators
from windlytics.operators import observations as observation_operators
from windlytics.operators import responses as response_operators
from windlytics.operators import stations as station_operators
from windlytics.plans import archive, catalog
from windlytics.sources.tables import read_table

INT_RE = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC_RE = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def python_int(text):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text.strip())
    return v if -2**31 <= v < 2**31 else None


def python_decimal(text):
    if text is None or not DEC_RE.match(text):
        return None
    return float(text.strip())


TEXTS = st.one_of(st.none(), st.text(alphabet=" \t+-.eE0123456789xM", max_size=8),
                  st.integers(-2**33, 2**33).map(str))


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=30))
def test_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(clean_int("s").alias("i"), decimal_or_null("s").alias("d")).collect()
    assert [r.i for r in got] == [python_int(v) for v in values]
    assert [r.d for r in got] == [python_decimal(v) for v in values]


def test_daily_document_invariants(spark, medium_tables):
    docs = archive.archive_daily_summary(spark, medium_tables)
    bad = docs.filter((F.size("times") != F.size("winds"))
                      | ~F.equal_null(F.col("maxWS"), F.array_max("winds"))
                      | (F.size("times") == 0))
    assert bad.count() == 0


def test_known_and_unknown_partition_the_readings(spark, medium_tables):
    all_rows = archive.archive_hourly_readings(spark, medium_tables).select("file_name", "line_no")
    known = archive.archive_known_station_readings(spark, medium_tables).select("file_name", "line_no")
    unknown = archive.archive_unknown_station_readings(spark, medium_tables).select("file_name", "line_no")
    assert known.count() + unknown.count() == all_rows.count()
    assert known.union(unknown).distinct().count() == all_rows.count()


# What the writing jobs store; the reports of the same results read finished files.
def catalog_rows(spark, tables):
    return station_operators.build_catalog(read_table(spark, tables, "station_lines"))


def wind_messages(spark, tables):
    return response_operators.extract_wind_messages(read_table(spark, tables, "api_responses"))


def compacted_documents(spark, tables):
    docs = observation_operators.scan_documents(read_table(spark, tables, "observation_hits"))
    return daily_operators.daily_documents(daily_operators.keep_dated(docs), precombine=True)


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


READINGS = st.lists(
    st.tuples(st.sampled_from([(1.0, 2.0), (1.0, 2.5), (-3.25, 4.0)]), st.sampled_from(["20170101", "20170102"]),
              st.sampled_from(["0000", "0100", "0153", "2359"]), st.one_of(st.none(), st.integers(0, 40))),
    min_size=1, max_size=40)


def _readings_frame(spark, rows):
    return spark.createDataFrame([(lon, lat, d, t, w) for (lon, lat), d, t, w in rows],
                                 "lon double, lat double, date string, time string, wind int")


@settings(max_examples=15, deadline=None)
@given(READINGS)
def test_precombined_documents_equal_plain(spark, rows):
    from windlytics.operators import daily
    df = _readings_frame(spark, rows)
    plain = sorted(map(tuple, daily.daily_documents(df).collect()), key=repr)
    assert plain == sorted(map(tuple, daily.daily_documents(df, precombine=True).collect()), key=repr)


@settings(max_examples=6, deadline=None)
@given(READINGS, st.lists(st.integers(0, 2), min_size=40, max_size=40))
def test_batched_merge_equals_one_pass(spark, rows, batch_of):
    import tempfile

    from windlytics.operators import daily
    from windlytics.sinks.documents import merge_daily_documents, read_documents
    store = tempfile.mkdtemp(prefix="windlytics-merge-") + "/store"
    for b in range(3):
        part = [r for r, k in zip(rows, batch_of) if k == b]
        if part:
            merge_daily_documents(_readings_frame(spark, part), store, b, granularity="month")
    got = sorted(map(tuple, read_documents(spark, store).collect()), key=repr)
    want = sorted(map(tuple, daily.daily_documents(_readings_frame(spark, rows)).collect()), key=repr)
    assert got == want
