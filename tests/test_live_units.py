"""Messages, responses, observation documents, scores and the grid on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from windlytics.operators import daily, messages, observations, responses, scoring

# Made-up topic messages for the test, including deliberately malformed ones.
MESSAGES = ["-93.06583,34.09972,10,20170201,120000", "-93.06583,34.09972,20,20170201,120200",
            "-93.06583,34.09972,30,20170201,120500", "-93.06583,34.09972,NA,20170201,120600",
            "-165.567,61.85,5,20170201,120100", "-165.567,61.85,5,20170201,120300", "not,a,message",
            None, "", "1,2,3,20170230,120000", "x,2,3,20170201,120000"]


def _topic(spark, values):
    t0 = dt.datetime(2017, 2, 1, 12, 0, 0)
    rows = [("wind_obs", 0, i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, broker_time timestamp, value string")


def test_message_parse_and_rejects_partition_the_topic(spark):
    topic = _topic(spark, MESSAGES)
    ok = messages.parse_messages(topic)
    rej = {r.offset: r.reason for r in messages.message_rejects(topic).collect()}
    assert ok.count() == 6
    assert rej == {6: "field_count", 7: "null_value", 8: "field_count", 9: "bad_time", 10: "bad_coordinate"}


def test_encode_then_parse_round_trip(spark):
    obs = messages.parse_messages(_topic(spark, MESSAGES))
    encoded = messages.encode_messages(obs).select("partition", "offset", "broker_time", "value")
    again = messages.parse_messages(encoded.withColumn("topic", F.lit("t")))
    cols = ["offset", "lon", "lat", "wind", "date", "time"]
    assert sorted(map(tuple, obs.select(*cols).collect())) == sorted(map(tuple, again.select(*cols).collect()))


def test_sliding_stoke_by_event_time(spark):
    obs = messages.parse_messages(_topic(spark, MESSAGES))
    scores = scoring.sliding_stoke(obs, "event_time")
    got = {(r.lon, r.window_start.strftime("%H:%M")): (r.n, r.mean_wind, r.sd_wind, r.stoke)
           for r in scores.collect()}

    def rounded(v):
        return tuple(None if x is None else round(x, 6) for x in v)

    assert rounded(got[(-165.567, "11:55")]) == (2, 5.0, 0.0, 0.0)
    assert rounded(got[(-165.567, "12:00")]) == (2, 5.0, 0.0, 0.0)
    assert rounded(got[(-93.06583, "11:55")]) == (2, 15.0, 7.071068, 14.132269)
    assert rounded(got[(-93.06583, "12:00")]) == (3, 20.0, 10.0, 18.181818)
    assert rounded(got[(-93.06583, "12:05")]) == (1, 30.0, None, None)
    assert len(got) == 5


# Made-up weather-service bodies for the test, including an error page and truncated JSON.
RESPONSES = [
    ('{"currentobservation": {"Winds": "12"}}', 12, None), ('{"currentobservation": {"Winds": 12.7}}', 12, None),
    ('{"currentobservation": {"Winds": "12.7"}}', 0, None), ('{"currentobservation": {"Winds": "NA"}}', 0, None),
    ('{"currentobservation": {"Winds": null}}', 0, None), ("{}", 0, None), ("<html>", None, "not_json"),
    (None, None, "no_body"), ('{"currentobservation": {"Winds": 0}}', 0, None), ('{"currentobs', None, "not_json"),
    ('{"currentobservation": {"Winds": 7}} trailing', None, "not_json"), ("{} {}", None, "not_json"),
    ("{}, {}", None, "not_json"), ("1],[2", None, "not_json"), ("{'Winds': 7}", None, "not_json"), ("", None, "not_json"),
    ('{"id": 1, "id": 2, "currentobservation": {"Winds": 3, "Winds": " +7"}}\n', 7, None), ("[1, 2]", 0, None),
    ('{"currentobservation": "closed"}', 0, None), ('{"currentobservation": {"winds": 7}}', 0, None), ("null", 0, None),
]


def _responses(spark):
    t = dt.datetime(2017, 2, 1, 12, 0, 0, 500000)
    rows = [(i, 34.09972, -93.06583, t, 200, b) for i, (b, _, _) in enumerate(RESPONSES)]
    return spark.createDataFrame(rows, "response_id bigint, lat double, lon double, fetched_at timestamp, "
                                       "http_status int, body string")


def test_response_winds_and_rejects(spark):
    df = _responses(spark)
    winds = {r.response_id: r.wind for r in responses.extract_wind_messages(df).collect()}
    rejects = {r.response_id: r.reason for r in responses.response_rejects(df).collect()}
    for i, (_, wind, reason) in enumerate(RESPONSES):
        assert winds.get(i) == wind
        assert rejects.get(i) == reason
    first = responses.extract_wind_messages(df).filter("response_id = 0").first()
    assert first.value == "-93.06583,34.09972,12,20170201,120000"
    report = responses.station_down_report(df).first()
    assert (report.n_responses, report.n_rejected, report.n_defaulted) == (21, 9, 8)


def test_response_rejects_match_python_json(spark, medium_tables):
    import json

    from windlytics.sources.tables import read_table
    df = read_table(spark, medium_tables, "api_responses")

    def readable(body):
        try:
            json.loads(body)
            return True
        except (TypeError, ValueError):
            return False

    expected = {r.response_id for r in df.select("response_id", "body").collect() if not readable(r.body)}
    got = {r.response_id for r in responses.response_rejects(df).collect()}
    assert got == expected


# Made-up index hits for the test: a repeated export, broken locations, a short date.
HITS = [
    ("a", {"location": ["-165.567", "61.85"], "date": "20170201", "time": "120300", "wind": 9}),
    ("b", {"location": ["-165.567", "61.85"], "date": "20170201", "time": "120100", "wind": None}),
    ("c", {"location": ["-165.567", "61.850"], "date": "20170202", "time": "000000", "wind": 4}),
    ("c", {"location": ["-165.567", "61.850"], "date": "20170202", "time": "000000", "wind": 4}),
    ("d", {"location": ["-165.567"], "date": "20170202", "time": "000000", "wind": 4}),
    ("e", {"location": None, "date": "20170202", "time": "000000", "wind": 4}),
    ("f", {"location": ["-165.567", "61.85"], "date": "2017", "time": "000000", "wind": 4}),
    ("g", {"location": ["-165.567", "61.85"], "date": "20170201", "time": "120300", "wind": 9}),
]


def test_observation_compaction(spark):
    hits = spark.createDataFrame(
        [(i, "stream_test", "inputs", 1.0, s) for i, s in HITS],
        "_id string, _index string, _type string, _score double, "
        "_source struct<location: array<string>, date: string, time: string, wind: bigint>")
    docs = daily.daily_documents(daily.keep_dated(observations.scan_documents(hits)), precombine=True)
    got = {(tuple(r.location), r.date): (r.maxWS, r.times, r.winds) for r in docs.collect()}
    assert got == {((-165.567, 61.85), "20170201"): (9, ["120100", "120300", "120300"], [None, 9, 9]),
                   ((-165.567, 61.85), "20170202"): (4, ["000000"], [4])}
    dups = observations.duplicate_documents(hits).collect()
    assert [(r.time, r.n_ids) for r in dups] == [("120300", 2)]
