"""Archive operators on small hand-made objects, including odd lines."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from windlytics.operators import archive, daily, stations


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


# Made-up snapshot files for the test, with deliberately broken lines (bad coordinate,
# empty id, empty line) and a repeated id.
SNAPSHOTS = {
    "200706station.txt": ["WBAN|Name|Latitude|Longitude|TimeZone", "00102|ALPHA|34.0|-93.0|-6",
                          "00108|BRAVO|61.85|-165.567|-9"],
    "201701station.txt": ["Name|Wban Number|longitude|latitude|TimeZone\r", "ALPHA|00102|-93.5|34.5|-6\r",
                          "ALPHA|00102|-93.06583|34.09972|-6\r", "CHARLIE|00109|-159.05|58.983|-9\r",
                          "DELTA|00110|M|58.9|-9\r", "ECHO||1.0|2.0|-9\r", "\r"],
    "201702station.txt": ["WBAN|Name|Latitude|Longitude|TimeZone", "00102|ALPHA|1.0|1.0|-6"],
}

# Made-up hourly archive objects for the test: a repeated header, bad winds, an unknown
# station, a short date and a line cut short.
HOURLY = {
    "a_hourly.txt": ["WBAN,Date,Time,StationType,WindSpeed,WindDirection", "00102,20170101,0253,11, 12,190",
                     "00102,20170101,0053,11,7,180", "00102,20170101,0153,11,M,180",
                     "WBAN,Date,Time,StationType,WindSpeed,WindDirection", "00108,20170101,0056,11,,000",
                     "99999,20170101,0053,11,40,200", "00109,2017,0053,11,9,200", "00102,20170101"],
    "b_hourly.txt": ["Wban Number, YearMonthDay, Time, Wind Speed (kt), Station Type, Wind Direction",
                     "00109,20070601,0015,5.0,AO2,090", "00109,20070601,0115,21,AO2,090\r"],
}


def test_catalog_merge(spark):
    cat = stations.build_catalog(_lines(spark, SNAPSHOTS))
    got = {r.wban: (r.lat, r.lon, r.month) for r in cat.collect()}
    assert got == {"00102": (34.09972, -93.06583, "201701"), "00108": (61.85, -165.567, "200706"),
                   "00109": (58.983, -159.05, "201701")}


def test_snapshot_rejects_reasons(spark):
    rej = {r.line_no: r.reason for r in stations.snapshot_rejects(_lines(spark, SNAPSHOTS)).collect()}
    assert rej == {5: "bad_coordinate", 6: "empty_id", 7: "too_few_fields"}


def test_retired_stations_and_gaps(spark):
    lines = _lines(spark, SNAPSHOTS)
    retired = [tuple(r) for r in stations.retired_stations(lines).collect()]
    assert retired == [("200706", "201701", "00108")]
    assert stations.month_gaps(lines).count() == 114
    with pytest.raises(ValueError):
        stations.require_no_gaps(lines)


def test_layouts_and_readings(spark):
    lines = _lines(spark, HOURLY)
    layouts = {r.file_name: tuple(r)[1:] for r in archive.archive_layouts(lines).collect()}
    assert layouts == {"a_hourly.txt": (",", 1, 2, 3, 5), "b_hourly.txt": (", ", 1, 2, 3, 4)}
    readings = archive.hourly_readings(lines)
    assert readings.count() == 8
    rejects = [r.line_no for r in archive.line_rejects(lines).collect()]
    assert rejects == [9]
    winds = {(r.file_name, r.line_no): r.wind for r in readings.collect()}
    assert winds[("a_hourly.txt", 2)] == 12 and winds[("a_hourly.txt", 4)] is None
    assert winds[("b_hourly.txt", 2)] is None and winds[("b_hourly.txt", 3)] == 21


def test_daily_documents(spark):
    cat = stations.build_catalog(_lines(spark, SNAPSHOTS))
    located = archive.attach_coordinates(archive.hourly_readings(_lines(spark, HOURLY)), cat)
    docs = {(tuple(r.location), r.date): (r.maxWS, r.times, r.winds)
            for r in daily.daily_documents(daily.keep_dated(located)).collect()}
    assert docs == {
        ((-93.06583, 34.09972), "20170101"): (12, ["0053", "0153", "0253"], [7, None, 12]),
        ((-165.567, 61.85), "20170101"): (None, ["0056"], [None]),
        ((-159.05, 58.983), "20070601"): (21, ["0015", "0115"], [None, 21]),
    }
    unknown = archive.unknown_station_readings(archive.hourly_readings(_lines(spark, HOURLY)), cat)
    assert [r.wban for r in unknown.collect()] == ["99999"]


@pytest.mark.parametrize("header", ["WBAN,Date,Time,WindSpeed", "WBAN,Date,Time,A,B,C"])
def test_bad_header_fails(spark, header):
    lines = _lines(spark, {"x_hourly.txt": [header, "00102,20170101,0053,5,1,1"]})
    with pytest.raises(PySparkException):
        archive.archive_layouts(lines).collect()


def test_precombined_series_equal_plain(spark):
    rows = [(1.0, 2.0, "20170101", t, w) for t, w in [("01", 3), ("01", 3), ("00", None), ("01", None),
                                                       ("02", 5), ("01", 3), ("00", None)]]
    readings = spark.createDataFrame(rows, "lon double, lat double, date string, time string, wind int")
    plain = daily.daily_documents(readings).collect()
    combined = daily.daily_documents(readings, precombine=True).collect()
    assert plain == combined
    assert plain[0].winds == [None, None, None, 3, 3, 3, 5]


def test_results_do_not_depend_on_partitioning(spark):
    lines = _lines(spark, HOURLY)
    cat = stations.build_catalog(_lines(spark, SNAPSHOTS))

    def docs(df):
        located = archive.attach_coordinates(archive.hourly_readings(df), cat)
        return sorted(map(tuple, daily.daily_documents(located).collect()), key=repr)

    assert docs(lines) == docs(lines.repartition(5, F.rand(7)))


def test_object_without_header_line_fails(spark):
    # Made-up lines for the test: object b.txt has lost its first line.
    lines = spark.createDataFrame(
        [("a.txt", 1, "WBAN,Date,Time,StationType,WindSpeed,WindDirection"), ("a.txt", 2, "00102,20170101,0253,11,12,190"),
         ("b.txt", 2, "00102,20170101,0353,11,12,190")], "file_name string, line_no int, line string")
    cat = spark.createDataFrame([("00102", 1.0, 2.0)], "wban string, lat double, lon double")
    with pytest.raises(PySparkException, match="without a header line"):
        daily.daily_documents(daily.keep_dated(archive.attach_coordinates(archive.hourly_readings(lines), cat))).collect()


def test_dimension_over_the_bound_is_not_broadcast(spark):
    from windlytics.operators.dimensions import bounded_broadcast
    numbers = spark.range(5).withColumnRenamed("id", "k")
    for bound, count in ((1 << 20, 1), (0, 0)):
        joined = spark.range(10).withColumnRenamed("id", "k").join(bounded_broadcast(numbers, bound), "k")
        assert joined._jdf.queryExecution().analyzed().toString().count("ResolvedHint (strategy=broadcast)") == count
        assert joined.count() == 5


def test_files_landed_between_jobs_count(spark, scratch):
    # Made-up lines for the test.
    header = "WBAN,Date,Time,StationType,WindSpeed,WindDirection"
    schema = "file_name string, line_no int, line string"
    land = lambda name, wban: spark.createDataFrame(
        [(name, 1, header), (name, 2, f"{wban},20170101,0253,11,12,190")], schema).write.mode("append").parquet(f"{scratch}/lines")
    place = lambda wban: spark.createDataFrame([(wban, 1.0, 2.0)], "wban string, lat double, lon double").write.mode(
        "append").parquet(f"{scratch}/stations")
    located = lambda: archive.attach_coordinates(
        archive.hourly_readings(spark.read.parquet(f"{scratch}/lines")), spark.read.parquet(f"{scratch}/stations")).count()
    land("a.txt", "00102")
    place("00102")
    assert located() == 1
    land("b.txt", "00103")
    place("00103")
    assert located() == 2
