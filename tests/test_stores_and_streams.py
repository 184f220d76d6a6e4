"""Stores and streaming jobs: final results equal the batch computation of the same thing."""

from pyspark.sql import functions as F

from windlytics.operators import daily
from windlytics.plans import archive, catalog, live, stations
from windlytics.sinks.documents import merge_daily_documents, read_daily_documents, read_documents, write_daily_documents
from windlytics.sinks.keyed import append_batch, read_newest
from windlytics.sources.tables import WIND_MESSAGES, read_table
from windlytics.streaming.alerts import SPELL_DDL, read_spells, start_alerts
from windlytics.streaming.live import read_latest_scores, read_scores
from windlytics.streaming.restart import live_paths, run_live_pipeline, start_live_pipeline
from tests.compare import normalise, spark_rows


def _same(a, b, digits=6):
    assert normalise(spark_rows(a), digits) == normalise(spark_rows(b), digits)


def test_upsert_store_equals_one_pass_summary(spark, small_tables):
    _same(archive.archive_daily_upsert(spark, small_tables), archive.archive_daily_summary(spark, small_tables))


def test_merge_is_idempotent_and_leaves_other_days(spark, scratch):
    # Made-up readings for the test: a second batch brings a late reading with no wind.
    rows = [(1.0, 2.0, "20170101", "0100", 5), (1.0, 2.0, "20170102", "0100", 6)]
    first = spark.createDataFrame(rows, "lon double, lat double, date string, time string, wind int")
    late = spark.createDataFrame([(1.0, 2.0, "20170101", "0000", None)], first.schema)
    store = f"{scratch}/store"
    merge_daily_documents(first, store, 0)
    merge_daily_documents(late, store, 1)
    once = sorted(map(tuple, read_documents(spark, store).collect()), key=repr)
    merge_daily_documents(late, store, 1)
    twice = sorted(map(tuple, read_documents(spark, store).collect()), key=repr)
    assert once == twice
    assert once == [([1.0, 2.0], "20170101", 5, ["0000", "0100"], [None, 5]),
                    ([1.0, 2.0], "20170102", 6, ["0100"], [6])]


def test_rerun_of_daily_write_replaces_days(spark, small_tables, scratch):
    docs = archive.archive_daily_summary(spark, small_tables)
    path = f"{scratch}/daily"
    write_daily_documents(docs, path)
    write_daily_documents(docs, path)
    _same(read_daily_documents(spark, path), docs)


def test_catalog_json_parses_back_to_the_build(spark, small_tables):
    written = catalog.catalog_json_write(spark, small_tables)
    row = written.first()
    as_file = spark.createDataFrame([("c.json", None, row.catalog)], "file_name string, written_at timestamp, content string")
    from windlytics.operators.catalog import read_catalog_entries
    back = read_catalog_entries(as_file).select("wban", "lat", "lon")
    built = stations.station_catalog_build(spark, small_tables).select("wban", "lat", "lon")
    _same(back, built)
    assert row.n_stations == built.count()


def test_topic_table_reads_in_batch(spark, small_tables):
    assert read_table(spark, small_tables, WIND_MESSAGES).count() > 0


def test_newest_row_of_each_key(spark, scratch):
    ddl, path = "k int, at int, v int", f"{scratch}/log"
    assert read_newest(spark, path, ["k"], ddl).count() == 0
    # The third batch is written twice, as after a failure; then another stream starts at 0 again.
    for stream, number, rows in [("a", 0, [(1, 5, 10), (2, 5, 20)]), ("a", 1, [(1, 4, 11)]), ("a", 2, [(3, 1, 30)]), ("a", 2, [(3, 1, 30)]),
                                 ("b", 0, [(2, 5, 21), (3, 0, 31)])]:
        append_batch(spark.createDataFrame(rows, ddl), path, stream, number)
    assert sorted(map(tuple, read_newest(spark, path, ["k"], ddl).collect())) == [(1, 4, 11), (2, 5, 21), (3, 0, 31)]
    assert sorted(map(tuple, read_newest(spark, path, ["k"], ddl, order=("at",)).collect())) == [(1, 5, 10), (2, 5, 21), (3, 1, 30)]


def test_new_stream_writes_after_an_old_one(spark, small_tables, scratch):
    from windlytics.sources.topic import stream_topic
    from windlytics.streaming import live as live_jobs

    # Made-up older score of a location that no message of the topic has, in batch 7 of another stream.
    old = spark.sql("select 1D lon, 2D lat, timestamp'2016-01-01' window_start, timestamp'2016-01-01' window_end, 3D stoke")
    append_batch(old, f"{scratch}/latest", "old", 7)
    topic = f"{scratch}/topic"
    read_table(spark, small_tables, WIND_MESSAGES).write.parquet(topic)
    for checkpoint in ("first", "second"):
        live_jobs.run_until_done([live_jobs.start_scores(
            stream_topic(spark, topic), f"{scratch}/log", f"{scratch}/latest", f"{scratch}/{checkpoint}", {"availableNow": True})])
    _same(read_latest_scores(spark, f"{scratch}/latest"), live.latest_score_upsert(spark, small_tables).unionByName(old))
    log = read_scores(spark, f"{scratch}/log")
    _same(log, live.live_stoke_scores(spark, small_tables).select(*log.columns))


def test_alerts_go_on_after_a_restart(spark, medium_tables, scratch):
    from windlytics.sources.topic import stream_topic
    from windlytics.streaming import live as live_jobs

    topic = read_table(spark, medium_tables, WIND_MESSAGES)
    cuts = [None, *topic.selectExpr("unix_micros(broker_time) t").approxQuantile("t", [0.3, 0.5, 0.7], 0.0), None]
    once = {"availableNow": True}
    for low, high in zip(cuts, cuts[1:]):
        at = F.unix_micros("broker_time")
        part = topic.where((at > (low or 0)) & (at <= (high or 1e18)))
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        # Both queries stop here and start again from their checkpoints.
        live_jobs.run_until_done([live_jobs.start_scores(stream_topic(spark, f"{scratch}/topic"), f"{scratch}/log", f"{scratch}/latest",
                                                         f"{scratch}/ck", once)])
        live_jobs.run_until_done([start_alerts(spark, f"{scratch}/log", live_jobs.SCORE_DDL, f"{scratch}/spells", f"{scratch}/ck/alerts", once)])
    got = read_spells(spark, f"{scratch}/spells")
    _same(got, live.stoke_alerts(spark, medium_tables))
    raised = spark.read.schema(SPELL_DDL).parquet(f"{scratch}/spells").where("alert").groupBy("lon", "lat", "started_at").count()
    assert raised.where("count > 1").isEmpty() and got.join(raised, ["lon", "lat", "started_at"], "left_anti").isEmpty()


def test_new_stream_on_an_old_store_keeps_its_readings(spark, scratch):
    # Made-up readings for the test: batches 5 and 6 of one stream, then batches 0 of others.
    store = f"{scratch}/renumbered"
    reading = lambda time: spark.createDataFrame([(1.0, 2.0, "20170101", time, 9)], "lon double, lat double, date string, time string, wind int")
    for time, batch, source in (("0100", 5, "a"), ("0200", 6, "a"), ("0300", 0, "b"), ("0400", 0, "c"), ("0400", 0, "c")):
        merge_daily_documents(reading(time), store, batch, source=source)
    assert read_documents(spark, store).first()["times"] == ["0100", "0200", "0300", "0400"]


def test_topic_stored_as_a_folder_reads_the_same(spark, small_tables, scratch):
    import os

    from windlytics.plans import live
    topic = spark.read.parquet(os.path.join(small_tables, "wind_messages.parquet"))
    topic.repartition(3).write.parquet(f"{scratch}/wind_messages.parquet")
    for job in (live.live_stoke_scores, live.event_time_stoke):
        rows = lambda folder, job=job: sorted((r["lon"], r["lat"], r["window_start"], r["n"]) for r in job(spark, folder).collect())
        assert rows(scratch) == rows(small_tables) != []


def test_live_pipeline_reads_the_topic_once_and_resumes(spark, small_tables, scratch):
    topic = read_table(spark, small_tables, WIND_MESSAGES)
    source, work = f"{scratch}/topic", f"{scratch}/live"
    half = topic.agg(F.expr("percentile_approx(broker_time, 0.5)")).first()[0]
    topic.filter(F.col("broker_time") <= half).write.parquet(source)
    run_live_pipeline(spark, source, work, {"availableNow": True})
    topic.filter(F.col("broker_time") > half).write.mode("append").parquet(source)
    # The second run is a continuous one: all its queries run side by side until they are stopped.
    queries = start_live_pipeline(spark, source, work, {"processingTime": "1 second"})
    for q in queries:
        q.processAllAvailable()
    read_topic = [q for q in queries if any(s.description.endswith("/topic]") for s in q.lastProgress.sources)]
    for q in queries:
        q.stop()
    assert len(read_topic) == 1
    paths = live_paths(work)
    want = live.live_observation_ingest(spark, small_tables)
    _same(spark.read.parquet(paths["documents"]).select(*want.columns), want)
    _same(read_latest_scores(spark, paths["latest"]), live.latest_score_upsert(spark, small_tables))
