"""The live jobs: documents, windowed scores, the latest-score table and daily upkeep.

Every job is a Structured Streaming query over the topic with its own checkpoint, so a
restart resumes where the last committed micro-batch ended:

* :func:`start_intake` reads and parses the topic once into a store of messages, which the other
  jobs can take in place of the topic.
* :func:`start_observation_ingest` appends one observation document per valid message with
  the file sink (exactly-once through its commit log) and quarantines the rest.
* :func:`start_scores` keeps sliding-window statistics in the state store (watermarked on
  the window's time column, so state stays bounded), and per micro-batch writes the updated
  windows to a log and the newest scored window per location to the latest-score table.
* :func:`start_event_scores` keeps such windows by the readings' own time, with state bounded by arrival.
* :func:`start_daily_upkeep` merges each micro-batch into the daily document store; a late
  message updates its day, however late it is.
* :func:`start_windowed_log` runs any windowed aggregate in update mode into a log.

``trigger`` is passed to ``DataStreamWriter.trigger``: by default every second for documents,
every 300 s (one window slide) for scores and every minute for the daily upkeep, or
``{"availableNow": True}`` to process what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windlytics.functions import epoch_window_start
from windlytics.operators import messages
from windlytics.operators.scoring import SCORE_COLUMNS, sliding_stoke, with_stoke
from windlytics.sinks.documents import merge_daily_documents
from windlytics.sinks.keyed import append_batch, read_newest
from windlytics.sinks.paths import make_folder

DEFAULT_TRIGGER = {"processingTime": "1 second"}
# The daily upkeep rewrites the day partitions it touches; a minute of messages per rewrite
# keeps that affordable when a day's documents are large.
DAILY_UPKEEP_TRIGGER = {"processingTime": "1 minute"}
# Scores are refreshed once per window slide: every 300 s of arrival time.
SCORE_TRIGGER = {"processingTime": "300 seconds"}
# Arrival-time windows: rows are at most this far behind the newest arrival already seen.
ARRIVAL_WATERMARK = "10 minutes"

SCORE_DDL = ("lon double, lat double, window_start timestamp, window_end timestamp, n bigint, "
             "mean_wind double, sd_wind double, stoke double")
EVENT_PART_DDL = ("lon double, lat double, window_start timestamp, window_end timestamp, arrived timestamp, n bigint, "
                  "sum_wind bigint, sum_square decimal(38,0)")
LATEST_DDL = "lon double, lat double, window_start timestamp, window_end timestamp, stoke double"


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)))


def start_intake(topic: DataFrame, messages_path: str, checkpoint_dir: str,
                 trigger: dict | None = None) -> tuple[StreamingQuery, DataFrame]:
    """Parse the topic into ``messages_path``; the query, and the stored messages as a stream.

    However many jobs take that stream, each message is read from the topic and parsed once. With
    an ``availableNow`` trigger all messages there are stored on return.
    """
    spark, parsed = topic.sparkSession, messages.classify_messages(topic)
    make_folder(spark, messages_path)  # a stream can't start from a missing folder
    query = _writer(parsed, f"{checkpoint_dir}/intake", trigger).format("parquet").start(messages_path)
    if trigger and trigger.get("availableNow"):
        run_until_done([query])
    return query, spark.readStream.schema(parsed.schema).parquet(messages_path)


def start_observation_ingest(topic: DataFrame, docs_path: str, rejects_path: str, checkpoint_dir: str,
                             trigger: dict | None = None) -> list[StreamingQuery]:
    """Append observation documents and quarantined messages, each sink with its own checkpoint."""
    docs = messages.to_observation_documents(messages.parse_messages(topic))
    rejects = messages.message_rejects(topic)
    q_docs = _writer(docs, f"{checkpoint_dir}/documents", trigger).format("parquet").start(docs_path)
    q_rej = _writer(rejects, f"{checkpoint_dir}/rejects", trigger).format("parquet").start(rejects_path)
    return [q_docs, q_rej]


def score_stream(topic: DataFrame, ts: str = "broker_time", watermark: str = ARRIVAL_WATERMARK,
                 length_s: int = 600, slide_s: int = 300) -> DataFrame:
    """Sliding stoke scores of valid messages over ``ts``, which the topic sets, not the senders' clocks."""
    obs = messages.parse_messages(topic).withWatermark(ts, watermark)
    return sliding_stoke(obs, ts, ["lon", "lat"], length_s, slide_s)


def latest_candidates(scores: DataFrame) -> DataFrame:
    """Per location, the scored window with the greatest start within ``scores``."""
    scored = scores.filter(F.col("stoke").isNotNull())
    best = F.max_by(F.struct("window_start", "window_end", "stoke"), "window_start")
    return (scored.groupBy("lon", "lat").agg(best.alias("b"))
            .select("lon", "lat", "b.window_start", "b.window_end", "b.stoke"))


def start_scores(topic: DataFrame, scores_log: str, latest_table: str, checkpoint_dir: str,
                 trigger: dict | None = None, **score_args) -> StreamingQuery:
    """Windowed scores into a log and the latest-score table, appended per micro-batch."""
    scores = score_stream(topic, **score_args)
    checkpoint = f"{checkpoint_dir}/scores"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            append_batch(batch, scores_log, checkpoint, batch_id)
            append_batch(latest_candidates(batch), latest_table, checkpoint, batch_id)
        batch.unpersist()

    return _writer(scores, checkpoint, trigger or SCORE_TRIGGER, "update").foreachBatch(each_batch).start()


def read_scores(spark: SparkSession, scores_log: str) -> DataFrame:
    """The newest score of every window and location."""
    return read_newest(spark, scores_log, ["lon", "lat", "window_start"], SCORE_DDL)


def read_latest_scores(spark: SparkSession, latest_table: str) -> DataFrame:
    """The current score of every location: that of its latest scored window."""
    return read_newest(spark, latest_table, ["lon", "lat"], LATEST_DDL, order=("window_start",))


def start_event_scores(topic: DataFrame, parts_log: str, checkpoint: str, trigger: dict | None = None, max_delay_s: int = 600,
                       length_s: int = 600, slide_s: int = 300) -> StreamingQuery:
    """Sliding wind sums by the readings' own event time, for :func:`read_event_scores`.

    Messages that arrived more than ``max_delay_s`` after their event time are left out. A sender's clock
    can't close the windows of others: each window is kept in parts by arrival time, which the topic sets.
    A part leaves the state once arrivals have passed it, so the state stays small however long the stream runs.
    """
    obs = messages.with_delay(messages.parse_messages(topic)).where(F.col("delay_s") <= max_delay_s).withWatermark("broker_time", ARRIVAL_WATERMARK)
    first = F.unix_seconds(epoch_window_start("event_time", slide_s))
    starts = F.array(*[F.timestamp_seconds(first - shift) for shift in range(0, length_s, slide_s)])
    wind = F.col("wind").cast("bigint")
    parts = (obs.select("lon", "lat", "wind", "broker_time", F.explode(starts).alias("window_start"))
             .groupBy(F.window("broker_time", f"{length_s} seconds").alias("arrived"), "lon", "lat", "window_start")
             .agg(F.count("wind").alias("n"), F.sum("wind").alias("sum_wind"), F.sum((wind * wind).cast("decimal(19,0)")).cast("decimal(38,0)").alias("sum_square"))
             .select("lon", "lat", "window_start", (F.col("window_start") + F.make_dt_interval(secs=F.lit(length_s))).alias("window_end"),
                     F.col("arrived.start").alias("arrived"), "n", "sum_wind", "sum_square"))
    return start_windowed_log(parts, parts_log, checkpoint, trigger or SCORE_TRIGGER)


def read_event_scores(spark: SparkSession, parts_log: str) -> DataFrame:
    """The newest score of every window and location, from the parts that :func:`start_event_scores` keeps."""
    parts = read_newest(spark, parts_log, ["lon", "lat", "window_start", "arrived"], EVENT_PART_DDL)
    sums = parts.groupBy("lon", "lat", "window_start", "window_end").agg(*[F.sum(c).alias(c) for c in ("n", "sum_wind", "sum_square")])
    n, total = F.col("n"), F.col("sum_wind").cast("decimal(19,0)")
    # Exact until the division, so that strong winds don't cost the deviation its digits.
    spread = (n.cast("decimal(19,0)") * F.col("sum_square") - total * total).cast("double")
    moments = sums.withColumns({"mean_wind": F.when(n > 0, F.col("sum_wind") / n), "sd_wind": F.when(n > 1, F.sqrt(spread / (n * (n - 1))))})
    return with_stoke(moments).select(*SCORE_COLUMNS)


def start_windowed_log(aggregated: DataFrame, log_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Any watermarked windowed aggregate, its updated rows appended per micro-batch."""
    return (_writer(aggregated, checkpoint, trigger, "update")
            .foreachBatch(lambda batch, batch_id: append_batch(batch, log_path, checkpoint, batch_id)).start())


def start_daily_upkeep(topic: DataFrame, store_path: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep daily documents per location current from the topic, late messages included."""
    obs = messages.parse_messages(topic).select("lon", "lat", "date", "time", "wind")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if not batch.isEmpty():
            merge_daily_documents(batch, store_path, batch_id, granularity="day", precombine=True, source=checkpoint_dir)
        batch.unpersist()

    return _writer(obs, f"{checkpoint_dir}/daily", trigger or DAILY_UPKEEP_TRIGGER).foreachBatch(each_batch).start()


def start_preview(topic: DataFrame, checkpoint_dir: str, rows: int = 10, trigger: dict | None = None,
                  on_batch: Callable[[str, DataFrame, int], None] | None = None) -> list[StreamingQuery]:
    """Print the first ``rows`` rows of every micro-batch of scores and of observations.

    ``on_batch(name, first_rows, batch_id)`` additionally receives each printed sample.
    """
    observations = messages.to_observation_documents(messages.parse_messages(topic))
    scores = score_stream(topic)

    def printer(name: str):
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            head = batch.limit(rows)
            print(f"-------- {name}, batch {batch_id} --------")
            head.show(rows, truncate=False)
            if on_batch:
                on_batch(name, head, batch_id)
        return each_batch

    q_scores = _writer(scores, f"{checkpoint_dir}/preview_scores", trigger, "update") \
        .foreachBatch(printer("scores")).start()
    q_obs = _writer(observations, f"{checkpoint_dir}/preview_observations", trigger) \
        .foreachBatch(printer("observations")).start()
    return [q_scores, q_obs]


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait until all ``queries`` have ended. If one fails, stop the others and raise its failure."""
    try:
        while not all([q.awaitTermination(1) for q in queries]):
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
