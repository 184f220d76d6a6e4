"""The live jobs run over the landed topic as a stream, to their final results.

Each function reads ``wind_messages`` with the streaming file source, runs the live query
with an ``availableNow`` trigger and its own checkpoints under the shared folder, and returns
the resulting store. The same streaming code runs against a broker with
:func:`windlytics.sources.topic.stream_topic`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlytics.operators import catalog, messages, stations
from windlytics.operators.scoring import sliding_wind_sum
from windlytics.session import new_work_path
from windlytics.sinks.documents import read_documents
from windlytics.sinks.keyed import read_newest
from windlytics.sinks.paths import is_folder
from windlytics.sources.tables import STATION_LINES, WIND_MESSAGES, read_table, table_path
from windlytics.sources.topic import stream_topic
from windlytics.streaming import alerts, live

ONCE = {"availableNow": True}
SUM_DDL = "lon double, lat double, window_start timestamp, window_end timestamp, n bigint, sum_wind bigint"
GLOBAL_SUM_DDL = "window_start timestamp, window_end timestamp, n bigint, sum_wind bigint"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic as a stream, stored as one file or as a folder of part files."""
    path = table_path(tables_dir, WIND_MESSAGES)
    if is_folder(spark, path):
        return stream_topic(spark, path)
    return stream_topic(spark, tables_dir, file_glob=f"{WIND_MESSAGES}.parquet")


def live_observation_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation documents stored from the whole topic, one per valid message."""
    work = new_work_path(spark, "observation_ingest")
    # The topic is read and parsed once for both the documents and the rejects.
    _, stored = live.start_intake(_topic(spark, tables_dir), f"{work}/messages", f"{work}/checkpoints", ONCE)
    live.run_until_done(live.start_observation_ingest(stored, f"{work}/documents", f"{work}/rejects", f"{work}/checkpoints", ONCE))
    return spark.read.parquet(f"{work}/documents")


def _scores(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    work = new_work_path(spark, "scores")
    q = live.start_scores(_topic(spark, tables_dir), f"{work}/log", f"{work}/latest",
                          f"{work}/checkpoints", ONCE)
    live.run_until_done([q])
    return f"{work}/log", f"{work}/latest"


def live_stoke_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final sliding 10-minute stoke scores per location over arrival time."""
    log, _ = _scores(spark, tables_dir)
    return live.read_scores(spark, log) \
        .select("lon", "lat", "window_start", "window_end", "n", "mean_wind", "sd_wind", "stoke")


def latest_score_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-score table after the whole topic: one current score per location."""
    _, latest = _scores(spark, tables_dir)
    return live.read_latest_scores(spark, latest)


def stoke_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spell of scores above 0 at a location: when it turned on and went off, how long and how strong."""
    scores, _ = _scores(spark, tables_dir)
    work = new_work_path(spark, "alerts")
    live.run_until_done([alerts.start_alerts(spark, scores, live.SCORE_DDL, f"{work}/spells", f"{work}/checkpoint", ONCE)])
    return alerts.read_spells(spark, f"{work}/spells")


def event_time_stoke(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding stoke by the readings' own event time, messages over ten minutes late dropped."""
    work = new_work_path(spark, "event_scores")
    live.run_until_done([live.start_event_scores(_topic(spark, tables_dir), f"{work}/parts", f"{work}/checkpoint", ONCE)])
    return live.read_event_scores(spark, f"{work}/parts")


def live_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily documents per location maintained from the topic stream."""
    work = new_work_path(spark, "live_daily")
    live.run_until_done([live.start_daily_upkeep(_topic(spark, tables_dir), f"{work}/documents",
                                                 f"{work}/checkpoints", ONCE)])
    return read_documents(spark, f"{work}/documents")


def _windowed_sum(spark: SparkSession, tables_dir: str, keys: list[str], length_s: int, slide_s: int,
                  ddl: str) -> DataFrame:
    work = new_work_path(spark, "wind_sum")
    obs = messages.parse_messages(_topic(spark, tables_dir)).withWatermark("broker_time", live.ARRIVAL_WATERMARK)
    agg = sliding_wind_sum(obs, "broker_time", keys, length_s, slide_s)
    live.run_until_done([live.start_windowed_log(agg, f"{work}/log", f"{work}/checkpoints", ONCE)])
    return read_newest(spark, f"{work}/log", [*keys, "window_start"], ddl)


def sliding_wind_sum_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling one-minute wind sum per location, refreshed every ten seconds of arrival."""
    return _windowed_sum(spark, tables_dir, ["lon", "lat"], 60, 10, SUM_DDL) \
        .select("lon", "lat", "window_start", "window_end", "n", "sum_wind")


def sliding_wind_sum_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 30-second wind sum over all locations, refreshed every three seconds."""
    return _windowed_sum(spark, tables_dir, [], 30, 3, GLOBAL_SUM_DDL) \
        .select("window_start", "window_end", "n", "sum_wind")


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the first ten rows of each micro-batch of scores and observations.

    Returns what was printed: ``stream, batch_id, row`` with each row as JSON text.
    """
    work = new_work_path(spark, "preview")

    def keep(name: str, head: DataFrame, batch_id: int) -> None:
        (head.select(F.lit(name).alias("stream"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                     F.to_json(F.struct(*head.columns)).alias("row"))
         .write.mode("overwrite").parquet(f"{work}/printed/stream={name}/batch={batch_id}"))

    live.run_until_done(live.start_preview(_topic(spark, tables_dir), f"{work}/checkpoints",
                                           trigger=ONCE, on_batch=keep))
    return spark.read.schema("stream string, batch_id bigint, row string").parquet(f"{work}/printed/*/*")


def latest_station_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-score table keyed back to stations: each location's current score with the
    catalog ids at exactly that position (messages carry only coordinates)."""
    latest = latest_score_upsert(spark, tables_dir)
    built = stations.build_catalog(read_table(spark, tables_dir, STATION_LINES))
    located = catalog.locate_positions(latest, built)
    return located.select("lon", "lat", "wbans", "window_start", "window_end", "stoke")
