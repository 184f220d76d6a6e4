"""Alerts from the live scores: when a location turns on, and when it goes off again.

A spell is a run of a location's successive scores above 0. Each location's state holds its open
spell and the scores of windows that messages may still change; when one does, the spells since then
are told again. The state is a few numbers a location and lives in the stream's checkpoint,
so an open spell goes on after a restart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from windlytics.sinks.keyed import WRITTEN_DDL, append_batch, read_newest
from windlytics.sinks.paths import make_folder

SPELL_DDL = ("lon double, lat double, started_at timestamp, ended_at timestamp, n_windows bigint, peak_stoke double, "
             "withdrawn boolean, alert boolean")
# A window of 600 s takes messages until arrivals are 600 s past its end.
OPEN_SECONDS = 1200
_STATE = "started bigint, n bigint, peak double, starts array<bigint>, stokes array<double>, told array<bigint>"
_TOLD = "lon double, lat double, started bigint, ended bigint, n_windows bigint, peak_stoke double, withdrawn boolean, alert boolean"


def follow_spells(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take a location's new scores (``start, stoke``, in seconds) and tell the spells they start, change or end."""
    started, n, peak, starts, stokes, told = state.get if state.exists else (None, 0, 0.0, [], [], [])
    new = pd.concat(list(frames)).sort_values(["written_at", "batch_id"])
    scores = dict(zip(starts, stokes, strict=True)) | dict(zip(new["start"].tolist(), new["stoke"].tolist(), strict=True))
    settled = max(scores) - OPEN_SECONDS
    spell, kept, spells = (started, n, peak), None, {}
    for start in sorted(scores):
        if start > settled and kept is None:
            kept = spell
        started, n, peak = spell
        if scores[start] > 0:
            spell = (start if started is None else started, n + 1, max(peak, scores[start]))
            spells[spell[0]] = (None, *spell[1:])
        elif started is not None:
            spells[started] = (start, n, peak)
            spell = (None, 0, 0.0)
    open_since = state.get[0] if state.exists else None
    rows = [(*key, start, *spell, False, start != open_since and start not in told) for start, spell in spells.items()]
    rows += [(*key, start, None, 0, 0.0, True, False) for start in told if start not in spells]
    left = [start for start in sorted(scores) if start > settled]
    state.update((*kept, left, [scores[start] for start in left], sorted({s for s in (*told, *spells) if s > settled})))
    table = pd.DataFrame(rows, columns=["lon", "lat", "started", "ended", "n_windows", "peak_stoke", "withdrawn", "alert"])
    yield table.astype({"ended": "Int64"})


def start_alerts(spark: SparkSession, scores_path: str, score_ddl: str, alerts_path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Follow the score table at ``scores_path`` as it grows, and append each spell that starts, changes or ends.

    A row with ``alert`` is the first word of its spell.
    """
    make_folder(spark, scores_path)  # a stream can't start from a missing folder
    scores = spark.readStream.schema(f"{score_ddl}, {WRITTEN_DDL}").parquet(scores_path).where("stoke is not null")
    scores = scores.select("lon", "lat", F.unix_seconds("window_start").alias("start"), "stoke", "written_at", "batch_id")
    told = scores.groupBy("lon", "lat").applyInPandasWithState(follow_spells, _TOLD, _STATE, "update", GroupStateTimeout.NoTimeout)
    spells = told.select("lon", "lat", F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"),
                         "n_windows", "peak_stoke", "withdrawn", "alert")
    return (spells.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(**trigger)
            .foreachBatch(lambda batch, number: append_batch(batch, alerts_path, checkpoint, number)).start())


def read_spells(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The spells as last told: ``lon, lat, started_at, ended_at, n_windows, peak_stoke``; open ones have no end."""
    told = read_newest(spark, alerts_path, ["lon", "lat", "started_at"], SPELL_DDL)
    return told.where("not withdrawn").drop("withdrawn", "alert")
