"""The live pipeline as one subscription feeding the document store and the score table.

The topic is read and parsed once, into a store of messages. The observation documents and the
windowed scores are streaming queries over that store, each with its own checkpoint under
``work``. Stopping the job and
calling :func:`run_live_pipeline` again with the same ``work`` resumes both from their last
committed micro-batch: the document store neither loses nor repeats a message, and the score
state carries over in the state store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from windlytics.sources.topic import stream_topic
from windlytics.streaming import live


def live_paths(work: str) -> dict:
    return {"messages": f"{work}/messages", "documents": f"{work}/documents", "rejects": f"{work}/rejects",
            "scores": f"{work}/scores", "latest": f"{work}/latest", "checkpoints": f"{work}/checkpoints"}


def start_live_pipeline(spark: SparkSession, source: str | None, work: str, trigger: dict | None = None,
                        kafka_options: dict | None = None) -> list:
    """Start the document and score queries over one topic subscription."""
    p = live_paths(work)
    intake, stored = live.start_intake(stream_topic(spark, source, kafka_options=kafka_options),
                                       p["messages"], p["checkpoints"], trigger)
    ingest = live.start_observation_ingest(stored, p["documents"], p["rejects"], p["checkpoints"], trigger)
    return [intake, *ingest, live.start_scores(stored, p["scores"], p["latest"], p["checkpoints"], trigger)]


def run_live_pipeline(spark: SparkSession, source: str, work: str, trigger: dict | None = None,
                      kafka_options: dict | None = None) -> dict:
    """Run the live pipeline until its ``availableNow`` trigger completes; return the store paths."""
    live.run_until_done(start_live_pipeline(spark, source, work, trigger, kafka_options))
    return live_paths(work)
