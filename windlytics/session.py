"""Session and scratch-space helpers.

Jobs that materialise intermediate tables (checkpoints, document stores, streaming
checkpoints) write them under the shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at shared storage; only a local-mode session without it gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "windlytics", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: AQE on, UTC clock, UI off, RocksDB state store."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Window state lives in RocksDB on local disk rather than in executor memory,
               # and each micro-batch checkpoints only its changes.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stores, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, which is then also
    registered as the checkpoint directory. A cluster session without it is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="windlytics-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, job: str) -> str:
    """A fresh, unused path under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/windlytics/{job}-{uuid.uuid4().hex[:12]}"
