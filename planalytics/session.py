"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "planalytics") -> SparkSession:
    """A session with adaptive execution on and the UI off, as the jobs expect.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    to the data; adaptive execution then coalesces small partitions and splits
    skewed ones at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables (snapshots, ingest, stream state) put them under
    this folder so every executor can read them back. It must be set.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return folder.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time stamp plus a random suffix."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{_uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/planalytics/{job}/{new_run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints go to the shared folder; returns it."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder
