"""Streaming plan state: each micro-batch of deliveries merged into a state table.

Every start brings in the submissions that the state doesn't hold yet. Each micro-batch
parses its deliveries and appends the latest received version of each ``_id``. Every
``compact_every`` batches the versions are folded into a compaction, so neither a
batch's write nor a read grows with the whole history of batches.

Reading keeps the latest delivery per ``_id``, links the versions into chains and takes each
chain's current version, all under total orders, so replayed batches, a new checkpoint and
any batching give the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.state import STATE_SCHEMA, latest_versions, merge_state, payload_versions, submission_versions
from ..session import new_run_id
from ..sources import payloads as P
from ..sources.store import write_version
from .ingest import compact_versions, read_deliveries, read_merged


def start_state(spark: SparkSession, submissions: DataFrame, root: str) -> None:
    """Add the submissions that the state lacks."""
    state_dir = f"{root}/state"
    new = submission_versions(submissions).subtract(read_merged(spark, state_dir, STATE_SCHEMA))
    if new.take(1):
        write_version(new, state_dir, new_run_id())


def compact_state(spark: SparkSession, root: str) -> None:
    """Fold the committed state versions into one compaction."""
    compact_versions(spark, f"{root}/state", STATE_SCHEMA, latest_versions)


def merge_batch(root: str, compact_every: int = 32):
    """The foreachBatch function merging one batch of deliveries into the state."""
    state_dir = f"{root}/state"

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        flat = P.keep_latest(P.flat_fields(P.parse_deliveries(batch)))
        write_version(latest_versions(payload_versions(flat)), state_dir, new_run_id())
        if (epoch + 1) % compact_every == 0:
            compact_state(spark, root)

    return run


def run_plan_state(
    spark: SparkSession,
    source: str,
    submissions: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    compact_every: int = 32,
):
    """Merge every delivery available under ``source`` into the state under
    ``root`` and stop; a rerun with the same checkpoint resumes."""
    start_state(spark, submissions, root)
    query = (
        read_deliveries(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch(root, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The state over every committed batch: one row per chain."""
    return merge_state(read_merged(spark, f"{root}/state", STATE_SCHEMA))
