"""Streaming ingest of submission deliveries.

Deliveries are read as a file stream with a declared schema. Each micro-batch
is parsed like the batch ingest and its candidates are appended as a write-once
version; rejected deliveries go to a quarantine folder the same way. The kept
submission per ``_id`` is the maximum over all candidates by (received_at,
delivery_id), computed when the state is read. Because that reduction is
idempotent and order-free, a batch replayed after a restart or under a new
checkpoint, duplicated deliveries, late deliveries and any batch boundaries
leave the result unchanged, and no batch is ever skipped. The stream's
checkpoint makes a restarted query resume after the last committed batch.

Reads would otherwise grow with the whole history of batches, so
:func:`compact` reduces the committed versions into one and lists those it
covers; readers take the latest compaction plus every version not listed.
Folders already folded into a compaction are no longer read and can be expired
by the folder's retention rules.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import LATE_DELIVERY_HOURS
from ..session import new_run_id
from ..sources import payloads as P
from ..sources.store import list_versions, write_version

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("form_uid", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def read_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The deliveries under ``path`` (a folder or glob of Parquet files) as a stream."""
    return spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def ingest_batch(out_root: str, compact_every: int = 32):
    """The foreachBatch function writing candidates and quarantine of a batch."""

    def run(batch: DataFrame, epoch: int) -> None:
        version = new_run_id()
        parsed = P.flat_fields(P.parse_deliveries(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_version(P.keep_latest(parsed), f"{out_root}/candidates", version)
            write_version(P.quarantine(parsed), f"{out_root}/quarantine", version)
            write_version(delivery_facts(parsed), f"{out_root}/deliveries", version)
        finally:
            parsed.unpersist()
        if (epoch + 1) % compact_every == 0:
            compact(batch.sparkSession, out_root)

    return run


def delivery_facts(parsed: DataFrame) -> DataFrame:
    """Per delivery: day received, rejected or not, and late (accepted, readable
    submission time more than a week before receipt)."""
    late_after = F.col("received_at") - F.expr(f"INTERVAL {LATE_DELIVERY_HOURS} HOURS")
    return parsed.select(
        "delivery_id",
        F.to_date("received_at").alias("day"),
        F.col("reason").isNotNull().alias("rejected"),
        F.coalesce(F.col("reason").isNull() & (F.col("submission_time") < late_after), F.lit(False)).alias("late"),
    )


def run_ingest(spark: SparkSession, source: str, out_root: str, checkpoint: str, max_files_per_trigger: int = 1000):
    """Process every delivery available under ``source`` and stop (restartable)."""
    query = (
        read_deliveries(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(ingest_batch(out_root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def candidate_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], DELIVERY_SCHEMA)
    return P.keep_latest(P.flat_fields(P.parse_deliveries(empty))).schema


def covered_versions(spark: SparkSession, folder: str, compaction: str) -> set[str]:
    """Names of the versions that a compaction of ``folder`` holds; one row per batch."""
    return {r["version"] for r in spark.read.schema("version string").parquet(f"{folder}_covered/version={compaction}").collect()}


def read_merged(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The latest compaction of ``folder`` plus the committed versions that it doesn't hold."""
    compacted = list_versions(spark, f"{folder}_compacted")[-1:]
    held = covered_versions(spark, folder, compacted[0]) if compacted else set()
    paths = [f"{folder}/version={v}" for v in list_versions(spark, folder) if v not in held]
    paths += [f"{folder}_compacted/version={v}" for v in compacted]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def compact_versions(spark: SparkSession, folder: str, schema: T.StructType, reduce) -> None:
    """Reduce the committed versions of ``folder`` into one compaction.

    The list of versions is read before their rows and committed before the
    compaction, so a version that is written meanwhile is read beside it.
    """
    versions = list_versions(spark, folder)
    if versions:
        name = new_run_id()
        write_version(spark.createDataFrame([(v,) for v in versions], "version string"), f"{folder}_covered", name)
        write_version(reduce(read_merged(spark, folder, schema)), f"{folder}_compacted", name)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("form_uid", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("rejected", T.BooleanType()),
        T.StructField("late", T.BooleanType()),
    ]
)


def _keep_latest_candidate(cands: DataFrame) -> DataFrame:
    cols = [c for c in cands.columns if c != "_id"]
    best = cands.groupBy("_id").agg(F.max_by(F.struct(*cols), F.struct("received_at", "delivery_id")).alias("__k"))
    return best.select("_id", "__k.*")


def _one_per_delivery(rows: DataFrame) -> DataFrame:
    # rows sharing a delivery_id are copies of one delivery
    return rows.dropDuplicates(["delivery_id"])


def _outputs(spark: SparkSession):
    return (
        ("candidates", candidate_schema(spark), _keep_latest_candidate),
        ("quarantine", QUARANTINE_SCHEMA, _one_per_delivery),
        ("deliveries", FACT_SCHEMA, _one_per_delivery),
    )


def compact(spark: SparkSession, out_root: str) -> None:
    """Fold every committed batch of each output into one compacted version."""
    for name, schema, reduce in _outputs(spark):
        compact_versions(spark, f"{out_root}/{name}", schema, reduce)


def kept_submissions(spark: SparkSession, out_root: str) -> DataFrame:
    """The kept delivery per ``_id`` over all committed batches."""
    return _keep_latest_candidate(read_merged(spark, f"{out_root}/candidates", candidate_schema(spark)))


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    return _one_per_delivery(read_merged(spark, f"{out_root}/quarantine", QUARANTINE_SCHEMA))


def daily_counts(kept: DataFrame) -> DataFrame:
    """Distinct kept submissions per (submission day, programme as given)."""
    return kept.where(F.col("submission_time").isNotNull()).groupBy(
        F.to_date("submission_time").alias("day"), "responsavel_programa"
    ).agg(F.count(F.lit(1)).alias("n"))


def late_delivery_monitor(spark: SparkSession, out_root: str) -> DataFrame:
    facts = _one_per_delivery(read_merged(spark, f"{out_root}/deliveries", FACT_SCHEMA))
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.sum(F.col("rejected").cast("int")).cast("bigint").alias("n_rejected"),
        F.sum(F.col("late").cast("int")).cast("bigint").alias("n_late"),
    )
