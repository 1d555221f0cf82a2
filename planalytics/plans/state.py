"""The plan state: one current version per sub-activity chain.

Versions come from the submissions table and from ingested deliveries. Of the
deliveries of one ``_id`` the latest received counts, and it may carry an earlier
submission time than the one before. So the stored state keeps one row per source
and ``_id``, with the uuids that link it to other versions. Chains are worked out when the
state is read, from all versions known by then: a first version that arrives after its
edits still joins them into one chain. A chain's current version has the latest submission
time (null times last), then the larger ``_id``. All steps are maxima under total orders,
so replaying deliveries, merging them in any order or restarting a merge gives the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.versions import chain_keys
from ..sources.commits import merge_committed

STATE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("_id", T.LongType()),
        T.StructField("_index", T.LongType()),
        T.StructField("uuid", T.StringType()),
        T.StructField("deprecated_uuid", T.StringType()),
        T.StructField("root_uuid", T.StringType()),
        T.StructField("submission_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("delivery_id", T.LongType()),
    ]
)


def _versions(df: DataFrame, source: str, names: dict[str, str]) -> DataFrame:
    """``df`` in the stored form; ``names`` maps its columns, and absent ones are null."""
    value = lambda f: F.lit(source) if f.name == "source" else F.col(names[f.name]) if f.name in names else F.lit(None)
    return df.select(*[value(f).cast(f.dataType).alias(f.name) for f in STATE_SCHEMA])


def submission_versions(submissions: DataFrame) -> DataFrame:
    names = {"_id": "_id", "_index": "_index", "uuid": "_uuid", "deprecated_uuid": "meta_deprecated_id", "submission_time": "_submission_time"}
    return _versions(submissions, "submissions", names)


def payload_versions(flat: DataFrame) -> DataFrame:
    """Ingested deliveries as versions."""
    return _versions(flat, "payloads", {x: x for x in ("_id", "uuid", "deprecated_uuid", "root_uuid", "submission_time", "received_at", "delivery_id")})


def with_chains(versions: DataFrame) -> DataFrame:
    """Add ``chain_uuid``: for submissions the first version of their edit chain; for deliveries the
    chain of the submission they replace, else their root uuid, else their own uuid."""
    own = versions.where("source = 'submissions'")
    columns = ["_index", "_id", F.col("uuid").alias("_uuid"), F.col("deprecated_uuid").alias("meta_deprecated_id"), F.col("submission_time").alias("_submission_time")]
    keys = chain_keys(own.select(*columns))
    submitted = own.join(keys, "_index")
    # the chain of the smallest _index where a uuid repeats
    lookup = submitted.groupBy(F.col("uuid").alias("deprecated_uuid")).agg(F.min_by("chain_uuid", "_index").alias("known"))
    # deliveries that replace nothing need no lookup; joined, their null keys would meet in one task
    delivered = versions.where("source = 'payloads'")
    edits = delivered.where("deprecated_uuid is not null").join(lookup, "deprecated_uuid", "left")
    delivered = edits.unionByName(delivered.where("deprecated_uuid is null"), allowMissingColumns=True)
    return submitted.unionByName(delivered.withColumn("chain_uuid", F.coalesce("known", "root_uuid", "uuid")).drop("known"))


def latest_versions(*parts: DataFrame) -> DataFrame:
    """One row per source and ``_id``: the latest received of the versions in ``parts``."""
    order = ["received_at", "delivery_id", "submission_time", "uuid", "deprecated_uuid", "root_uuid", "_index"]
    best = reduce(DataFrame.unionByName, parts).groupBy("source", "_id").agg(F.max(F.struct(*order)).alias("best"))
    return best.select("source", "_id", "best.*").select(STATE_SCHEMA.names)


def merge_state(*parts: DataFrame) -> DataFrame:
    """The current version of each chain among all versions in ``parts``."""
    t = F.col("submission_time")
    order = F.struct(t.isNotNull().alias("a"), t.alias("b"), F.col("_id").alias("c"), F.col("source").alias("d"), F.col("uuid").alias("e"))
    best = with_chains(latest_versions(*parts)).groupBy("chain_uuid").agg(F.max_by(F.struct("_id", "uuid", "submission_time", "source"), order).alias("__v"))
    return best.select("chain_uuid", "__v._id", "__v.uuid", "__v.submission_time", "__v.source")


def upsert(spark, state_dir: str, *versions: DataFrame) -> DataFrame:
    """Merge ``versions`` into the state stored under ``state_dir``; returns the current version per chain.

    A merge that dies midway changes nothing, and merging the same versions again
    gives the same rows, so a stopped run is simply run again. Merges that run at the
    same time all take effect."""
    root, table = state_dir.rstrip("/").rsplit("/", 1)
    return merge_state(merge_committed(spark, root, table, lambda stored: latest_versions(*([] if stored is None else [stored]), *versions)))
