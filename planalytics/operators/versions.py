"""Submission versions: current rows, edit chains, plan rows and point-in-time views.

Every edit of a sub-activity is a new submission row whose
``meta_deprecated_id`` names the ``_uuid`` of the version it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..session import ensure_checkpoint_dir


def replaced_uuids(submissions: DataFrame) -> DataFrame:
    """Distinct uuids that some later version replaces."""
    return (
        submissions.where(F.col("meta_deprecated_id").isNotNull())
        .select(F.col("meta_deprecated_id").alias("__replaced"))
        .distinct()
    )


def current_versions(submissions: DataFrame) -> DataFrame:
    """Rows whose ``_uuid`` no row's ``meta_deprecated_id`` names."""
    replaced = replaced_uuids(submissions)
    return submissions.join(replaced, submissions["_uuid"] == replaced["__replaced"], "left_anti")


def plan_rows(submissions: DataFrame, year: str) -> DataFrame:
    """Current versions planned for ``year`` (the year text must match exactly)."""
    return current_versions(submissions).where(F.col("ano_subactividade") == F.lit(str(year)))


def children_of(child: DataFrame, parents: DataFrame, parent_key: str = "_parent_index") -> DataFrame:
    """Child rows whose parent is among ``parents`` (a semi join; keys are never collected)."""
    keys = parents.select(F.col("_index").alias("__pk"))
    return child.join(keys, child[parent_key] == keys["__pk"], "left_semi")


def resolve_edit_chains(submissions: DataFrame) -> DataFrame:
    """Each version's first version (``first_uuid``), steps to it (``depth``) and
    the chain's latest version (``latest_index``).

    The walk follows ``meta_deprecated_id`` to the row with that ``_uuid``
    (smallest ``_index`` if several) until a row that replaces nothing known.
    It runs as pointer jumping: every round each unresolved row jumps to its
    pointer's pointer, so a chain of length L resolves in about log2(L)
    rounds. Rows that resolve leave the loop and are never rewritten; a round
    joins only the unresolved rows (few, since most versions are first
    versions or one edit away) against the node table; rows that replace
    nothing join nothing, so their nulls meet in no task. Each round's output is
    checkpointed to cut the lineage. Rows whose walk loops never resolve;
    the loop stops once a round resolves nothing more, and those rows get
    nulls.
    """
    ensure_checkpoint_dir(submissions.sparkSession)
    base = submissions.select("_index", "_id", "_uuid", "meta_deprecated_id", "_submission_time")
    owner = base.groupBy("_uuid").agg(F.min("_index").alias("__owner"))
    edits = base.where(F.col("meta_deprecated_id").isNotNull())
    linked = edits.join(owner.withColumnRenamed("_uuid", "__dep"), F.col("meta_deprecated_id") == F.col("__dep"), "left")
    nodes = linked.select(F.col("_index").alias("node"), F.col("__owner").alias("parent"))
    firsts = base.where(F.col("meta_deprecated_id").isNull()).select(F.col("_index").alias("node"), F.lit(None).cast("bigint").alias("parent"))
    orphans = nodes.where(F.col("parent").isNull())
    roots = firsts.unionByName(orphans).select(F.col("node").alias("__root"))
    children = nodes.where(F.col("parent").isNotNull())
    found = children.join(roots, children["parent"] == roots["__root"], "left")
    # state: node, ptr (an ancestor), dist (steps to ptr), done (ptr is the first version)
    start = (
        found.unionByName(firsts.unionByName(orphans).withColumn("__root", F.lit(None).cast("bigint")))
        .select(
            "node",
            F.coalesce("parent", "node").alias("ptr"),
            F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
            (F.col("parent").isNull() | F.col("__root").isNotNull()).alias("done"),
        )
        .checkpoint()
    )
    resolved = [start.where(F.col("done"))]
    pending = start.where(~F.col("done"))
    left = pending.count()
    while left:
        known = resolved[0]
        for part in resolved[1:]:
            known = known.unionByName(part)
        hop = known.unionByName(pending).select(
            F.col("node").alias("h_node"), F.col("ptr").alias("h_ptr"), F.col("dist").alias("h_dist"), F.col("done").alias("h_done")
        )
        # every pointer names an existing node, so the inner join keeps every pending row
        moved = (
            pending.join(hop, pending["ptr"] == hop["h_node"])
            .select(
                "node",
                F.col("h_ptr").alias("ptr"),
                (F.col("dist") + F.col("h_dist")).alias("dist"),
                F.col("h_done").alias("done"),
            )
            .checkpoint()
        )
        resolved.append(moved.where(F.col("done")))
        pending = moved.where(~F.col("done"))
        still = pending.count()
        if still == left:
            break
        left = still
    state = pending
    for part in resolved:
        state = state.unionByName(part)
    resolved_rows = state.join(base.select(F.col("_index").alias("ptr"), F.col("_uuid").alias("first_uuid")), "ptr", "left").select(
        F.col("node").alias("_index"),
        F.when(F.col("done"), F.col("first_uuid")).alias("first_uuid"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
    )
    with_rows = resolved_rows.join(base, "_index")
    latest = (
        with_rows.where(F.col("first_uuid").isNotNull())
        .groupBy("first_uuid")
        .agg(F.max_by("_index", F.struct("_submission_time", "_id")).alias("latest_index"))
    )
    return with_rows.join(latest, "first_uuid", "left").select("_index", "first_uuid", "depth", "latest_index")


def chain_keys(submissions: DataFrame, chains: DataFrame | None = None) -> DataFrame:
    """``_index`` with its chain key: the first version's uuid, or the row's own
    uuid when its walk loops."""
    chains = chains if chains is not None else resolve_edit_chains(submissions)
    return (
        submissions.select("_index", "_uuid")
        .join(chains.select("_index", "first_uuid"), "_index", "left")
        .select("_index", F.coalesce("first_uuid", "_uuid").alias("chain_uuid"))
    )


def plan_as_of(submissions: DataFrame, as_of, chains: DataFrame | None = None) -> DataFrame:
    """Per chain, the version current at ``as_of``: latest submission time at or
    before it, then largest ``_id``. Chains with no version yet are absent."""
    moment = wall_clock(as_of)
    keyed = chain_keys(submissions, chains).join(submissions.select("_index", "_id", "_submission_time"), "_index")
    return (
        keyed.where(F.col("_submission_time") <= moment)
        .groupBy("chain_uuid")
        .agg(F.max_by(F.struct("_index", "_submission_time"), F.struct("_submission_time", "_id")).alias("__v"))
        .select("chain_uuid", "__v._index", "__v._submission_time")
    )
