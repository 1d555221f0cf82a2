"""Daily refresh of the stored plan from new deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import clean, sum_skipping
from ..operators.intervals import END, START, valid_intervals
from ..sources import payloads as P
from ..sources.commits import merge_committed
from ..sources.tables import PlanTables
from .state import merge_state, payload_versions, submission_versions

VALUES = ("ano_subactividade", "responsavel_programa", "subactividade_titulo", "calc_custo_total")
GROUP_FIGURES = ("inicio", "fim", "n_lugares", "financiamento_externo")


def _merged(df: DataFrame, root: str, table: str, merge) -> DataFrame:
    """Merge ``df`` into the ``table`` stored under ``root``; returns its new rows."""
    return merge_committed(df.sparkSession, root, table, lambda stored: merge(df if stored is None else stored.unionByName(df)))


def submission_figures(tables: PlanTables) -> DataFrame:
    """Per parent ``_index``: dates, places and external funding of the child tables."""
    dates = valid_intervals(tables.datas).groupBy("_parent_index").agg(F.min(START).alias("inicio"), F.max(END).alias("fim"))
    places = tables.geography.groupBy("_parent_index").agg(F.count(F.lit(1)).alias("n_lugares"))
    external = tables.funding.groupBy("_parent_index").agg(sum_skipping("financiamento_outro").alias("financiamento_externo"))
    return reduce(lambda a, b: a.join(b, "_parent_index", "full"), (dates, places, external)).withColumnRenamed("_parent_index", "_index")


def refresh_plan(tables: PlanTables, root: str, year: str) -> DataFrame:
    """Merge the deliveries into those stored under ``root`` and write the year's plan there.

    Tables under ``root``: ``deliveries`` (the kept delivery of each ``_id``), ``quarantine``
    (rejected ones with a reason) and ``plan``. Every run writes new versions, and a merge
    keeps maxima, so the same deliveries leave the same plan in any order.
    """
    subs = tables.submissions
    parsed = P.with_group_figures(P.parse_deliveries(tables.payloads)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _merged(P.quarantine(parsed), root, "quarantine", lambda rows: rows.dropDuplicates(["delivery_id"]))
        accepted = parsed.where(F.col("reason").isNull())
        kept = _merged(accepted, root, "deliveries", lambda rows: P.keep_latest(rows).withColumn("reason", F.lit(None).cast("string")))
    finally:
        parsed.unpersist()

    winners = merge_state(submission_versions(subs), payload_versions(kept)).select("chain_uuid", "source", "_id")
    of_year = F.col("ano_subactividade") == year
    stored = subs.where(of_year).select("_id", "_index", *VALUES).join(winners.where("source = 'submissions'"), "_id")
    stored = stored.join(submission_figures(tables), "_index", "left")
    delivered = kept.where(of_year).select("_id", *VALUES, *GROUP_FIGURES).join(winners.where("source = 'payloads'"), "_id")
    plan = stored.select(delivered.columns).unionByName(delivered).select(
        "chain_uuid",
        "source",
        "_id",
        "responsavel_programa",
        "subactividade_titulo",
        clean("calc_custo_total").alias("calc_custo_total"),
        "inicio",
        "fim",
        F.coalesce("n_lugares", F.lit(0)).cast("bigint").alias("n_lugares"),
        F.coalesce("financiamento_externo", F.lit(0.0)).alias("financiamento_externo"),
    )
    return merge_committed(tables.spark, root, "plan", lambda _: plan)
