"""The plan over time: dated releases, what changed between them, and its growth by month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import clean, sum_skipping
from ..operators.versions import chain_keys, plan_as_of
from ..sources.commits import commit
from ..sources.snapshots import prepare_snapshot, read_snapshot
from ..sources.tables import PlanTables

CHILD_TABLES = ("datas_impl", "geografia_impl", "financiamento_outro")
PLAN_TABLE = "plan"


def day_end(day: _dt.date) -> _dt.datetime:
    """The last moment of a day."""
    return _dt.datetime.combine(day, _dt.time.max)


def publish_release(tables: PlanTables, root: str, day: _dt.date, year: str, chains: DataFrame | None = None) -> None:
    """Publish the plan as it stood at the end of ``day``, with its child rows, under that day's stamp.

    Child rows are stored with the chain of their sub-activity.
    """
    spark, stamp = tables.spark, day.isoformat()
    current = plan_as_of(tables.submissions, day_end(day), chains).select("chain_uuid", "_index")
    rows = current.join(tables.submissions.where(F.col("ano_subactividade") == year), "_index")
    versions = prepare_snapshot({PLAN_TABLE: rows}, root, stamp)
    [(plan, version)] = versions.items()
    parents = spark.read.parquet(f"{root}/{plan}/version={version}").select("chain_uuid", F.col("_index").alias("_parent_index"))
    children = {"datas_impl": tables.datas, "geografia_impl": tables.geography, "financiamento_outro": tables.funding}
    versions |= prepare_snapshot({name: children[name].join(parents, "_parent_index") for name in CHILD_TABLES}, root, stamp)
    commit(spark, root, versions)


def differing_children(spark: SparkSession, root: str, table: str, stamps: tuple[str, str]) -> DataFrame:
    """Chains whose rows of a child table differ between two releases, as (chain_uuid, campo).

    Rows count +1 in one release and -1 in the other, so order doesn't matter and repeats do.
    """
    first, second = (read_snapshot(spark, root, table, stamp).drop("_index", "_parent_index", "extracted_at") for stamp in stamps)
    both = first.withColumn("sign", F.lit(1)).unionByName(second.withColumn("sign", F.lit(-1)), allowMissingColumns=True)
    values = [c for c in both.columns if c != "sign"]
    uneven = both.groupBy(*values).agg(F.sum("sign").alias("surplus")).where("surplus != 0")
    return uneven.select("chain_uuid", F.lit(table).alias("campo")).distinct()


def compare_releases(spark: SparkSession, root: str, stamps: tuple[str, str]) -> DataFrame:
    """One row per sub-activity that is new, withdrawn or has another version in the second release."""
    first, second = (read_snapshot(spark, root, PLAN_TABLE, stamp).drop("extracted_at") for stamp in stamps)
    compared = sorted(c for c in first.columns if not c.startswith(("_", "meta_")) and c not in ("form_uid", "chain_uuid"))
    pack = lambda rows, name: rows.select("chain_uuid", F.struct("_index", *compared).alias(name))
    pairs = pack(first, "a").join(pack(second, "b"), "chain_uuid", "full")
    a, b = F.col("a"), F.col("b")
    pairs = pairs.where(a.isNull() | b.isNull() | (a["_index"] != b["_index"]))
    fields = F.filter(F.array(*[F.when(~a[c].eqNullSafe(b[c]), F.lit(c)) for c in compared]), lambda c: c.isNotNull())

    children = None
    for table in CHILD_TABLES:
        part = differing_children(spark, root, table, stamps)
        children = part if children is None else children.unionByName(part)
    children = children.groupBy("chain_uuid").agg(F.collect_set("campo").alias("groups"))
    found = pairs.join(children, "chain_uuid", "left")
    every = F.array_sort(F.concat(fields, F.coalesce("groups", F.array().cast("array<string>"))))
    return found.select(
        "chain_uuid",
        F.when(a.isNull(), "nova").when(b.isNull(), "retirada").otherwise("alterada").alias("mudanca"),
        F.when(a.isNotNull() & b.isNotNull(), F.array_join(every, ", ")).alias("campos"),
        clean(a["calc_custo_total"]).alias("custo_d1"),
        clean(b["calc_custo_total"]).alias("custo_d2"),
    )


def plan_growth_by_month(tables: PlanTables, year: str) -> DataFrame:
    """Sub-activities, cost and gap per programme as they stood at the end of each month with submissions.

    Each chain keeps its last version of a month, which counts in every month until the
    chain's next one. Spreading a version over its months happens before the grouping's
    partial sums, so no more than the monthly figures is shuffled.
    """
    month = F.trunc("_submission_time", "month")
    values = ["responsavel_programa", "ano_subactividade", "calc_custo_total", "calc_financiamento_lacuna"]
    versions = tables.submissions.where(F.col("_submission_time").isNotNull())
    last = versions.agg(F.max(month)).first()[0]
    if last is None:
        last = _dt.date.min
    months = versions.select(month.alias("mes")).distinct()
    keyed = versions.join(chain_keys(tables.submissions), "_index")
    newest = keyed.groupBy("chain_uuid", month.alias("since")).agg(F.max_by(F.struct(*values), F.struct("_submission_time", "_id")).alias("v")).select("chain_uuid", "since", "v.*")
    until = F.lead("since").over(Window.partitionBy("chain_uuid").orderBy("since"))
    stays = newest.withColumn("until", F.coalesce(F.add_months(until, -1), F.lit(last))).where(F.col("ano_subactividade") == year)
    monthly = stays.select(F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("mes"), *values)
    figures = monthly.groupBy("mes", "responsavel_programa").agg(
        F.count(F.lit(1)).alias("n"), sum_skipping("calc_custo_total").alias("custo"), sum_skipping("calc_financiamento_lacuna").alias("lacuna")
    )
    return figures.join(months, "mes", "left_semi")
