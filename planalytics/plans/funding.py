"""Funding analyses: funders per activity, concentration, mixes and expense totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import EXPENSE_CLASSES, EXPENSE_RULES
from ..functions.funders import split_codes
from ..functions.numeric import clean
from ..operators.funding import activity_funders
from ..operators.versions import children_of, plan_rows
from ..sources.tables import PlanTables
from .annual import expense_allocation_table
from .dashboard import funding_ledger


def activity_funders_table(tables: PlanTables, year: str) -> DataFrame:
    return activity_funders(plan_rows(tables.submissions, year), tables.funding)


def multi_funder_activities(tables: PlanTables, year: str) -> DataFrame:
    plan = plan_rows(tables.submissions, year)
    funders = activity_funders(plan, tables.funding).where(F.col("n_financiador") > 1)
    return funders.join(plan.select("_index", "responsavel_programa", clean("calc_custo_total").alias("calc_custo_total")), "_index").select(
        "_index", "responsavel_programa", "financiador", "n_financiador", "calc_custo_total"
    )


def funding_concentration(tables: PlanTables, year: str) -> DataFrame:
    """Per programme label: total, distinct funders, Herfindahl index, top funder and share."""
    ledger = funding_ledger(tables, year)
    per = ledger.groupBy("responsavel_programa", "financiador_detalhe").agg(F.sum("valor").alias("v"))
    return per.groupBy("responsavel_programa").agg(
        F.sum("v").alias("total"),
        F.count(F.lit(1)).alias("n_funders"),
        F.sum(F.col("v") * F.col("v")).alias("__sq"),
        F.min_by(F.struct("financiador_detalhe", "v"), F.struct((-F.col("v")).alias("a"), F.col("financiador_detalhe").alias("b"))).alias("__top"),
    ).select(
        "responsavel_programa",
        "total",
        "n_funders",
        F.try_divide(F.col("__sq"), F.col("total") * F.col("total")).alias("hhi"),
        F.col("__top.financiador_detalhe").alias("top_funder"),
        F.try_divide(F.col("__top.v"), F.col("total")).alias("top_share"),
    )


def funder_programme_matrix(tables: PlanTables, year: str) -> DataFrame:
    ledger = funding_ledger(tables, year)
    per = ledger.groupBy("responsavel_programa", "financiador_detalhe").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("valor")
    )
    programme_total = F.sum("valor").over(Window.partitionBy("responsavel_programa"))
    return per.withColumn("share", F.try_divide(F.col("valor"), programme_total))


def external_funder_mix(tables: PlanTables, year: str) -> DataFrame:
    """Per external funder code: rows naming it, parents, and amounts of rows naming it alone or with others."""
    plan = plan_rows(tables.submissions, year)
    kids = children_of(tables.funding, plan).where(F.col("financiamento_outro_especificacao").isNotNull())
    codes = kids.select(
        "_parent_index", clean("financiamento_outro").alias("amt"), F.array_distinct(split_codes("financiamento_outro_especificacao")).alias("codes")
    )
    rows = codes.select("_parent_index", "amt", F.size("codes").alias("k"), F.explode("codes").alias("code"))
    per_parent = rows.groupBy("code", "_parent_index").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(F.when(F.col("k") == 1, F.col("amt"))).alias("__sole"),
        F.sum(F.when(F.col("k") > 1, F.col("amt"))).alias("__shared"),
    )
    return per_parent.groupBy("code").agg(
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_parents"),
        F.coalesce(F.sum("__sole"), F.lit(0.0)).alias("amount_sole"),
        F.coalesce(F.sum("__shared"), F.lit(0.0)).alias("amount_shared"),
    )


def expense_category_totals(tables: PlanTables, year: str) -> DataFrame:
    """Per expense column (27 rows, always): filled cells and their total."""
    alloc = expense_allocation_table(tables, year)
    cells = [(stem, suffix) for stem, _, _ in EXPENSE_RULES for suffix, _ in EXPENSE_CLASSES]
    aggs = []
    for stem, suffix in cells:
        v = clean(f"{stem}_{suffix}")
        aggs += [F.count(v).alias(f"n__{stem}__{suffix}"), F.coalesce(F.sum(v), F.lit(0.0)).alias(f"t__{stem}__{suffix}")]
    one = alloc.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(stem).alias("stem"),
                    F.lit(suffix).alias("classe"),
                    F.col(f"n__{stem}__{suffix}").cast("bigint").alias("n_filled"),
                    F.col(f"t__{stem}__{suffix}").alias("total"),
                )
                for stem, suffix in cells
            ]
        )
    )
    return one.select(stacked.alias("__r")).select("__r.*")
