"""Grouped summaries with a trailing total row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import sum_skipping
from .labels import label_with_ordinal
from .numbering import number_small

COST_MEASURES = (
    "calc_custo_total",
    "financiamento_oe",
    "financiamento_prosaude",
    "financiamento_outro_total",
    "calc_financiamento_lacuna",
)
TOTAL_LABEL = "Total"


def append_total(summary: DataFrame, key: str, counts, sums, order: list[Column]) -> DataFrame:
    """Number the group rows by ``order`` (``position`` from 1, ``is_total`` false)
    and append one ``Total`` row summing them, at the next position.

    The total is an ungrouped aggregate over the group rows, so it exists,
    with zeros, even when there are no groups.
    """
    groups = number_small(summary, order, "position").withColumn("is_total", F.lit(False))
    total = summary.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums],
        (F.count(F.lit(1)) + 1).alias("position"),
    ).select(F.lit(TOTAL_LABEL).alias(key), *counts, *sums, F.lit(True).alias("is_total"), "position")
    cols = [key, *counts, *sums, "is_total", "position"]
    return (
        groups.select(*cols)
        .unionByName(total.select(*cols))
        .withColumn("position", F.col("position").cast("int"))
    )


def cost_summary(plan: DataFrame, choices: DataFrame, field: str) -> DataFrame:
    """Per label of ``field`` (unknown codes keep the code, null is a group):
    row count and null- and NaN-skipping sums of cost, OE, ProSaude, other
    funding and gap; most costly first, ties by the code's ordinal, unknown
    codes after by text, the null group last; then the total row."""
    labelled = label_with_ordinal(plan, choices, field, "__label", "__ord")
    summary = labelled.groupBy(F.col("__label").alias(field)).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("__ord").alias("__ord"),
        *[sum_skipping(c).alias(c) for c in COST_MEASURES],
    )
    order = [
        F.col("calc_custo_total").desc(),
        F.col(field).isNull().asc(),
        F.col("__ord").asc_nulls_last(),
        F.col(field).asc_nulls_last(),
    ]
    return append_total(summary, field, ["n"], list(COST_MEASURES), order)


def funder_summary(ledger: DataFrame) -> DataFrame:
    """Per funder name: contributions ``n`` and amount ``financiamento``, largest
    first, ties by name; then the total row."""
    summary = ledger.groupBy("financiador_detalhe").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("valor"), F.lit(0.0)).alias("financiamento")
    )
    order = [F.col("financiamento").desc(), F.col("financiador_detalhe").asc_nulls_last()]
    return append_total(summary, "financiador_detalhe", ["n"], ["financiamento"], order)
