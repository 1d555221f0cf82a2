"""The monthly plan: implementation intervals touching a month.

The plan for a run on day ``as_of`` covers the next month. Each interval of
a current sub-activity that touches the window gives a row with the
sub-activity's labels and code, whether it starts in the window ('new') or
earlier ('continuing'), and its days inside the window. Plan year is not
checked; codes come from the plan rows of ``code_year`` and are null outside it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CONTINUING, NEW_THIS_MONTH
from ..functions.dates import next_month_window, portuguese_month, to_date_value
from ..operators.codes import activity_codes
from ..operators.intervals import END, START, clipped_days, touching
from ..operators.labels import decode_labels
from ..operators.numbering import number_by_index
from ..operators.versions import children_of, current_versions
from ..sources.tables import PlanTables

PARENT_FIELDS = ("responsavel_programa", "objectivo_especifico", "subactividade_tipo", "formacao_modalidade")


def _codes(tables: PlanTables, current: DataFrame, code_year: str, prefix: str) -> DataFrame:
    plan = current.where(F.col("ano_subactividade") == F.lit(str(code_year)))
    return activity_codes(plan, tables.choices, prefix).select(
        F.col("_index").alias("_parent_index"), "codigo_subactividade"
    )


def _parents(tables: PlanTables, current: DataFrame) -> DataFrame:
    labelled = decode_labels(current.select("_index", "subactividade_titulo", *PARENT_FIELDS), tables.choices, PARENT_FIELDS)
    return labelled.withColumnRenamed("_index", "_parent_index")


def classify(start, month_first, mode: str = "default"):
    """'New' when the interval starts in the window; ``compat`` compares month
    numbers only, as the original plan did (a December start is new in January)."""
    if mode == "compat":
        is_new = F.month(start) >= F.month(month_first)
    else:
        is_new = start >= month_first
    return F.when(is_new, F.lit(NEW_THIS_MONTH)).otherwise(F.lit(CONTINUING))


def monthly_plan(tables: PlanTables, as_of, code_year: str | None = None, prefix: str = "PLAN", mode: str = "default") -> DataFrame:
    """Rows of next month's plan, numbered ``n`` by interval ``_index``."""
    first, last = next_month_window(to_date_value(as_of))
    code_year = str(code_year or first.year)
    current = current_versions(tables.submissions)
    s, e = F.col(START), F.col(END)
    lo, hi = F.lit(first), F.lit(last)
    rows = children_of(tables.datas, current).where(touching(s, e, lo, hi))
    numbered = number_by_index(rows, "_index", [], "n")
    out = numbered.join(_parents(tables, current), "_parent_index", "left").join(
        _codes(tables, current, code_year, prefix), "_parent_index", "left"
    )
    return out.select(
        "_index",
        "n",
        portuguese_month(F.lit(first.month)).alias("mes"),
        "responsavel_programa",
        "objectivo_especifico",
        "subactividade_titulo",
        "codigo_subactividade",
        "subactividade_tipo",
        "formacao_modalidade",
        classify(s, lo, mode).alias("subactividade_classificacao"),
        F.col(START).alias("subactividade_data_inicio"),
        F.col(END).alias("subactividade_data_fim"),
        clipped_days(s, e, lo, hi).alias("duracao"),
    )


def monthly_plan_year(tables: PlanTables, year: int, prefix: str = "PLAN") -> DataFrame:
    """The monthly plan of every month of ``year`` at once: one row per
    (month, interval) touching that month, with that month's numbering,
    classification and days. Codes come from the plan rows of ``year``.

    Each interval lists the months it touches inside the year (at most 12),
    so the whole year is one pass instead of twelve.
    """
    y = int(year)
    current = current_versions(tables.submissions)
    s, e = F.col(START), F.col(END)
    year_first, year_last_month = F.lit(_dt.date(y, 1, 1)), F.lit(_dt.date(y, 12, 1))
    m_lo = F.greatest(F.trunc(s, "month"), year_first)
    m_hi = F.least(F.trunc(e, "month"), year_last_month)
    kids = children_of(tables.datas, current).where(s.isNotNull() & e.isNotNull())
    months = kids.where(m_lo <= m_hi).withColumn("__month", F.explode(F.sequence(m_lo, m_hi, F.expr("INTERVAL 1 MONTH"))))
    first, last = F.col("__month"), F.last_day(F.col("__month"))
    rows = months.where(touching(s, e, first, last)).withColumn("mes_num", F.month("__month").cast("int"))
    numbered = number_by_index(rows, "_index", ["mes_num"], "n")
    out = numbered.join(_codes(tables, current, str(y), prefix), "_parent_index", "left")
    return out.select(
        "mes_num",
        "_index",
        "n",
        "codigo_subactividade",
        F.when(s >= first, F.lit(NEW_THIS_MONTH)).otherwise(F.lit(CONTINUING)).alias("subactividade_classificacao"),
        clipped_days(s, e, first, last).alias("duracao"),
    )
