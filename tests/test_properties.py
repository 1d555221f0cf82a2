"""Properties that hold for any input, checked on the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from planalytics.operators.versions import children_of, current_versions, plan_rows
from planalytics.plans import jobs
from planalytics.sources.tables import PlanTables

YEAR = 2026


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_subactivity_codes_unique_within_programme(spark, folder):
    codes = jobs.activity_codes(spark, folder)
    plan = plan_rows(PlanTables(spark, folder).submissions, str(YEAR)).select("_index", "responsavel_programa")
    keyed = codes.join(plan, "_index")
    assert keyed.count() == keyed.select("responsavel_programa", "codigo_subactividade").distinct().count()


@pytest.mark.parametrize("name", ["annual_plan", "expense_table"])
def test_one_numbered_row_per_plan_row(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    n_plan = plan_rows(PlanTables(spark, folder).submissions, str(YEAR)).count()
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_index").alias("keys"), F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert stats["rows"] == stats["keys"] == n_plan
    if n_plan:
        assert (stats[2], stats[3], stats[4]) == (1, n_plan, n_plan)


@pytest.mark.parametrize("name", ["cost_summary_by_programme", "cost_summary_by_type", "cost_summary_by_objective", "cost_summary_by_level"])
def test_totals_equal_sum_of_groups(spark, folder, name):
    rows = getattr(jobs, name)(spark, folder).collect()
    total = [r for r in rows if r["is_total"]]
    groups = [r for r in rows if not r["is_total"]]
    assert len(total) == 1 and total[0]["position"] == len(groups) + 1
    assert total[0]["n"] == sum(r["n"] for r in groups)
    for c in ("calc_custo_total", "financiamento_oe", "financiamento_prosaude", "financiamento_outro_total", "calc_financiamento_lacuna"):
        assert total[0][c] == pytest.approx(sum(r[c] for r in groups), rel=1e-9, abs=1e-6)


def test_monthly_days_add_up_to_days_in_year(spark, folder):
    months = jobs.monthly_plan_year(spark, folder, YEAR).groupBy("_index").agg(F.sum("duracao").alias("days"))
    lo, hi = F.lit(dt.date(YEAR, 1, 1)), F.lit(dt.date(YEAR, 12, 31))
    s, e = F.col("subactividade_data_inicio"), F.col("subactividade_data_fim")
    tables = PlanTables(spark, folder)
    datas = children_of(tables.datas, current_versions(tables.submissions))
    # reversed intervals count no days, wherever they are listed
    expected = datas.where(s.isNotNull() & e.isNotNull()).select(
        "_index", F.greatest(F.datediff(F.least(e, hi), F.greatest(s, lo)) + 1, F.lit(0)).alias("expected")
    )
    # every interval of a current version spreads its in-year days over the months exactly
    joined = expected.join(months, "_index", "full")
    bad = joined.where(F.coalesce(F.col("days"), F.lit(0)) != F.coalesce(F.col("expected"), F.lit(-1)))
    assert bad.count() == 0


def test_at_most_one_funder_class_per_expense_category(spark, folder):
    df = jobs.expense_allocation(spark, folder)
    stems = sorted({c.rsplit("_", 1)[0] for c in df.columns if c.startswith("ttd_")})
    for stem in stems:
        filled = sum(F.col(f"{stem}_{k}").isNotNull().cast("int") for k in ("oe", "prosaude", "outro"))
        assert df.where(filled > 1).count() == 0, stem


def test_as_of_ignores_session_time_zone(spark, folder):
    # 31 March is after the spring clock change in Lisbon: the cut-off must stay the wall-clock moment
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = sorted(tuple(r) for r in jobs.plan_as_of(spark, folder).collect())
        spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
        lisbon = sorted(tuple(r) for r in jobs.plan_as_of(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == lisbon
