"""Approximate aggregates stay within their error bounds; headline figures
agree with the summaries they are read from."""

from __future__ import annotations

import os

import pandas as pd

from planalytics.plans import jobs


def test_distinct_submitters_within_bounds(spark, sf001):
    got = {r["responsavel_programa"]: r for r in jobs.approx_distinct_submitters_by_programme(spark, sf001).collect()}
    subs = pd.read_parquet(os.path.join(sf001, "submissions.parquet"))
    for prog, grp in subs.groupby("responsavel_programa", dropna=False):
        key = None if pd.isna(prog) else prog
        exact = grp["_submitted_by"].dropna().nunique()
        est = got[key]["n_submitters"]
        assert got[key]["n_rows"] == len(grp)
        assert est == exact if exact < 50 else abs(est - exact) <= 0.1 * exact


def test_cost_quantiles_within_rank_error(spark, sf001):
    plan = jobs.current_submissions(spark, sf001).select("_index")
    subs = spark.read.parquet(os.path.join(sf001, "submissions.parquet")).join(plan, "_index")
    costs = subs.where("ano_subactividade = '2026' AND calc_custo_total IS NOT NULL AND NOT isnan(calc_custo_total)").toPandas()
    for r in jobs.approx_cost_quantiles_by_type(spark, sf001).collect():
        vals = costs[costs.subactividade_tipo.isna()] if r["subactividade_tipo"] is None else costs[costs.subactividade_tipo == r["subactividade_tipo"]]
        v = vals.calc_custo_total
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (v <= got).sum() >= (q - 0.01) * n and (v < got).sum() <= (q + 0.01) * n


def test_headline_figures_follow_summaries(spark, sf001):
    head = jobs.headline_figures(spark, sf001).first()
    prog = [r for r in jobs.cost_summary_by_programme(spark, sf001).collect()]
    total = [r for r in prog if r["is_total"]][0]
    detail = [r for r in prog if not r["is_total"] and r["responsavel_programa"] is not None]
    assert head["n_actividades"] == total["n"]
    best = min(detail, key=lambda r: (-r["n"], r["position"]))
    assert (head["programa_n"], head["programa_n_valor"]) == (best["responsavel_programa"], best["n"])
    first = min(detail, key=lambda r: r["position"])
    assert head["programa_custo"] == first["responsavel_programa"]
    funders = [r for r in jobs.funder_summary(spark, sf001).collect() if not r["is_total"]]
    top = ", ".join(r["financiador_detalhe"] for r in sorted(funders, key=lambda r: r["position"])[:3])
    assert head["top_financiadores"] == top
    small = min(funders, key=lambda r: (r["financiamento"], r["position"]))
    assert head["menor_financiador"] == small["financiador_detalhe"]
