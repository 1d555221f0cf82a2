"""Small hand-built plans whose answers follow from the rules of each table.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from planalytics.plans import jobs

from .helpers import write_tables

D = dt.date
T0 = dt.datetime(2025, 10, 1, 9, 0, 0)


def sub(i, **kw):
    row = {
        "_index": i, "_id": 1000 + i, "_uuid": f"u{i}", "_submission_time": T0 + dt.timedelta(hours=i),
        "form_uid": "form1", "ano_subactividade": "2026", "responsavel_programa": "prog_p",
        "accao_estrategica_descricao": "a", "financiamento_oe": 0.0, "financiamento_fundo_global": 0.0,
        "financiamento_banco_mundial": 0.0, "financiamento_prosaude": 0.0, "financiamento_outro_total": 0.0,
    }
    row.update(kw)
    return row


CHOICES = [
    {"field": "responsavel_programa", "code": "prog_p", "label": "Prog P", "ordinal": 1},
    {"field": "responsavel_programa", "code": "prog_q", "label": "Prog Q", "ordinal": 2},
    {"field": "subactividade_local", "code": "nivel_internacional", "label": "Nivel Internacional", "ordinal": 1},
    {"field": "subactividade_local", "code": "nivel_central", "label": "Nivel Central", "ordinal": 2},
    {"field": "subactividade_local", "code": "nivel_provincial", "label": "Nivel Provincial", "ordinal": 3},
]


@pytest.fixture(scope="module")
def plan_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="worked-")
    subs = [
        sub(1, accao_estrategica_descricao="b", financiamento_oe=10.0, subactividade_local="nivel_central", subactividade_meta=40.0),
        sub(2, accao_estrategica_descricao="a", subactividade_local="nivel_central", subactividade_meta=None),
        sub(3, accao_estrategica_descricao="b", subactividade_local="nivel_provincial", subactividade_meta=12.5),
        sub(4, accao_estrategica_descricao=None, financiamento_oe=100.0, subactividade_local="nivel_internacional",
            calc_custo_viagem_ajudas=100.0, calc_custo_viagem_terrestre=20.0, calc_custo_contratacao_recarga=5.0),
        sub(5, responsavel_programa="prog_q", financiamento_oe=50.0),
        sub(6, responsavel_programa="prog_q", financiamento_oe=None),
        sub(7, ano_subactividade="2025"),
        sub(8, meta_deprecated_id="u7", accao_estrategica_descricao="zz", ano_subactividade="2027"),
    ]
    datas = [
        {"_index": 1, "_parent_index": 1, "subactividade_data_inicio": D(2026, 1, 30), "subactividade_data_fim": D(2026, 2, 2)},
        {"_index": 2, "_parent_index": 2, "subactividade_data_inicio": D(2026, 12, 31), "subactividade_data_fim": D(2027, 1, 4)},
        {"_index": 3, "_parent_index": 3, "subactividade_data_inicio": D(2026, 3, 1), "subactividade_data_fim": D(2026, 3, 3)},
        {"_index": 4, "_parent_index": 3, "subactividade_data_inicio": D(2026, 3, 10), "subactividade_data_fim": D(2026, 3, 10)},
        {"_index": 5, "_parent_index": 5, "subactividade_data_inicio": D(2025, 12, 20), "subactividade_data_fim": D(2026, 1, 5)},
        {"_index": 6, "_parent_index": 6, "subactividade_data_inicio": None, "subactividade_data_fim": D(2026, 1, 5)},
    ]
    geo = [
        {"_index": 1, "_parent_index": 1, "geo_nome_geo_label": "Tete", "meta_geo": 5.0},
        {"_index": 2, "_parent_index": 2, "geo_nome_geo_label": "Gaza", "meta_geo": 3.0},
        {"_index": 3, "_parent_index": 2, "geo_nome_geo_label": "Tete", "meta_geo": 2.0},
        {"_index": 4, "_parent_index": 2, "geo_nome_geo_label": "Gaza", "meta_geo": 3.0},
        {"_index": 5, "_parent_index": 3, "geo_nome_geo_label": None, "meta_geo": 2.5},
    ]
    fin = [
        {"_index": 1, "_parent_index": 1, "financiamento_outro_especificacao": "fonte_outros fonte_oms", "financiamento_outro_especificacao_": " Acme ", "financiamento_outro": 7.0},
        {"_index": 2, "_parent_index": 2, "financiamento_outro_especificacao": "fonte_oms", "financiamento_outro": 10.0},
        {"_index": 3, "_parent_index": 2, "financiamento_outro_especificacao": "fonte_unicef fonte_oms", "financiamento_outro": 20.0},
        {"_index": 4, "_parent_index": 3, "financiamento_outro_especificacao": "fonte_outros", "financiamento_outro_especificacao_": "Acme, Lda", "financiamento_outro": 0.0},
        {"_index": 5, "_parent_index": 4, "financiamento_outro_especificacao": "fonte_oms", "financiamento_outro": 10.0},
        {"_index": 6, "_parent_index": 4, "financiamento_outro_especificacao": "fonte_gavi", "financiamento_outro": 20.0},
    ]
    return write_tables(
        spark, sf001, out,
        {"submissions": subs, "datas_impl": datas, "geografia_impl": geo, "financiamento_outro": fin, "choices": CHOICES},
    )


def rows(df, key="_index"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_codes_rank_actions_by_text(spark, plan_folder):
    got = rows(jobs.activity_codes(spark, plan_folder))
    assert got[1]["codigo_subactividade"] == "PLAN-Prog P-A2.1"
    assert got[2]["codigo_subactividade"] == "PLAN-Prog P-A1.1"
    assert got[3]["codigo_subactividade"] == "PLAN-Prog P-A2.2"
    assert got[4]["codigo_actividade"] == "PLAN-Prog P-ANA"
    assert got[5]["codigo_subactividade"] == "PLAN-Prog Q-A1.1"
    assert 8 not in got and 7 not in got


def test_place_list_order_and_repeats(spark, plan_folder):
    got = rows(jobs.place_target_list(spark, plan_folder))
    assert got[1]["localizacao"] == "Tete (5)"
    assert got[2]["localizacao"] == "Tete (2), Gaza (3), Gaza (3)"
    assert got[3]["localizacao"] == "NA (2.5)"


def test_week_marks_clip_to_year(spark, plan_folder):
    marks = {(r["_index"], r["bucket"]) for r in jobs.activity_week_marks(spark, plan_folder).collect()}
    assert {b for i, b in marks if i == 1} == {"Jan_05", "Feb_05", "Feb_06"}
    assert {b for i, b in marks if i == 2} == {"Dec_53"}


def test_durations(spark, plan_folder):
    got = rows(jobs.total_duration(spark, plan_folder))
    assert got[3]["duracao_dias"] == 2 and got[1]["duracao_dias"] == 3 and got[6]["duracao_dias"] == 0
    march = [r for r in jobs.monthly_plan(spark, plan_folder, as_of=D(2026, 2, 10)).collect() if r["_index"] in (3, 4)]
    assert sorted(r["duracao"] for r in march) == [1, 3]


def test_funder_lists(spark, plan_folder):
    got = rows(jobs.activity_funders(spark, plan_folder))
    assert (got[1]["financiador"], got[1]["n_financiador"]) == ("OMS, Acme, OE", 3)
    assert (got[2]["financiador"], got[2]["n_financiador"]) == ("OMS, UNICEF", 2)
    assert (got[3]["financiador"], got[3]["n_financiador"]) == ("Acme, Lda", 1)
    assert got[6]["financiador"] is None and got[6]["n_financiador"] is None


def test_location_override(spark, plan_folder):
    got = rows(jobs.plan_locations(spark, plan_folder))
    assert got[1]["localizacao"] == "Nivel Central (40)"
    assert got[2]["localizacao"] is None
    assert got[3]["localizacao"] == "Nivel Provincial"
    assert got[1]["financiamento_total"] == 10.0 and got[6]["financiamento_total"] is None


def test_monthly_new_or_continuing(spark, plan_folder):
    got = rows(jobs.monthly_plan(spark, plan_folder, as_of=D(2025, 12, 15)))
    assert got[5]["mes"] == "Janeiro" and got[5]["duracao"] == 5
    assert got[5]["subactividade_classificacao"].startswith("Continua")
    assert got[5]["codigo_subactividade"] == "PLAN-Prog Q-A1.1"
    assert 6 not in got


def test_expense_routing(spark, plan_folder):
    got = rows(jobs.expense_allocation(spark, plan_folder))
    r = got[4]
    assert r["financiador"] == "OMS, GAVI, OE" and r["n_financiador"] == 3
    single = got[5]
    assert single["financiador"] == "OE"
    filled = {k: v for k, v in single.items() if k.startswith("ttd_") and v is not None}
    assert filled == {}
    one = got[1]
    assert all(v is None for k, v in one.items() if k.startswith("ttd_"))


def test_ledger_counts_parent_amounts_once(spark, plan_folder):
    ledger = jobs.funding_ledger(spark, plan_folder).collect()
    oe = sum(r["valor"] for r in ledger if r["financiador"] == "OE")
    assert oe == 10.0 + 100.0 + 50.0
    names = sorted(r["financiador_detalhe"] for r in ledger if r["_index"] == 4)
    assert names == ["GAVI", "OE", "OMS"]
    summary = jobs.funder_summary(spark, plan_folder).collect()
    assert summary[-1]["financiador_detalhe"] == "Total" or any(r["is_total"] for r in summary)


def test_empty_year_gives_total_row(spark, plan_folder):
    from planalytics.operators.summaries import cost_summary
    from planalytics.sources.tables import PlanTables

    t = PlanTables(spark, plan_folder)
    out = cost_summary(t.submissions.where("ano_subactividade = '1900'"), t.choices, "responsavel_programa").collect()
    assert len(out) == 1
    r = out[0]
    assert (r["responsavel_programa"], r["n"], r["calc_custo_total"], r["is_total"], r["position"]) == ("Total", 0, 0.0, True, 1)


def test_expenses_go_to_category_and_funder_class(spark):
    from planalytics.operators.funding import expense_allocation

    found = spark.createDataFrame(
        [
            (1, "OE", 1, "nivel_central", 10.0, 20.0, 30.0, 40.0),
            (2, "ProSaude", 1, "nivel_internacional", 1.0, 2.0, 3.0, 4.0),
            (3, "OMS", 1, "nivel_provincial", 5.0, None, 7.0, 8.0),
            (4, "OMS", 1, None, 5.0, 6.0, 7.0, 8.0),
            (5, "OE, OMS", 2, "nivel_central", 5.0, 6.0, 7.0, 8.0),
            (6, None, None, "nivel_central", 5.0, 6.0, 7.0, 8.0),
        ],
        "_index long, financiador string, n_financiador long, subactividade_local string, calc_custo_viagem_ajudas double, "
        "calc_custo_viagem_terrestre double, calc_custo_contratacao_recarga double, calc_sum_viagem_passagens double",
    )
    cells = {i: {k: v for k, v in r.items() if k.startswith("ttd_") and v is not None} for i, r in rows(expense_allocation(found)).items()}
    assert cells == {
        1: {"ttd_ajudas_domesticas_oe": 10.0, "ttd_bens_combustivel_oe": 20.0, "ttd_servicos_coms_oe": 30.0, "ttd_servicos_passagens_domesticas_oe": 40.0},
        2: {"ttd_ajudas_internacionais_prosaude": 1.0, "ttd_bens_combustivel_prosaude": 2.0, "ttd_servicos_passagens_internacionais_prosaude": 4.0},
        3: {"ttd_ajudas_domesticas_outro": 5.0, "ttd_servicos_coms_outro": 7.0, "ttd_servicos_passagens_domesticas_outro": 8.0},
        4: {"ttd_bens_combustivel_outro": 6.0},
        5: {},
        6: {},
    }


def test_timeline_lanes_and_widened_ends(spark, plan_folder):
    got = rows(jobs.activity_timeline(spark, plan_folder))
    assert {i: (r["lane"], r["lane_order"], r["min_start"], r["data_fim_corrigida"]) for i, r in got.items()} == {
        1: ("NA (Prog P)", 1, D(2026, 1, 30), D(2026, 2, 2)),
        2: ("NA (Prog P)", 1, D(2026, 1, 30), D(2027, 1, 4)),
        3: ("NA (Prog P)", 1, D(2026, 1, 30), D(2026, 3, 3)),
        4: ("NA (Prog P)", 1, D(2026, 1, 30), D(2026, 3, 11)),
        5: ("NA (Prog Q)", 2, D(2025, 12, 20), D(2026, 1, 5)),
        6: ("NA (Prog Q)", 2, D(2025, 12, 20), None),
    }
