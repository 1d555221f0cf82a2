"""Generic table operators, the nested export round trip and the
compatibility modes that reproduce the original workbook's figures.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from planalytics.operators.funding import activity_funders, activity_funders_compat, funding_ledger, funding_ledger_compat
from planalytics.sources import export

D = dt.date


def test_export_round_trip(spark, sf001):
    main = spark.read.parquet(os.path.join(sf001, "submissions.parquet"))
    children = {g: spark.read.parquet(os.path.join(sf001, f"{g}.parquet")) for g in export.REPEAT_GROUPS}
    nested = export.nest_children(main, children)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "subs.jsonl")
    nested.write.json(path)
    schema = export.export_schema(main.schema, {g: c.schema for g, c in children.items()})
    back = export.read_submissions(spark, path, schema)
    assert export.main_table(back).select("_index", "_uuid", "ano_subactividade").exceptAll(
        main.select("_index", "_uuid", "ano_subactividade")
    ).count() == 0
    assert back.count() == main.count()
    for group, child in children.items():
        split = export.split_repeats(back, group).drop("position")
        assert split.count() == child.count()
        assert split.select(child.columns).exceptAll(child).count() == 0
    positions = export.split_repeats(back, "datas_impl").groupBy("_parent_index").agg(
        F.max("position").alias("m"), F.count(F.lit(1)).alias("c")
    )
    assert positions.where("m + 1 <> c").count() == 0


def _plan(spark):
    plan = spark.createDataFrame(
        [(1, 100.0, 0.0, 0.0, 0.0, "p"), (2, 50.0, 0.0, 0.0, 0.0, "p")],
        "_index long, financiamento_oe double, financiamento_fundo_global double, financiamento_banco_mundial double, financiamento_prosaude double, responsavel_programa string",
    )
    kids = spark.createDataFrame(
        [
            (1, 1, "fonte_oms", None, 10.0),
            (2, 1, "fonte_unicef fonte_oms", None, 20.0),
            (3, 2, "fonte_outros", "Acme, Lda", 0.0),
        ],
        "_index long, _parent_index long, financiamento_outro_especificacao string, financiamento_outro_especificacao_ string, financiamento_outro double",
    )
    return plan, kids


def test_funder_list_modes(spark):
    plan, kids = _plan(spark)
    default = {r["_index"]: (r["financiador"], r["n_financiador"]) for r in activity_funders(plan, kids).collect()}
    compat = {r["_index"]: (r["financiador"], r["n_financiador"]) for r in activity_funders_compat(plan, kids).collect()}
    assert default[1] == ("OMS, UNICEF, OE", 3)
    assert compat[1] == ("OMS, UNICEF, OMS, OE", 4)
    assert default[2] == ("Acme, Lda, OE", 2)
    assert compat[2] == ("Acme, Lda, OE", 3)


def test_ledger_modes(spark):
    plan, kids = _plan(spark)
    dims = plan.select("_index", "responsavel_programa", "financiamento_oe", "financiamento_prosaude")
    default = funding_ledger(dims, kids).collect()
    compat = funding_ledger_compat(dims, kids).collect()
    assert sum(r["valor"] for r in default if r["financiador"] == "OE") == 150.0
    assert sum(r["valor"] for r in default) == 180.0
    assert sum(r["valor"] for r in compat if r["financiador"] == "OE") == 250.0


def test_select_columns_skips_or_fails_on_missing(spark):
    import pytest

    from planalytics.sources.tables import select_columns

    df = spark.createDataFrame([(1, "a", 2.0)], "_index bigint, name string, meta double")
    assert select_columns(df, ["meta", "absent", "_index", "meta"]).columns == ["meta", "_index"]
    with pytest.raises(ValueError):
        select_columns(df, ["_index", "absent"], strict=True)
