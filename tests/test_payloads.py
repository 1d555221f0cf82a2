"""Payload ingest against a plain-Python reading of the same deliveries."""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd
import pytest

from planalytics.sources import payloads as P

PLAIN = re.compile(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*")


def field(obj, name):
    if name in obj:
        return obj[name]
    for k, v in obj.items():
        if not k.startswith("meta/") and "/" in k and k.rsplit("/", 1)[1] == name:
            return v
    return None


def amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and PLAIN.fullmatch(v):
        return float(v)
    return None


def brute_force(frame: pd.DataFrame):
    frame = frame.drop_duplicates("delivery_id")
    kept, rejected = {}, {}
    for r in frame.itertuples():
        try:
            obj = json.loads(r.payload)
        except ValueError:
            rejected[r.delivery_id] = "unparseable"
            continue
        if not isinstance(obj, dict):
            rejected[r.delivery_id] = "unparseable"
            continue
        i = obj.get("_id")
        if not isinstance(i, int) or isinstance(i, bool):
            rejected[r.delivery_id] = "missing_id"
            continue
        cur = kept.get(i)
        if cur is None or (r.received_at, r.delivery_id) > (cur[0], cur[1]):
            kept[i] = (r.received_at, r.delivery_id, obj)
    return kept, rejected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    frame = pd.read_parquet(os.path.join(folder, "submission_payloads.parquet"))
    kept, rejected = brute_force(frame)
    payloads = spark.read.parquet(os.path.join(folder, "submission_payloads.parquet"))
    flat, kids, quarantine = P.ingest(payloads)
    got = {r["_id"]: r for r in flat.collect()}
    assert set(got) == set(kept)
    for i, (_, delivery, obj) in kept.items():
        row = got[i]
        assert row["delivery_id"] == delivery
        for name in ("financiamento_oe", "financiamento_prosaude", "calc_custo_total"):
            want, have = amount(field(obj, name)), row[name]
            assert (want is None and have is None) or math.isclose(want, have), (i, name, want, have)
        assert row["ano_subactividade"] == field(obj, "ano_subactividade")
        root = field(obj, "meta/rootUuid")
        assert row["root_uuid"] == (re.sub("^uuid:", "", root) if root else None)
        for group, count in P.GROUPS:
            arr = obj.get(group)
            assert row[count] == (len(arr) if isinstance(arr, list) else 0)
    assert {r["delivery_id"]: r["reason"] for r in quarantine.collect()} == rejected
    n_children = sum(len(o.get(g) or []) for _, _, o in kept.values() for g, _ in P.GROUPS if isinstance(o.get(g), list))
    assert kids.count() == n_children


def test_odd_payload_shapes(spark):
    # Made-up deliveries covering malformed and edge-case payloads.
    rows = [
        (1, "2026-01-01 10:00:00", "f", '{"_id": 1, "financiamento_oe": "125000.0", "calc_custo_total": "n/a"}'),
        (2, "2026-01-01 10:00:00", "f", '{"_id": 2, "grupo/financiamento_oe": 5, "calc_custo_total": "NaN"}'),
        (3, "2026-01-01 10:00:00", "f", '{"_id": 3, "datas_impl": [{"subactividade_data_inicio": "2026-02-30"}, 7]'),
        (4, "2026-01-01 10:00:00", "f", "[1, 2]"),
        (5, "2026-01-01 10:00:00", "f", '{"_uuid": "x"}'),
        (6, "2026-01-01 10:00:00", "f", '{"_id": "6"}'),
        (7, "2026-01-02 10:00:00", "f", '{"_id": 1, "financiamento_oe": 1.5, "datas_impl": [{"subactividade_data_inicio": "2026-02-28"}, 7]}'),
        (7, "2026-01-02 10:00:00", "f", '{"_id": 1, "financiamento_oe": 1.5, "datas_impl": [{"subactividade_data_inicio": "2026-02-28"}, 7]}'),
        (8, "2026-01-01 10:00:00", "f", '"bare"'),
    ]
    df = spark.createDataFrame(rows, "delivery_id long, received_at string, form_uid string, payload string").selectExpr(
        "delivery_id", "CAST(received_at AS TIMESTAMP_NTZ) AS received_at", "form_uid", "payload"
    )
    flat, kids, quarantine = P.ingest(df)
    got = {r["_id"]: r for r in flat.collect()}
    assert set(got) == {1, 2}
    assert got[1]["delivery_id"] == 7 and got[1]["financiamento_oe"] == 1.5
    assert got[2]["financiamento_oe"] == 5.0 and got[2]["calc_custo_total"] is None
    reasons = {r["delivery_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {3: "unparseable", 4: "unparseable", 5: "missing_id", 6: "missing_id", 8: "unparseable"}
    children = sorted((r["_id"], r["position"], r["data_inicio"]) for r in kids.collect())
    assert [(c[0], c[1]) for c in children] == [(1, 0), (1, 1)]
    assert str(children[0][2]) == "2026-02-28" and children[1][2] is None


def test_declared_schema_is_of_named_values(spark):
    assert P.PAYLOAD_SCHEMA.simpleString() == "array<map<string,variant>>"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_child_rows_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    kept, _ = brute_force(pd.read_parquet(os.path.join(folder, "submission_payloads.parquet")))

    def day(v):
        if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            try:
                return pd.Timestamp(v).date()
            except ValueError:
                return None
        return None

    def text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v)

    want = {}
    for i, (_, _, obj) in kept.items():
        for group, _ in P.GROUPS:
            arr = obj.get(group)
            if not isinstance(arr, list):
                continue
            for pos, e in enumerate(arr):
                e = e if isinstance(e, dict) else {}
                want[(i, group, pos)] = (
                    day(e.get("subactividade_data_inicio")) if group == "datas_impl" else None,
                    day(e.get("subactividade_data_fim")) if group == "datas_impl" else None,
                    text(e.get("geo_nome_geo_label")) if group == "geografia_impl" else None,
                    amount(e.get("meta_geo")) if group == "geografia_impl" else None,
                    text(e.get("financiamento_outro_especificacao")) if group == "financiamento_outro" else None,
                    text(e.get("financiamento_outro_especificacao_")) if group == "financiamento_outro" else None,
                    amount(e.get("financiamento_outro")) if group == "financiamento_outro" else None,
                )
    payloads = spark.read.parquet(os.path.join(folder, "submission_payloads.parquet"))
    got = {
        (r["_id"], r["grp"], r["position"]): (
            r["data_inicio"], r["data_fim"], r["place"], r["target"], r["especificacao"], r["especificacao_livre"], r["amount"]
        )
        for r in P.child_rows(P.keep_latest(P.parse_deliveries(payloads))).collect()
    }
    assert got == want


def test_rerun_rewrites_identical_tables(spark, sf001):
    import tempfile

    from planalytics.sources.store import list_versions, read_latest

    out = tempfile.mkdtemp(prefix="ingest-rerun-")
    payloads = spark.read.parquet(os.path.join(sf001, "submission_payloads.parquet"))
    tables = ("submissions", "children", "quarantine")
    P.write_ingest(payloads, out)
    first = {t: sorted(tuple(r) for r in read_latest(spark, f"{out}/{t}").collect()) for t in tables}
    P.write_ingest(payloads, out)
    second = {t: sorted(tuple(r) for r in read_latest(spark, f"{out}/{t}").collect()) for t in tables}
    assert all(len(list_versions(spark, f"{out}/{t}")) == 2 for t in tables)
    assert first == second
    assert len({r[0] for r in first["submissions"]}) == len(first["submissions"])
