"""Dated releases of the plan, their comparison, and the refresh of a stored plan.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from planalytics.plans import jobs, releases
from planalytics.sources.snapshots import committed_runs

from .helpers import write_tables


def version(i: int, when: dt.datetime, **values) -> dict:
    return {"_index": i, "_id": i, "_uuid": f"u{i}", "_submission_time": when, "ano_subactividade": "2026", "calc_custo_total": 10.0 * i} | values


def place(i: int, parent: int, name: str) -> dict:
    return {"_index": i, "_parent_index": parent, "geo_nome_geo_label": name}


EARLY, END_OF_DAY, LATE = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 31, 23, 59, 59, 999999), dt.datetime(2026, 2, 1)
SUBMISSIONS = [
    version(1, EARLY, subactividade_titulo="a", calc_custo_total=float("nan")),
    version(2, LATE, subactividade_titulo="A", calc_custo_total=float("nan"), meta_deprecated_id="u1"),
    version(3, END_OF_DAY),
    version(4, LATE, ano_subactividade="2027", meta_deprecated_id="u3"),
    version(5, LATE),
    version(6, EARLY),
    version(7, EARLY, calc_custo_total=1.0),
    version(8, LATE, calc_custo_total=1.0, meta_deprecated_id="u7"),
]
PLACES = [place(1, 1, "Tete"), place(2, 1, "Gaza"), place(3, 2, "Gaza"), place(4, 2, "Tete"), place(5, 2, "Tete"), place(6, 7, "Tete"), place(7, 8, "Tete")]


def test_changes_between_releases(spark, sf001, tmp_path):
    folder = write_tables(spark, sf001, str(tmp_path / "tables"), {"submissions": SUBMISSIONS, "geografia_impl": PLACES})
    root = str(tmp_path / "store")
    for _ in range(2):
        got = {r["chain_uuid"]: tuple(r)[1:] for r in jobs.compare_plan_releases(spark, folder, root=root).collect()}
        assert got == {
            "u1": ("alterada", "geografia_impl, subactividade_titulo", None, None),
            "u3": ("retirada", None, 30.0, None),
            "u5": ("nova", None, None, 50.0),
            "u7": ("alterada", "", 1.0, 1.0),
        }
    assert len(committed_runs(spark, root, releases.PLAN_TABLE, "2026-01-31")) == 2


def test_refresh_keeps_what_earlier_deliveries_brought(spark, odd, sf001, tmp_path):
    root = str(tmp_path / "store")
    first = sorted(map(str, jobs.refresh_plan(spark, odd, root=root).collect()))
    assert sorted(map(str, jobs.refresh_plan(spark, odd, root=root).collect())) == first
    # the same tables, but without any delivery this time
    later = tmp_path / "later"
    for name in ("submissions", "datas_impl", "geografia_impl", "financiamento_outro", "submission_payloads"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        (table.limit(0) if name == "submission_payloads" else table).write.parquet(f"{later}/{name}.parquet")
    assert sorted(map(str, jobs.refresh_plan(spark, str(later), root=root).collect())) == first
