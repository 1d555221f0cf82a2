"""Results do not depend on how the input files are split."""

from __future__ import annotations

import os
import tempfile

import pytest

from planalytics.plans import jobs
from planalytics.sources.snapshots import list_published_files
from planalytics.sources.tables import TABLE_NAMES

from .conftest import same_rows

QUERIES = (
    "annual_plan", "training_plan", "expense_table", "monthly_plan_year", "activity_codes", "cost_summary_by_programme",
    "activity_timeline", "merged_intervals", "resolve_edit_chains", "upsert_plan_state", "code_changes_between_snapshots",
)


@pytest.fixture(scope="module")
def split_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="split-")
    for name in TABLE_NAMES:
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(7).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_after_repartition(spark, sf001, split_folder, name):
    a = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    b = [tuple(r) for r in getattr(jobs, name)(spark, split_folder).collect()]
    ok, why = same_rows(a, b)
    assert ok, why


def test_list_published_files(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    folder = os.path.join(root, "Dataout")
    os.makedirs(folder)
    for name in ("plano_anual_2026-03-05.xlsx", "~$plano_anual_2026-03-05.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"made-up workbook bytes")
    rows = {r["path"]: r["size_bytes"] for r in list_published_files(spark, folder).collect()}
    assert rows == {"Dataout/plano_anual_2026-03-05.xlsx": 22, "Dataout/~$plano_anual_2026-03-05.xlsx": 22}
