"""The stored plan state over several runs, and the published calendar grid."""

from __future__ import annotations

import datetime as dt
import os
from planalytics.plans import state
from planalytics.session import run_folder

SCHEMA = "_index long, _id long, _uuid string, meta_deprecated_id string, _submission_time timestamp_ntz"


def test_an_edit_known_before_its_first_version_joins_its_chain(spark):
    first = (1, 1, "a", None, dt.datetime(2026, 1, 1))
    edit = (2, 2, "b", "a", dt.datetime(2026, 1, 2))
    versions = lambda *rows: state.submission_versions(spark.createDataFrame(rows, SCHEMA))
    folder = run_folder(spark, "tests")
    early = state.upsert(spark, folder, versions(edit)).collect()
    assert [(x["chain_uuid"], x["uuid"]) for x in early] == [("b", "b")]
    for rows in ([first], [first, edit]):
        got = state.upsert(spark, folder, versions(*rows)).collect()
        assert [(x["chain_uuid"], x["uuid"]) for x in got] == [("a", "b")]
