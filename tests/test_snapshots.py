"""Publishing under a stamp replaces that stamp as a whole and leaves others."""

from __future__ import annotations

import datetime as dt
import tempfile

from planalytics.sources.snapshots import read_snapshot, write_snapshot


def test_rerun_replaces_stamp_even_when_empty(spark):
    root = tempfile.mkdtemp(prefix="snap-test-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_snapshot({"t": rows}, root, "2026-03-05", dt.datetime(2026, 3, 5, 8))
    write_snapshot({"t": rows.limit(1)}, root, "2026-03-04", dt.datetime(2026, 3, 4, 8))
    assert read_snapshot(spark, root, "t", "2026-03-05").count() == 2
    write_snapshot({"t": rows.where("k > 5")}, root, "2026-03-05", dt.datetime(2026, 3, 5, 9))
    assert read_snapshot(spark, root, "t", "2026-03-05").count() == 0
    older = read_snapshot(spark, root, "t", "2026-03-04").collect()
    assert len(older) == 1 and str(older[0]["extracted_at"]) == "2026-03-04 08:00:00"


def test_each_publish_is_a_committed_run(spark):
    from planalytics.sources.snapshots import committed_runs

    root = tempfile.mkdtemp(prefix="runs-")
    df = spark.createDataFrame([(1, "a")], "_index bigint, v string")
    first = write_snapshot({"t": df}, root, "2026-03-05")
    second = write_snapshot({"t": df.limit(0)}, root, "2026-03-05")
    assert committed_runs(spark, root, "t", "2026-03-05") == sorted([first, second])
    assert committed_runs(spark, root, "t", "2026-03-06") == []
