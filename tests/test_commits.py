"""Several tables take effect together, and merges at the same time lose nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from planalytics.session import run_folder
from planalytics.sources.commits import commit, committed, merge_committed, read_committed
from planalytics.sources.snapshots import prepare_snapshot, read_snapshot, snapshot_rows, write_snapshot


def rows(spark, n: int):
    return spark.range(n).withColumnRenamed("id", "k")


def test_a_publish_that_dies_midway_changes_nothing(spark):
    root = run_folder(spark, "tests")
    broken = rows(spark, 9).select(F.raise_error(F.lit("stopped")).alias("k"))
    with pytest.raises(Exception, match="stopped"):
        write_snapshot({"a": rows(spark, 9), "b": broken}, root, "2026-03-05")
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, root, "a", "2026-03-05")
    write_snapshot({"a": rows(spark, 1), "b": rows(spark, 2)}, root, "2026-03-05")
    with pytest.raises(Exception, match="stopped"):
        write_snapshot({"a": rows(spark, 9), "b": broken}, root, "2026-03-05")
    both = {"a": "2026-03-05", "b": "2026-03-05"}
    assert [x["rows"] for x in snapshot_rows(spark, root, both).collect()] == [1, 2]


def test_readers_see_no_table_before_the_commit(spark):
    root = run_folder(spark, "tests")
    write_snapshot({"a": rows(spark, 1), "b": rows(spark, 1)}, root, "s")
    versions = prepare_snapshot({"a": rows(spark, 5)}, root, "s") | prepare_snapshot({"b": rows(spark, 5)}, root, "s")
    tables = ["a/stamp=s", "b/stamp=s"]
    assert [x.count() for x in read_committed(spark, root, tables)] == [1, 1]
    assert commit(spark, root, versions)
    assert [x.count() for x in read_committed(spark, root, tables)] == [5, 5]


def test_merges_at_the_same_time_lose_nothing(spark):
    root, calls = run_folder(spark, "tests"), []

    def adding(k: int, meanwhile=None):
        def merge(stored):
            calls.append(k)
            if meanwhile and calls.count(k) == 1:
                meanwhile()
            own = spark.createDataFrame([(k,)], "k int")
            return own if stored is None else stored.unionByName(own)

        return merge

    other = lambda: merge_committed(spark, root, "t", adding(2))
    merged = merge_committed(spark, root, "t", adding(1, other))
    assert sorted(x["k"] for x in merged.collect()) == [1, 2] and calls == [1, 2, 1]


def test_a_commit_keeps_other_tables_and_refuses_outdated_bases(spark):
    root = run_folder(spark, "tests")
    assert committed(spark, root) == (0, {})
    assert commit(spark, root, {"a": "1"}) and commit(spark, root, {"b": "1"}, {"b": None})
    assert not commit(spark, root, {"a": "3"}, {"a": "2"})
    assert committed(spark, root) == (2, {"a": "1", "b": "1"})
