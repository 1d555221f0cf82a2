"""Mined negatives against all pairs, computed plainly."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from planalytics.llm import hard_negatives
from planalytics.llm.storage import read_table

SCHEMA = "vec_id long, label int, embedding array<float>, score string, anchor_id string"


def plain(rows, every):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, label, v in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:5]:
            close = [(n, -s) for s, n, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            found += [(i, j, k + 1, n, -p, s) for k, (n, s) in enumerate(close)]
    return sorted(found)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_vectors(spark, folder, name):
    table = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], name), "embeddings")
    want = plain([(x["vec_id"], x["label"], x["embedding"]) for x in table.collect()], 20)
    assert want and sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 20 == 0, folder).collect())) == want


@pytest.mark.parametrize("size", [1.0, 1e6])
def test_ties_odd_vectors_and_large_components(spark, folder, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 7)
    rows = [(i, i % 3, [size * (i % 4), size, -size * (i % 2)]) for i in range(60)]
    rows += [(100, None, [1.0]), (None, 1, [1.0]), (101, 1, None), (102, 1, [None, 1.0]), (103, 1, [math.nan]), (104, 1, [math.inf]), (105, 1, [size]), (106, 2, [])]
    table = spark.createDataFrame([(*x, "s", "a") for x in rows], SCHEMA)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, folder).collect()
    assert got and sorted(map(tuple, got)) == plain(rows, 10)


def test_repeated_rows_and_no_rows(spark, folder):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5]), (2, 2, [0.5])]
    table = spark.createDataFrame([(*x, "s", "a") for x in rows], SCHEMA)
    every = F.col("vec_id") == 0
    full, half = 256 * 256, 256 * 128
    assert sorted(map(tuple, hard_negatives.mine(table, every, f"{folder}/a").collect())) == [(0, 1, 1, 2, full, half), (0, 1, 2, 2, full, half)]
    assert hard_negatives.mine(table.where("false"), every, f"{folder}/b").collect() == []
