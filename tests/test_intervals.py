"""Interval merging and overlaps on a hot sub-activity spread over many
partitions, against a plain-Python sweep."""

from __future__ import annotations

import datetime as dt
import random

from planalytics.operators.intervals import active_days, merge_intervals, overlapping_pairs


def _rows():
    rnd = random.Random(7)
    rows, i = [], 0
    base = dt.date(2026, 1, 1)
    for parent, n in ((1, 400), (2, 5), (3, 1)):
        for _ in range(n):
            i += 1
            s = base + dt.timedelta(days=rnd.randint(0, 700))
            e = s + dt.timedelta(days=rnd.randint(-2, 6))
            rows.append((i, parent, s, e))
    rows.append((i + 1, 2, None, base))
    return rows


def _python_runs(rows):
    out = {}
    for parent in {r[1] for r in rows}:
        iv = sorted((r[2], r[3], r[0]) for r in rows if r[1] == parent and r[2] and r[3] and r[2] <= r[3])
        runs = []
        for s, e, _ in iv:
            if runs and s <= runs[-1][1] + dt.timedelta(days=1):
                runs[-1][1] = max(runs[-1][1], e)
                runs[-1][2] += 1
            else:
                runs.append([s, e, 1])
        for k, (s, e, n) in enumerate(runs, 1):
            out[(parent, k)] = (s, e, n)
    return out


def test_merge_with_hot_parent(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "_index long, _parent_index long, subactividade_data_inicio date, subactividade_data_fim date")
    got = {(r["_parent_index"], r["seq"]): (r["data_inicio"], r["data_fim"], r["n_intervals"]) for r in merge_intervals(df, partitions=9).collect()}
    assert got == _python_runs(rows)
    days = {r["_parent_index"]: r["dias_distintos"] for r in active_days(df).collect()}
    assert days[1] == sum((e - s).days + 1 for (p, _), (s, e, _) in _python_runs(rows).items() if p == 1)


def test_overlaps_with_hot_parent(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "_index long, _parent_index long, subactividade_data_inicio date, subactividade_data_fim date")
    valid = [r for r in rows if r[2] and r[3] and r[2] <= r[3]]
    want = {}
    for a in valid:
        for b in valid:
            if a[1] == b[1] and a[0] < b[0] and a[2] <= b[3] and b[2] <= a[3]:
                want[(a[0], b[0])] = (min(a[3], b[3]) - max(a[2], b[2])).days + 1
    got = {(r["index_a"], r["index_b"]): r["overlap_dias"] for r in overlapping_pairs(df).collect()}
    assert got == want
