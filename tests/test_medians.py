"""Exact grouped medians agree with the median of each group's values."""

from __future__ import annotations

import random
import statistics

from planalytics.operators.medians import grouped_median


def test_grouped_median_matches_python(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(2000):
        # one hot group, repeated values, nulls, and a null key
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        val = None if i % 17 == 0 else rnd.randrange(40)
        rows.append((i, key, val))
    rows.append((5000, "only_null", None))
    df = spark.createDataFrame(rows, "_index bigint, k string, v bigint")
    got = {r["k"]: r["median"] for r in grouped_median(df, ["k"], "v").collect()}
    groups = {}
    for _, k, v in rows:
        groups.setdefault(k, [])
        if v is not None:
            groups[k].append(v)
    expected = {k: float(statistics.median(vs)) for k, vs in groups.items() if vs}
    assert got == expected
