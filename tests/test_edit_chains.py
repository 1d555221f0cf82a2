"""Edit chains resolved by pointer jumping agree with a plain walk.

The submissions here are made up for the test: long chains, branches (two
edits of one version), loops, links to unknown uuids and a repeated uuid.
"""

from __future__ import annotations

import datetime as dt
import random

from planalytics.operators.versions import resolve_edit_chains

T0 = dt.datetime(2026, 1, 1)


def _rows(seed: int, n: int = 120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        uuid = f"u{i}"
        if i == 7:
            uuid = "u3"  # a uuid that repeats: links go to its smallest _index
        kind = rnd.random()
        if i == 0 or kind < 0.3:
            dep = None
        elif kind < 0.8:
            dep = f"u{i - 1}"  # long chains of consecutive edits
        elif kind < 0.9:
            dep = f"u{rnd.randrange(i)}"  # branches
        elif kind < 0.95:
            dep = f"u{rnd.randrange(i, n)}"  # may close a loop
        else:
            dep = f"missing{i}"
        rows.append((i, 1000 + i, uuid, dep, T0 + dt.timedelta(hours=rnd.randrange(500))))
    return rows


def _walk(rows):
    owner = {}
    for idx, _, uuid, _, _ in sorted(rows):
        owner.setdefault(uuid, idx)
    by_index = {r[0]: r for r in rows}
    out = {}
    for idx in by_index:
        seen, cur, depth = set(), idx, 0
        while True:
            if cur in seen:
                out[idx] = (None, None)
                break
            seen.add(cur)
            parent = owner.get(by_index[cur][3])
            if parent is None:
                out[idx] = (by_index[cur][2], depth)
                break
            cur, depth = parent, depth + 1
    latest = {}
    for idx, (first, _) in out.items():
        if first is None:
            continue
        r = by_index[idx]
        key = (r[4], r[1])
        if first not in latest or key > latest[first][0]:
            latest[first] = (key, idx)
    return {idx: (first, depth, latest[first][1] if first else None) for idx, (first, depth) in out.items()}


def test_chains_match_a_plain_walk(spark):
    for seed in range(3):
        rows = _rows(seed)
        df = spark.createDataFrame(
            rows, "_index bigint, _id bigint, _uuid string, meta_deprecated_id string, _submission_time timestamp_ntz"
        )
        expected = _walk(rows)
        got = {r["_index"]: (r["first_uuid"], r["depth"], r["latest_index"]) for r in resolve_edit_chains(df).collect()}
        assert got == expected, f"seed {seed}"
