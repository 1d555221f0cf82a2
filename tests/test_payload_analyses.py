"""Delivery analyses and the merged plan state against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd

from planalytics.plans import jobs

from .test_payloads import brute_force


def _time(obj):
    v = obj.get("_submission_time")
    try:
        return dt.datetime.fromisoformat(v) if isinstance(v, str) else None
    except ValueError:
        return None


def _frames(folder):
    payloads = pd.read_parquet(os.path.join(folder, "submission_payloads.parquet"))
    return payloads, brute_force(payloads)


def test_late_deliveries(spark, sf001):
    _, (kept, _) = _frames(sf001)
    want = {}
    for i, (received, delivery, obj) in kept.items():
        t = _time(obj)
        if t is not None:
            hours = (received.to_pydatetime() - t).total_seconds() / 3600
            if hours > 168:
                want[i] = hours
    got = {r["_id"]: r["delay_hours"] for r in jobs.late_payload_deliveries(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[i], want[i], rel_tol=1e-9) for i in want)


def test_stream_daily_counts_and_monitor(spark, sf001):
    payloads, (kept, rejected) = _frames(sf001)
    counts = {}
    for _, _, obj in kept.values():
        t = _time(obj)
        if t is not None:
            key = (t.date(), obj.get("responsavel_programa"))
            counts[key] = counts.get(key, 0) + 1
    got = {(r["day"], r["responsavel_programa"]): r["n"] for r in jobs.stream_daily_submission_counts(spark, sf001).collect()}
    assert got == counts
    monitor = {}
    for r in payloads.drop_duplicates("delivery_id").itertuples():
        day = r.received_at.date()
        m = monitor.setdefault(day, [0, 0, 0])
        m[0] += 1
        if r.delivery_id in rejected:
            m[1] += 1
            continue
        t = _time(json.loads(r.payload))
        if t is not None and (r.received_at.to_pydatetime() - t).total_seconds() > 168 * 3600:
            m[2] += 1
    got = {r["day"]: [r["n_deliveries"], r["n_rejected"], r["n_late"]] for r in jobs.stream_late_delivery_monitor(spark, sf001).collect()}
    assert got == monitor


def test_plan_state_matches_python(spark, sf001):
    subs = pd.read_parquet(os.path.join(sf001, "submissions.parquet"))
    owner = subs.groupby("_uuid")["_index"].min().to_dict()
    by_index = subs.set_index("_index")
    parent = {i: owner.get(d) if isinstance(d, str) else None for i, d in zip(subs._index, subs.meta_deprecated_id)}
    chain = {}
    for i in subs._index:
        seen, cur = {i}, i
        while parent[cur] is not None:
            cur = parent[cur]
            if cur in seen:
                cur = None
                break
            seen.add(cur)
        chain[i] = by_index.loc[cur, "_uuid"] if cur is not None else by_index.loc[i, "_uuid"]
    versions = [
        (chain[i], int(k), u, t.to_pydatetime(), "submissions")
        for i, k, u, t in zip(subs["_index"], subs["_id"], subs["_uuid"], subs["_submission_time"])
    ]
    uuid_chain = {}
    for i, u in sorted(zip(subs._index, subs._uuid)):
        uuid_chain.setdefault(u, chain[i])
    _, (kept, _) = _frames(sf001)
    for i, (_, _, obj) in kept.items():
        dep = (obj.get("meta/deprecatedID") or "").removeprefix("uuid:") or None
        root = (obj.get("meta/rootUuid") or "").removeprefix("uuid:") or None
        c = uuid_chain.get(dep) or root or obj.get("_uuid")
        versions.append((c, i, obj.get("_uuid"), _time(obj), "payloads"))
    best = {}
    for v in versions:
        key = (v[3] is not None, v[3] or dt.datetime.min, v[1])
        if v[0] not in best or key > best[v[0]][0]:
            best[v[0]] = (key, v)
    got = {r["chain_uuid"]: (r["_id"], r["source"]) for r in jobs.upsert_plan_state(spark, sf001).collect()}
    assert got == {k: (v[1][1], v[1][4]) for k, v in best.items()}


def test_late_delay_ignores_session_time_zone(spark, sf001):
    from planalytics.plans import jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        rows_utc = sorted(tuple(r) for r in jobs.late_payload_deliveries(spark, sf001).collect())
        # a zone with daylight saving changes: the wall-clock difference must not move by an hour
        spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
        rows_dst = sorted(tuple(r) for r in jobs.late_payload_deliveries(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows_utc == rows_dst
