"""Streaming ingest equals the batch ingest, whatever the batching, and
restarts or replayed files change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from planalytics.plans import state
from planalytics.sources import payloads as P
from planalytics.streaming import ingest as S

from .conftest import same_rows


def _split(spark, folder, out, parts=5):
    payloads = spark.read.parquet(os.path.join(folder, "submission_payloads.parquet"))
    ranked = payloads.withColumn("__part", F.ntile(parts).over(Window.orderBy("received_at", "delivery_id")))
    for i in range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
    return payloads


def test_stream_matches_batch_and_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "in")
    payloads = _split(spark, sf001, src)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    source = os.path.join(src, "part*")
    S.run_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    first = [tuple(r) for r in S.kept_submissions(spark, out).select(*P.INGEST_COLUMNS).collect()]
    flat, _, rejected = P.ingest(payloads)
    batch = [tuple(r) for r in flat.select(*P.INGEST_COLUMNS).collect()]
    ok, why = same_rows(first, batch)
    assert ok, why
    # restart with the same checkpoint: nothing new, same result
    S.run_ingest(spark, source, out, ckpt, max_files_per_trigger=1)
    again = [tuple(r) for r in S.kept_submissions(spark, out).select(*P.INGEST_COLUMNS).collect()]
    assert same_rows(again, batch)[0]
    # a fresh checkpoint replays every batch into the same folder: still the same
    S.run_ingest(spark, source, out, os.path.join(work, "ckpt2"))
    replay = [tuple(r) for r in S.kept_submissions(spark, out).select(*P.INGEST_COLUMNS).collect()]
    assert same_rows(replay, batch)[0]
    q = {r["delivery_id"] for r in S.quarantined(spark, out).collect()}
    assert q == {r["delivery_id"] for r in rejected.collect()}


def test_plan_state_is_order_free(spark, sf001):
    subs = spark.read.parquet(os.path.join(sf001, "submissions.parquet"))
    payloads = spark.read.parquet(os.path.join(sf001, "submission_payloads.parquet"))
    flat = P.keep_latest(P.flat_fields(P.parse_deliveries(payloads)))
    a = state.submission_versions(subs)
    b = state.payload_versions(flat)
    once = [tuple(r) for r in state.merge_state(a, b).collect()]
    twice = [tuple(r) for r in state.merge_state(state.latest_versions(b, a), b, a).collect()]
    assert same_rows(once, twice)[0]
    assert len(once) == len({r[0] for r in once})


def test_compaction_keeps_results(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-compact-")
    src = os.path.join(work, "in")
    payloads = _split(spark, sf001, src)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    source = os.path.join(src, "part*")
    # three batches, a compaction, then the remaining batches on top of it
    S.run_ingest(spark, os.path.join(src, "part[123]"), out, ckpt, max_files_per_trigger=1)
    S.compact(spark, out)
    S.run_ingest(spark, source, out, os.path.join(work, "ckpt-rest"), max_files_per_trigger=1)
    flat, _, rejected = P.ingest(payloads)
    expected = [tuple(r) for r in flat.select(*P.INGEST_COLUMNS).collect()]
    partly = [tuple(r) for r in S.kept_submissions(spark, out).select(*P.INGEST_COLUMNS).collect()]
    assert same_rows(partly, expected)[0]
    S.compact(spark, out)
    whole = [tuple(r) for r in S.kept_submissions(spark, out).select(*P.INGEST_COLUMNS).collect()]
    assert same_rows(whole, expected)[0]
    assert {r["delivery_id"] for r in S.quarantined(spark, out).collect()} == {r["delivery_id"] for r in rejected.collect()}
    late = sorted(tuple(r) for r in S.late_delivery_monitor(spark, out).collect())
    assert sum(r[1] for r in late) == payloads.select("delivery_id").distinct().count()


def test_streamed_state_equals_batch_upsert_across_restarts(spark, sf001):
    from planalytics.streaming import plan_state as PS

    work = tempfile.mkdtemp(prefix="stream-state-")
    src = os.path.join(work, "in")
    payloads = _split(spark, sf001, src)
    subs = spark.read.parquet(os.path.join(sf001, "submissions.parquet"))
    root, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    # first two files, then a restart on the same checkpoint that picks up the rest
    PS.run_plan_state(spark, os.path.join(src, "part[12]"), subs, root, ckpt, max_files_per_trigger=1)
    PS.run_plan_state(spark, os.path.join(src, "part*"), subs, root, ckpt, max_files_per_trigger=1)
    got = [tuple(r) for r in PS.current_state(spark, root).collect()]
    flat = P.keep_latest(P.flat_fields(P.parse_deliveries(payloads)))
    expected = [
        tuple(r)
        for r in state.merge_state(state.submission_versions(subs), state.payload_versions(flat)).collect()
    ]
    ok, why = same_rows(got, expected)
    assert ok, why
    # replaying every batch from a fresh checkpoint, compacting every two batches, changes nothing
    PS.run_plan_state(spark, os.path.join(src, "part*"), subs, root, os.path.join(work, "ckpt2"), max_files_per_trigger=1, compact_every=2)
    again = [tuple(r) for r in PS.current_state(spark, root).collect()]
    assert same_rows(again, expected)[0]
    PS.compact_state(spark, root)
    compacted = [tuple(r) for r in PS.current_state(spark, root).collect()]
    assert same_rows(compacted, expected)[0]


def test_upsert_twice_changes_nothing(spark, sf001):
    from planalytics.sources.store import list_versions

    subs = spark.read.parquet(os.path.join(sf001, "submissions.parquet"))
    payloads = spark.read.parquet(os.path.join(sf001, "submission_payloads.parquet"))
    flat = P.keep_latest(P.flat_fields(P.parse_deliveries(payloads)))
    state_dir = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "state")
    state.upsert(spark, state_dir, state.submission_versions(subs))
    once = sorted(tuple(r) for r in state.upsert(spark, state_dir, state.payload_versions(flat)).collect())
    twice = sorted(tuple(r) for r in state.upsert(spark, state_dir, state.payload_versions(flat)).collect())
    assert once == twice and len(list_versions(spark, state_dir)) == 3
    assert len(once) == len({r[0] for r in once})


def test_streamed_state_without_deliveries_is_the_submissions_state(spark, sf001):
    from planalytics.streaming import plan_state as PS
    from planalytics.streaming.ingest import DELIVERY_SCHEMA

    work = tempfile.mkdtemp(prefix="stream-empty-")
    spark.createDataFrame([], DELIVERY_SCHEMA).write.parquet(os.path.join(work, "in", "part1"))
    subs = spark.read.parquet(os.path.join(sf001, "submissions.parquet"))
    root = os.path.join(work, "state")
    PS.run_plan_state(spark, os.path.join(work, "in", "part*"), subs, root, os.path.join(work, "ckpt"))
    got = [tuple(r) for r in PS.current_state(spark, root).collect()]
    expected = [tuple(r) for r in state.merge_state(state.submission_versions(subs)).collect()]
    ok, why = same_rows(got, expected)
    assert ok, why


def test_stream_matches_batch_on_odd_rows(spark, odd):
    # repeated deliveries can fall into different files, hence different batches
    work = tempfile.mkdtemp(prefix="stream-odd-")
    src = os.path.join(work, "in")
    payloads = _split(spark, odd, src, parts=4)
    out = os.path.join(work, "out")
    S.run_ingest(spark, os.path.join(src, "part*"), out, os.path.join(work, "ckpt"), max_files_per_trigger=1)
    got = [tuple(r) for r in S.kept_submissions(spark, out).select(*P.INGEST_COLUMNS).collect()]
    flat, _, rejected = P.ingest(payloads)
    expected = [tuple(r) for r in flat.select(*P.INGEST_COLUMNS).collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
    assert sorted(r["delivery_id"] for r in S.quarantined(spark, out).collect()) == sorted(
        r["delivery_id"] for r in rejected.collect()
    )
