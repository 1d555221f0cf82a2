"""Deliveries that come again or late, text that is no single JSON object, and the calendar and place grids."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from planalytics.plans import jobs, state
from planalytics.sources import payloads as P
from planalytics.sources.snapshots import extraction_time, read_snapshot, write_snapshot
from planalytics.streaming import ingest as S
from planalytics.streaming import plan_state as PS

DAY = dt.datetime(2026, 3, 1)


def _delivery(number: int, _id: int, submitted: str, uuid: str, **more) -> tuple:
    """A made-up delivery received ``number`` days after the first."""
    body = {"_id": _id, "_uuid": uuid, "_submission_time": submitted, "meta/rootUuid": "uuid:root", **more}
    return number, DAY + dt.timedelta(days=number), "form", json.dumps(body)


def _write(spark, rows, path) -> None:
    spark.createDataFrame(rows, S.DELIVERY_SCHEMA).coalesce(1).write.parquet(path)


def test_new_checkpoint_loses_no_delivery(spark):
    work = tempfile.mkdtemp(prefix="redelivery-")
    out = os.path.join(work, "out")
    for k in (1, 2, 3):
        _write(spark, [_delivery(k, k, "2026-01-01T00:00:00", f"u{k}")], os.path.join(work, f"in{k}", "part"))
        S.run_ingest(spark, os.path.join(work, f"in{k}", "*"), out, os.path.join(work, f"checkpoint{k}"))
        if k == 2:
            S.compact(spark, out)
        assert {r["_id"] for r in S.kept_submissions(spark, out).collect()} == set(range(1, k + 1))
    assert sum(r["n_deliveries"] for r in S.late_delivery_monitor(spark, out).collect()) == 3


def test_later_delivery_with_an_earlier_time_counts_everywhere(spark, sf001):
    """The second delivery of 900001 corrects its time to before 900002, which is then current."""
    rows = [
        _delivery(1, 900001, "2026-02-10T00:00:00", "a"),
        _delivery(2, 900002, "2026-02-05T00:00:00", "b"),
        _delivery(3, 900001, "2026-02-01T00:00:00", "c"),
    ]
    work = tempfile.mkdtemp(prefix="state-")
    for k, row in enumerate(rows):
        _write(spark, [row], os.path.join(work, "in", f"part{k}"))
    subs = spark.read.parquet(os.path.join(sf001, "submissions.parquet")).limit(20)
    PS.run_plan_state(spark, os.path.join(work, "in", "part*"), subs, os.path.join(work, "s"), os.path.join(work, "c"), max_files_per_trigger=1, compact_every=2)
    streamed = PS.current_state(spark, os.path.join(work, "s")).where("chain_uuid = 'root'").collect()
    for order in (rows, rows[::-1]):
        folder = tempfile.mkdtemp(prefix="upsert-")
        for row in order:
            flat = P.keep_latest(P.flat_fields(P.parse_deliveries(spark.createDataFrame([row], S.DELIVERY_SCHEMA))))
            got = state.upsert(spark, f"{folder}/state", state.submission_versions(subs), state.payload_versions(flat)).where("chain_uuid = 'root'").collect()
        assert [r["uuid"] for r in got] == ["b"]
        assert [tuple(r) for r in got] == [tuple(r) for r in streamed]


def test_only_one_whole_object_is_accepted(spark):
    """Deliberately damaged texts, made up for the test."""
    texts = {
        1: '{"_id": 5} trailing text', 2: '{"_id": 6}{"_id": 7}', 3: "{'_id': 9}", 4: '{"_id": 1, "x": NaN}', 5: '{"_id": 1}, {"_id": 2}',
        6: "[]", 7: "null", 8: "", 9: '{"_id": 3', 10: "5", 11: '{"_id": "4"}', 12: '{"_id": 4}', 13: ' {"_id": 5, "a": {"b": [1]}} ',
    }  # 11 parses, but its _id is text
    rows = [(k, DAY, "form", text) for k, text in texts.items()]
    flat, _, rejected = P.ingest(spark.createDataFrame(rows + rows, S.DELIVERY_SCHEMA))
    assert sorted(r["_id"] for r in flat.collect()) == [4, 5]
    assert sorted((r["delivery_id"], r["reason"]) for r in rejected.collect()) == [*((k, "unparseable") for k in range(1, 11)), (11, "missing_id")]


def test_published_lists_have_a_cell_per_bucket(spark, sf001):
    plan = jobs.annual_plan_columns(spark, sf001)
    rows = plan.select("n", "semanas").collect()
    assert plan.columns[0] == "n" and {len(r["semanas"]) for r in rows if r["semanas"] is not None} == {63}
    marks = sum(x == "x" for r in rows for x in r["semanas"] or ())
    assert marks == jobs.activity_week_marks(spark, sf001).count()


def test_a_stamp_is_replaced_also_by_nothing(spark):
    root = tempfile.mkdtemp(prefix="stamps-")
    df = spark.range(3)
    write_snapshot({"t": df}, root, "2026-01-01", DAY)
    write_snapshot({"t": df}, root, "2026-01-02", DAY)
    write_snapshot({"t": df.where("false")}, root, "2026-01-01", DAY + dt.timedelta(hours=1))
    assert read_snapshot(spark, root, "t", "2026-01-01").count() == 0
    assert read_snapshot(spark, root, "t", "2026-01-02").count() == 3
    assert extraction_time(spark, root, "t", "2026-01-01") == DAY + dt.timedelta(hours=1)


def test_plan_year_and_lasting_stream(spark, sf001):
    root = tempfile.mkdtemp(prefix="lasting-")
    first = jobs.stream_payload_ingest(spark, sf001, root).count()
    assert first == jobs.stream_payload_ingest(spark, sf001, root).count() > 0
    years = {y: {r["_index"] for r in jobs.calendar_matrix(spark, sf001, y).select("_index").collect()} for y in ("2025", "2026")}
    assert years["2025"] and not years["2025"] & years["2026"]
