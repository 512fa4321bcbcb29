"""Streaming jobs whose points can come back, run out of order with restarts, against brute force."""

from __future__ import annotations

import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brute import dominates, skyline_of
from test_streaming import STEPS, brute_snapshots, make_records, valid, write_steps

from pareto.operators.snapshots import skyline_while_present
from pareto.streaming.jobs import (
    latest_reading_skyline_stream,
    progressive_skyline_per_source_stream,
    progressive_skyline_stream,
    recent_points_skyline_stream,
    submitted_jobs_stream,
)


def run_in_steps(job, spark, scratch, points, requests, order=((2, 1), (0, 2), (1, 0))):
    """The job's rows after files have landed in this order, with a restart after each."""
    for point_step, request_step in order:
        write_steps(f"{scratch}/in", points, [], [point_step], "point_messages")
        write_steps(f"{scratch}/in", [], requests, [request_step], "snapshot_requests")
        found = job(spark, f"{scratch}/in", f"{scratch}/work")
    return found.collect()


def test_points_come_back_over_many_epochs(spark):
    rows = [(i * 7 % 23, i * 5 % 19, 1 + i * 11 % 300, 1 + i * 11 % 300 + 1 + i * i % 90) for i in range(150)] + [(0, 30, 40, None), (5, 5, None, None)]
    found = skyline_while_present(spark.createDataFrame(rows, "x int, y int, a long, b long"), ["x", "y"], "a", "b").collect()
    last = max(max(a or 0, (b or 1) - 1) for _, _, a, b in rows)
    want = {(k, p) for k in range(1, last + 1) for p in skyline_of([(x, y) for x, y, a, b in rows if a is not None and a <= k and (b is None or k < b)])}
    assert len(found) == len(want) and {(r["epoch"], (r["x"], r["y"])) for r in found} == want


def test_latest_readings(spark, scratch):
    points, requests = make_records(seed=6)
    found = run_in_steps(latest_reading_skyline_stream, spark, scratch, points, requests)
    want = set()
    for _, q in requests:
        newest = {}
        for r, p in sorted(valid(points), key=lambda x: (x[0]["ingest_ts"], x[0]["kafka_partition"], x[0]["kafka_offset"])):
            if r["msg_key"] is not None and r["ingest_ts"] <= q["ingest_ts"]:
                newest[r["msg_key"]] = p
        want |= {(q["kafka_offset"], key, p) for key, p in newest.items() if not any(dominates(o, p) for o in newest.values())}
    assert len(found) == len(want) and {(r.request_offset, r.msg_key, tuple(r[3:])) for r in found} == want


def test_recent_points(spark, scratch):
    points, requests = make_records(seed=7)
    for _, r in [*points, *requests]:  # twenty times slower, so that points grow too old
        r["ingest_ts"] += 19 * (r["ingest_ts"] - points[0][1]["event_ts"])
    found = run_in_steps(recent_points_skyline_stream, spark, scratch, points, requests)
    want = set()
    for _, q in requests:
        seen = [p for r, p in valid(points) if timedelta(0) <= q["ingest_ts"] - r["ingest_ts"] < timedelta(hours=24)]
        want |= {(q["kafka_offset"], p) for p in skyline_of(seen)}
    assert len(found) == len(want) and {(r.request_offset, tuple(r[3:])) for r in found} == want


@pytest.mark.parametrize("keyed", [False, True])
def test_progressive_skyline_with_late_records(spark, scratch, keyed):
    points, requests = make_records(seed=8)
    found = run_in_steps(progressive_skyline_per_source_stream if keyed else progressive_skyline_stream, spark, scratch, points, requests)
    once = {(r["ingest_ts"], r["kafka_partition"], r["kafka_offset"]): (r["msg_key"], p) for r, p in valid(points) if r["msg_key"] is not None or not keyed}
    want = {k[1:] for k, (key, p) in once.items() if not any(o < k and dominates(q, p) and (other == key or not keyed) for o, (other, q) in once.items())}
    assert len(found) == len(want) and {(r.kafka_partition, r.kafka_offset) for r in found} == want


def test_submitted_jobs(spark, scratch):
    points, requests = make_records(seed=9)
    job = {"strategy": "grid", "dims": 4, "workers": 2, "max_value": 100, "splits": 2, "input_topic": "svc.qos.d4", "output_topic": "out", "trigger_topic": "svc.qos.d4.snap"}
    settings = [{"setting_id": 1, **job}, {"setting_id": 2, **job, "strategy": "Grid"}, {"setting_id": 3, **job, "dims": 3}, {"setting_id": 4, **job, "trigger_topic": "other"}]
    os.makedirs(f"{scratch}/in")
    pq.write_table(pa.Table.from_pylist(settings), f"{scratch}/in/job_settings.parquet")
    found = run_in_steps(submitted_jobs_stream, spark, scratch, points, requests, [(s, s) for s in range(STEPS)])
    assert {(r.setting_id, r.output_topic, r.msg_key, r.value) for r in found} == {(1, "out", f"0:{o}", str(list(p))) for o, p in brute_snapshots(points, requests)}
    refused = spark.read.parquet(f"{scratch}/work/refused").collect()
    assert [(r.setting_id, r.reason) for r in refused] == [(2, "job settings 2 are invalid: strategy")]
    assert not os.path.exists(f"{scratch}/work/2")
