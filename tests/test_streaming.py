"""Streaming jobs over record files that land in several steps.

The records are made up for the test: point messages on the four-coordinate
topic (with replayed copies, a bad record and a record without a producer
key) and snapshot requests on its trigger topic, split by time into files
so that each micro-batch takes one file of each.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brute import dominates, skyline_by_key, skyline_of
from pareto.streaming.jobs import (
    point_stream_source,
    progressive_skyline_per_source_stream,
    running_skyline_per_source_stream,
    triggered_skyline_stream,
)

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
STEPS = 3


def make_records(seed=1, per_step=60):
    rnd = random.Random(seed)
    points, requests = [], []
    offset = 0
    for step in range(STEPS):
        base = T0 + timedelta(hours=step)
        for i in range(per_step):
            ts = base + timedelta(seconds=10 * i)
            x = [rnd.randint(0, 20) for _ in range(4)]
            key = rnd.choice(["p1", "p2", "p3", None])
            value = " ".join(map(str, x))
            if i == 7:
                value = "1 2 x 4"
            row = dict(topic="svc.qos.d4", kafka_partition=i % 2, kafka_offset=offset, ingest_ts=ts,
                       event_ts=ts, msg_key=key, value=value)
            points.append((step, row))
            if i % 13 == 0:
                points.append((step, dict(row)))
            offset += 1
        for j, sec in enumerate((150, 400, 590)):
            requests.append((step, dict(topic="svc.qos.d4.snap", kafka_partition=0, kafka_offset=10 * step + j,
                                        ingest_ts=base + timedelta(seconds=sec), msg_key="r", value="go")))
    return points, requests


POINT_SCHEMA = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                          ("ingest_ts", pa.timestamp("us", tz="UTC")), ("event_ts", pa.timestamp("us", tz="UTC")),
                          ("msg_key", pa.string()), ("value", pa.string())])
REQUEST_SCHEMA = pa.schema([f for f in POINT_SCHEMA if f.name != "event_ts"])


def write_steps(folder, points, requests, steps, only=None):
    os.makedirs(folder, exist_ok=True)
    for s in steps:
        for name, records, schema in (("point_messages", points, POINT_SCHEMA), ("snapshot_requests", requests, REQUEST_SCHEMA)):
            if only in (None, name):
                pq.write_table(pa.Table.from_pylist([r for k, r in records if k == s], schema), f"{folder}/{name}-{s:03d}.parquet")


def write_tables(folder, points, requests):
    os.makedirs(f"{folder}/point_messages.parquet")
    os.makedirs(f"{folder}/snapshot_requests.parquet")
    pq.write_table(pa.Table.from_pylist([r for _, r in points], POINT_SCHEMA),
                   f"{folder}/point_messages.parquet/part-0.parquet")
    pq.write_table(pa.Table.from_pylist([r for _, r in requests], REQUEST_SCHEMA),
                   f"{folder}/snapshot_requests.parquet/part-0.parquet")


def valid(points):
    out = []
    for _, r in points:
        toks = r["value"].split(" ")
        if all(t.isdigit() for t in toks):
            out.append((r, tuple(int(t) for t in toks)))
    return out


def brute_snapshots(points, requests, cumulative=True):
    pts = valid(points)
    want = set()
    for _, q in requests:
        before = max((r["ingest_ts"] for _, r in requests if r["ingest_ts"] < q["ingest_ts"]), default=None)
        since = None if cumulative else before
        seen = [p for r, p in pts if r["ingest_ts"] <= q["ingest_ts"] and (since is None or r["ingest_ts"] > since)]
        want |= {(q["kafka_offset"], p) for p in skyline_of(seen)}
    return want


def rows(df):
    return {(r.request_offset, (r.x0, r.x1, r.x2, r.x3)) for r in df.collect()}


@pytest.mark.parametrize("cumulative", [True, False])
def test_topics_that_advance_unevenly(spark, scratch, cumulative):
    """Requests run ahead of the points they should see, then behind, with a restart between all steps."""
    points, requests = make_records(seed=4)
    for point_step, request_step in ((2, 1), (0, 2), (1, 0)):
        write_steps(f"{scratch}/in", points, [], [point_step], "point_messages")
        write_steps(f"{scratch}/in", [], requests, [request_step], "snapshot_requests")
        found = triggered_skyline_stream(spark, f"{scratch}/in", cumulative=cumulative, work_dir=f"{scratch}/work")
    want = brute_snapshots(points, requests, cumulative)
    found = found.collect()
    assert {(r.request_offset, (r.x0, r.x1, r.x2, r.x3)) for r in found} == want and len(found) == len(want)
    assert {(r.msg_key, r.value) for r in found} == {(f"0:{offset}", str(list(point))) for offset, point in want}


def test_keyed_streams_across_batches(spark, scratch):
    points, requests = make_records(seed=3)
    stream_dir = f"{scratch}/stream"
    write_steps(stream_dir, points, requests, range(STEPS))
    pts = [(r, p) for r, p in valid(points) if r["msg_key"] is not None]
    running = running_skyline_per_source_stream(spark, stream_dir, f"{scratch}/running", max_files_per_trigger=1)
    got = {(r.msg_key, (r.x0, r.x1, r.x2, r.x3)) for r in running.collect()}
    assert got == skyline_by_key([(r["msg_key"], p) for r, p in pts])

    prog = progressive_skyline_per_source_stream(spark, stream_dir, f"{scratch}/prog", max_files_per_trigger=1)
    got = sorted((r.msg_key, r.kafka_partition, r.kafka_offset) for r in prog.collect())
    once = {(r["kafka_partition"], r["kafka_offset"]): (r, p) for r, p in pts}
    order = sorted(once.values(), key=lambda rp: (rp[0]["ingest_ts"], rp[0]["kafka_partition"],
                                                  rp[0]["kafka_offset"]))
    want = []
    for i, (r, p) in enumerate(order):
        earlier = [q for s, q in order[:i] if s["msg_key"] == r["msg_key"]]
        if not any(dominates(q, p) for q in earlier):
            want.append((r["msg_key"], r["kafka_partition"], r["kafka_offset"]))
    assert got == sorted(want)


def test_tables_stored_as_folders_are_read_whole(spark, scratch):
    points, requests = make_records()
    write_tables(f"{scratch}/tables", points, requests)
    write_steps(f"{scratch}/files", points, requests, range(STEPS))
    for job in (point_stream_source, triggered_skyline_stream, running_skyline_per_source_stream):
        rows = [sorted(map(repr, job(spark, f"{scratch}/{layout}").collect())) for layout in ("tables", "files")]
        assert rows[0] and rows[0] == rows[1]


def test_records_that_arrive_hours_late_count(spark, scratch):
    points, requests = make_records()
    seen = {(r["kafka_partition"], r["kafka_offset"]) for _, r in points}
    for step in (2, 0, 1):
        write_steps(f"{scratch}/in", points, requests, [step])
        found = point_stream_source(spark, f"{scratch}/in", f"{scratch}/work").collect()
    assert len(found) == len(seen) and {(r.kafka_partition, r.kafka_offset) for r in found} == seen
