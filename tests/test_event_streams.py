"""Event streams over files that land out of order, with a restart between all of them.

The events are made up for the test.
"""

from __future__ import annotations

import os
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from brute import dominates, skyline_of

from pareto.streaming.events import epoch_snapshots_stream, progressive_events_stream, triggered_snapshots_stream


def make_events():
    rnd = random.Random(5)
    rows = [dict(event_id=i, ts=datetime(2026, 1, 1 + i // 8, rnd.randrange(24), 0), value=float(rnd.randrange(30)), props=f'{{"k": {rnd.randrange(30)}}}')
            for i in range(240)]
    rows[5]["value"] = rows[9]["props"] = rows[12]["ts"] = None
    return rows + rows[:9]


def points(events):
    return [(r["event_id"], (r["ts"].day - 1) // 8 + 1, (round(r["value"] * 100), int(r["props"][6:-1]) * 864, r["ts"].hour * 3600))
            for r in events if r["ts"] and r["value"] is not None and r["props"]]


def land(folder, events, step):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("value", pa.float64()), ("props", pa.string())])
    pq.write_table(pa.Table.from_pylist([r for r in events if r["event_id"] % 3 == step], schema), f"{folder}/events-{step}.parquet")


@pytest.mark.parametrize("job, cumulative", [(triggered_snapshots_stream, True), (epoch_snapshots_stream, False)])
def test_snapshots_after_each_epoch(spark, scratch, job, cumulative):
    events = make_events()
    for step in (2, 0, 1):
        land(f"{scratch}/in", events, step)
        found = [(r[0], tuple(r[1:])) for r in job(spark, f"{scratch}/in", f"{scratch}/work").collect()]
    pts = points(events)
    want = {(t, p) for t in range(1, 5) for p in skyline_of([p for _, e, p in pts if e == t or cumulative and e < t])}
    assert sorted(found) == sorted(want)


def test_events_that_no_earlier_one_beats(spark, scratch):
    events = make_events()
    for step in (2, 0, 1):
        land(f"{scratch}/in", events, step)
        found = [(r[0], tuple(r[1:])) for r in progressive_events_stream(spark, f"{scratch}/in", f"{scratch}/work").collect()]
    pts = points(events)
    assert sorted(found) == sorted((i, p) for i, _, p in pts if not any(j < i and dominates(q, p) for j, _, q in pts))
