"""Queries without an exact SQL statement: skyline layers against a
brute-force peel, and the estimates against exact counts and ranks."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
from brute import skyline_of
from rowsets import duckdb_rows

from pareto.plans import offers, points, points_sql

MEASURES = offers.MEASURES


def test_offer_skyline_layers_match_a_brute_force_peel(spark, data_dir):
    for dataset in ("sf0.001", "odd"):
        base = os.path.join(data_dir, dataset)
        if not os.path.isdir(base):
            continue
        tbl = pq.read_table(f"{base}/service_offers.parquet", columns=["offer_id", *MEASURES]).to_pylist()
        rows = {(r["offer_id"], tuple(r[m] for m in MEASURES)) for r in tbl
                if all(r[m] is not None and not (isinstance(r[m], float) and math.isnan(r[m])) for m in MEASURES)}
        remaining = {p for _, p in rows}
        layer_of = {}
        layer = 1
        while remaining:
            sky = skyline_of(remaining)
            for p in sky:
                layer_of[p] = layer
            remaining -= sky
            layer += 1
        want = sorted((o, layer_of[p]) for o, p in rows)
        got = sorted((r.offer_id, r.layer) for r in offers.offer_skyline_layers(spark, base).collect())
        assert got == want


def exact_valid_records(base):
    cols, rows = duckdb_rows(base, f"SELECT DISTINCT topic, kafka_partition, kafka_offset, x0, x1, x2, x3 "
                                   f"FROM ({points_sql.VALID_POINTS_ALL_TOPICS})")
    return rows


def test_approx_distinct_points_is_close(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    exact = {}
    for t, _, _, *x in exact_valid_records(base):
        exact.setdefault(t, set()).add(tuple(x))
    got = {r.topic: r.estimated_points for r in points.approx_distinct_points(spark, base).collect()}
    assert set(got) == set(exact)
    for t, pts in exact.items():
        assert abs(got[t] - len(pts)) <= 0.05 * len(pts) + 1


def test_approx_axis_quantiles_within_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    values = {}
    for t, _, _, *x in exact_valid_records(base):
        for axis, v in enumerate(x):
            if v is not None:
                values.setdefault((t, axis), []).append(v)
    got = points.approx_axis_quantiles(spark, base, accuracy=1000).collect()
    assert {(r.topic, r.axis) for r in got} == set(values)
    for r in got:
        col = np.sort(np.array(values[(r.topic, r.axis)]))
        n = len(col)
        slack = math.ceil(n / 1000) + 1
        target = math.ceil(r.q * n)
        below = int(np.searchsorted(col, r.value, side="left"))
        upto = int(np.searchsorted(col, r.value, side="right"))
        assert below - slack <= target <= upto + slack
