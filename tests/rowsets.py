"""Order-free comparison of query results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["point_messages", "snapshot_requests", "service_offers", "providers", "job_settings",
          "lineitem", "events", "marketplace_offers", "supplier"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rowset(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(base_dir: str, sql: str):
    """Run ``sql`` over the tables of ``base_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()
