"""Shared pieces of the DuckDB statements that state what queries return.

They restate the definitions (valid records, dominance) independently of
the Spark plans, so tests can compare the two.
"""

from __future__ import annotations


def dom(b: str, a: str, dims) -> str:
    """SQL for: row ``b`` dominates row ``a`` on ``dims``."""
    le = " AND ".join(f"{b}.{d} <= {a}.{d}" for d in dims)
    lt = " OR ".join(f"{b}.{d} < {a}.{d}" for d in dims)
    return f"({le} AND ({lt}))"


X4 = ["x0", "x1", "x2", "x3"]
X3 = ["x0", "x1", "x2"]

# Every record of the three point topics once, with its reject reason (null
# when valid) and coordinates x0..x3 (null past the topic's dimension count).
JUDGED_RECORDS = """
rec AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, ingest_ts, event_ts, msg_key, value
  FROM point_messages WHERE topic IN ('svc.qos.d4', 'svc.qos.d3', 'svc.qos.d2')),
parsed AS (
  SELECT *,
         CASE topic WHEN 'svc.qos.d4' THEN 4 WHEN 'svc.qos.d3' THEN 3 WHEN 'svc.qos.d2' THEN 2 END AS d,
         string_split(regexp_replace(value, ' +$', ''), ' ') AS t
  FROM rec),
judged AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN len(t) <> d THEN 'arity'
         WHEN NOT list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?[0-9]+'))) THEN 'token'
         WHEN NOT list_bool_and(list_transform(t, lambda s:
              coalesce(TRY_CAST(s AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))) THEN 'range'
    END AS reason
  FROM parsed),
valid AS (
  SELECT topic, kafka_partition, kafka_offset, ingest_ts, event_ts, msg_key,
         TRY_CAST(t[1] AS BIGINT) AS x0,
         CASE WHEN d >= 2 THEN TRY_CAST(t[2] AS BIGINT) END AS x1,
         CASE WHEN d >= 3 THEN TRY_CAST(t[3] AS BIGINT) END AS x2,
         CASE WHEN d >= 4 THEN TRY_CAST(t[4] AS BIGINT) END AS x3
  FROM judged WHERE reason IS NULL)"""

# Valid records of the four-coordinate topic (``v4``) and its distinct
# points (``u4``).
VALID_D4 = JUDGED_RECORDS + """,
v4 AS (SELECT * FROM valid WHERE topic = 'svc.qos.d4'),
u4 AS MATERIALIZED (SELECT DISTINCT x0, x1, x2, x3 FROM v4)"""


def skyline_of(source: str, dims, name: str = "sky") -> str:
    """CTEs computing ``name``, the skyline of the distinct rows of
    ``source`` on ``dims``: first filtered against 64 strong points (exact,
    since dominance is transitive), then against the survivors."""
    cols = ", ".join(dims)
    total = " + ".join(dims)
    return f"""
{name}_u AS MATERIALIZED (SELECT DISTINCT {cols} FROM {source}),
{name}_s AS MATERIALIZED (SELECT * FROM {name}_u ORDER BY {total}, {cols} LIMIT 64),
{name}_c AS MATERIALIZED (
  SELECT * FROM {name}_u a WHERE NOT EXISTS (SELECT 1 FROM {name}_s b WHERE {dom('b', 'a', dims)})),
{name} AS MATERIALIZED (
  SELECT * FROM {name}_c a WHERE NOT EXISTS (SELECT 1 FROM {name}_c b WHERE {dom('b', 'a', dims)}))"""


def keyed_skyline_of(source: str, keys, dims, name: str = "ksky") -> str:
    """CTEs computing ``name``: per key (null keys form a group), the skyline
    of the distinct rows of ``source``."""
    cols = ", ".join([*keys, *dims])
    same = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in keys)
    return f"""
{name}_u AS MATERIALIZED (SELECT DISTINCT {cols} FROM {source}),
{name} AS MATERIALIZED (
  SELECT * FROM {name}_u a WHERE NOT EXISTS (
    SELECT 1 FROM {name}_u b WHERE {same} AND {dom('b', 'a', dims)}))"""
