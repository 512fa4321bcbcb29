"""DuckDB statements stating what the point-topic jobs return."""

from __future__ import annotations

from .sql_fragments import JUDGED_RECORDS, VALID_D4, X3, X4, keyed_skyline_of, skyline_of

TOPIC_DIMS = "CASE topic WHEN 'svc.qos.d4' THEN 4 WHEN 'svc.qos.d3' THEN 3 WHEN 'svc.qos.d2' THEN 2 END"
TOPIC_MAX = "CASE topic WHEN 'svc.qos.d4' THEN 1000000 WHEN 'svc.qos.d3' THEN 10000 WHEN 'svc.qos.d2' THEN 100000 END"

RECORDS_OF_D4_TOPIC = """
SELECT DISTINCT kafka_partition, kafka_offset, ingest_ts, event_ts, msg_key, value
FROM point_messages WHERE topic = 'svc.qos.d4'
"""

REQUESTS_OF_D4_TRIGGER_TOPIC = """
SELECT DISTINCT kafka_partition AS request_partition, kafka_offset AS request_offset, ingest_ts AS request_ts
FROM snapshot_requests WHERE topic = 'svc.qos.d4.snap'
"""

VALID_POINTS_ALL_TOPICS = f"""
WITH {JUDGED_RECORDS}
SELECT topic, kafka_partition, kafka_offset, ingest_ts, msg_key, x0, x1, x2, x3 FROM valid
"""

REJECTED_RECORDS_WITH_REASON = f"""
WITH {JUDGED_RECORDS}
SELECT topic, kafka_partition, kafka_offset, value, reason FROM judged WHERE reason IS NOT NULL
"""

D2_POINTS_AS_TEXT = f"""
WITH {JUDGED_RECORDS}
SELECT DISTINCT '[' || x0 || ', ' || x1 || ']' AS line FROM valid WHERE topic = 'svc.qos.d2'
"""

RECORDS_ONCE_EACH = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, ingest_ts, event_ts, msg_key, value FROM point_messages
"""

DAILY_RECORD_QUALITY = f"""
WITH copies AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS n FROM point_messages GROUP BY ALL),
one AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, ingest_ts, event_ts, value FROM point_messages),
judged AS (
  SELECT one.*, copies.n, {TOPIC_DIMS} AS d,
         string_split(regexp_replace(value, ' +$', ''), ' ') AS t
  FROM one JOIN copies USING (topic, kafka_partition, kafka_offset)),
flagged AS (
  SELECT *, (value IS NOT NULL AND d IS NOT NULL AND len(t) = d
             AND list_bool_and(list_transform(t, lambda s: regexp_full_match(s, '[+-]?[0-9]+')))
             AND list_bool_and(list_transform(t, lambda s:
                 coalesce(TRY_CAST(s AS BIGINT) BETWEEN -2147483648 AND 2147483647, false)))) AS ok
  FROM judged)
SELECT topic, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date,
       count(*) AS records, sum(n - 1) AS replays,
       count(*) FILTER (WHERE coalesce(ok, false)) AS valid,
       count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected,
       count(*) FILTER (WHERE event_ts < ingest_ts - INTERVAL 60 SECOND) AS late,
       count(*) FILTER (WHERE event_ts IS NULL) AS no_event_ts
FROM flagged GROUP BY ALL
"""

AXIS_RANGES_PER_TOPIC = f"""
WITH {JUDGED_RECORDS},
long AS (
  SELECT topic, 0 AS axis, x0 AS x FROM valid UNION ALL
  SELECT topic, 1, x1 FROM valid UNION ALL
  SELECT topic, 2, x2 FROM valid WHERE x2 IS NOT NULL UNION ALL
  SELECT topic, 3, x3 FROM valid WHERE x3 IS NOT NULL)
SELECT topic, axis, min(x) AS min_value, max(x) AS max_value,
       count(*) FILTER (WHERE x < 0 OR x >= {TOPIC_MAX}) AS out_of_range
FROM long GROUP BY ALL
"""

D4_POINT_MULTIPLICITY = f"""
WITH {VALID_D4}
SELECT x0, x1, x2, x3, count(*) AS records FROM v4 GROUP BY ALL
"""

D4_SLAB_CELLS = f"""
WITH {VALID_D4}
SELECT x0, x1, x2, x3, CAST(least(7, greatest(0, floor(x0 / 125000))) AS BIGINT) AS cell FROM u4
"""

D4_GRID_CELLS = f"""
WITH {VALID_D4}
SELECT x0, x1, x2, x3,
       CAST(least(3, greatest(0, floor(x0 / 250000))) * 64 + least(3, greatest(0, floor(x1 / 250000))) * 16
          + least(3, greatest(0, floor(x2 / 250000))) * 4 + least(3, greatest(0, floor(x3 / 250000))) AS BIGINT) AS cell
FROM u4
"""

D4_ANGLES = f"""
WITH {VALID_D4}
SELECT x0, x1, x2, x3,
       atan2(sqrt(x1::DOUBLE * x1 + x2::DOUBLE * x2 + x3::DOUBLE * x3), x0::DOUBLE) AS phi0,
       atan2(sqrt(x2::DOUBLE * x2 + x3::DOUBLE * x3), x1::DOUBLE) AS phi1,
       atan2(sqrt(x3::DOUBLE * x3), x2::DOUBLE) AS phi2
FROM u4
"""

_SECTOR = "least({p} - 1, greatest(0, floor({phi} / (pi() / (2 * {p})))))"


def _angle_cell(p: int) -> str:
    phis = ["atan2(sqrt(x1::DOUBLE * x1 + x2::DOUBLE * x2 + x3::DOUBLE * x3), x0::DOUBLE)",
            "atan2(sqrt(x2::DOUBLE * x2 + x3::DOUBLE * x3), x1::DOUBLE)",
            "atan2(sqrt(x3::DOUBLE * x3), x2::DOUBLE)"]
    parts = [f"{_SECTOR.format(p=p, phi=phi)} * {p ** (2 - i)}" for i, phi in enumerate(phis)]
    return "CAST(" + " + ".join(parts) + " AS BIGINT)"


def _grid_cell(p: int) -> str:
    w = 1_000_000 // p
    parts = [f"least({p - 1}, greatest(0, floor(x{i} / {w}))) * {p ** (3 - i)}" for i in range(4)]
    return "CAST(" + " + ".join(parts) + " AS BIGINT)"


def _dim_cell(p: int) -> str:
    return f"CAST(least({p - 1}, greatest(0, floor(x0 / {1_000_000 // p}))) AS BIGINT)"


D4_ANGLE_SECTORS = f"""
WITH {VALID_D4}
SELECT x0, x1, x2, x3, {_angle_cell(2)} AS cell FROM u4
"""

D4_POINTS_OUTSIDE_SHADOWED_BOXES = f"""
WITH {VALID_D4},
boxed AS (
  SELECT x0, x1, x2, x3,
         least(3, greatest(0, floor(x0 / 250000))) AS b0, least(3, greatest(0, floor(x1 / 250000))) AS b1,
         least(3, greatest(0, floor(x2 / 250000))) AS b2, least(3, greatest(0, floor(x3 / 250000))) AS b3
  FROM u4),
boxes AS (SELECT DISTINCT b0, b1, b2, b3 FROM boxed)
SELECT x0, x1, x2, x3, CAST(b0 * 64 + b1 * 16 + b2 * 4 + b3 AS BIGINT) AS cell FROM boxed a
WHERE NOT EXISTS (SELECT 1 FROM boxes o WHERE o.b0 < a.b0 AND o.b1 < a.b1 AND o.b2 < a.b2 AND o.b3 < a.b3)
"""

CELL_LOADS_PER_STRATEGY = f"""
WITH {VALID_D4},
tagged AS (
  SELECT 'dim' AS strategy, {_dim_cell(4)} AS cell, * FROM v4 UNION ALL
  SELECT 'grid', {_grid_cell(4)}, * FROM v4 UNION ALL
  SELECT 'angle', {_angle_cell(4)}, * FROM v4),
{keyed_skyline_of('tagged', ['strategy', 'cell'], X4)},
counts AS (
  SELECT strategy, cell, count(*) AS records, count(DISTINCT (x0, x1, x2, x3)) AS points FROM tagged GROUP BY ALL),
local AS (SELECT strategy, cell, count(*) AS local_skyline FROM ksky GROUP BY ALL)
SELECT strategy, cell, records, points, coalesce(local_skyline, 0) AS local_skyline
FROM counts LEFT JOIN local USING (strategy, cell)
"""

_COMBOS = " UNION ALL\n  ".join(
    f"SELECT '{s}' AS strategy, {p} AS p, {cell} AS cell, x0, x1, x2, x3 FROM u4"
    for s, cellf in (("dim", _dim_cell), ("grid", _grid_cell), ("angle", _angle_cell))
    for p in (2, 4, 8) for cell in [cellf(p)])

STRATEGY_COSTS = f"""
WITH {VALID_D4},
tagged AS (
  {_COMBOS}),
{keyed_skyline_of('tagged', ['strategy', 'p', 'cell'], X4)},
{skyline_of('u4', X4)},
sizes AS (SELECT strategy, p, cell, count(*) AS n FROM tagged GROUP BY ALL),
per AS (SELECT strategy, p, count(*) AS occupied_cells, max(n) AS largest_cell FROM sizes GROUP BY ALL),
cand AS (SELECT strategy, p, count(*) AS merge_candidates FROM ksky GROUP BY ALL)
SELECT strategy, CAST(p AS INTEGER) AS p, occupied_cells, largest_cell, merge_candidates,
       (SELECT count(*) FROM sky) AS skyline_size
FROM per JOIN cand USING (strategy, p)
"""

ANGLE_SECTOR_SKYLINES = f"""
WITH {VALID_D4},
tagged AS (SELECT {_angle_cell(2)} AS cell, x0, x1, x2, x3 FROM u4),
{keyed_skyline_of('tagged', ['cell'], X4)}
SELECT cell, x0, x1, x2, x3 FROM ksky
"""

NEWEST_WEEK_UNDOMINATED_BY_EARLIER = f"""
WITH {VALID_D4},
a AS (SELECT DISTINCT x0, x1, x2, x3 FROM v4 WHERE ingest_ts >= TIMESTAMPTZ '2026-03-23 00:00:00+00'),
bb AS (SELECT * FROM v4 WHERE ingest_ts < TIMESTAMPTZ '2026-03-23 00:00:00+00'),
{skyline_of('bb', X4, 'older')}
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM older b WHERE b.x0 <= a.x0 AND b.x1 <= a.x1 AND b.x2 <= a.x2 AND b.x3 <= a.x3
    AND (b.x0 < a.x0 OR b.x1 < a.x1 OR b.x2 < a.x2 OR b.x3 < a.x3))
"""

D4_SKYLINE = f"""
WITH {VALID_D4},
{skyline_of('u4', X4)}
SELECT x0, x1, x2, x3 FROM sky
"""

D4_SKYLINE_AS_TEXT = f"""
WITH {VALID_D4},
{skyline_of('u4', X4)}
SELECT '[' || x0 || ', ' || x1 || ', ' || x2 || ', ' || x3 || ']' AS line FROM sky
"""

SKYLINE_PER_TOPIC = f"""
WITH {JUDGED_RECORDS},
filled AS (SELECT topic, x0, x1, coalesce(x2, 0) AS x2, coalesce(x3, 0) AS x3 FROM valid),
{keyed_skyline_of('filled', ['topic'], X4)}
SELECT topic, x0, x1,
       CASE WHEN {TOPIC_DIMS} >= 3 THEN x2 END AS x2,
       CASE WHEN {TOPIC_DIMS} >= 4 THEN x3 END AS x3
FROM ksky
"""

D3_SKYLINE_PER_PRODUCER = f"""
WITH {JUDGED_RECORDS},
v3 AS (SELECT msg_key, x0, x1, x2 FROM valid WHERE topic = 'svc.qos.d3' AND msg_key IS NOT NULL),
{keyed_skyline_of('v3', ['msg_key'], X3)}
SELECT msg_key, x0, x1, x2 FROM ksky
"""

D4_SKYLINE_PER_PRODUCER = f"""
WITH {VALID_D4},
k4 AS (SELECT msg_key, x0, x1, x2, x3 FROM v4 WHERE msg_key IS NOT NULL),
{keyed_skyline_of('k4', ['msg_key'], X4)}
SELECT msg_key, x0, x1, x2, x3 FROM ksky
"""

D4_PROGRESSIVE_RECORDS = f"""
WITH {VALID_D4},
early AS MATERIALIZED (
  SELECT * FROM v4 a WHERE NOT EXISTS (
    SELECT 1 FROM v4 b WHERE (b.ingest_ts, b.kafka_partition, b.kafka_offset) < (a.ingest_ts, a.kafka_partition, a.kafka_offset)
      AND b.x0 <= a.x0 AND b.x1 <= a.x1 AND b.x2 <= a.x2 AND b.x3 <= a.x3
      AND (b.x0 < a.x0 OR b.x1 < a.x1 OR b.x2 < a.x2 OR b.x3 < a.x3)))
SELECT kafka_partition, kafka_offset, ingest_ts, x0, x1, x2, x3 FROM early
"""

D4_PROGRESSIVE_RECORDS_PER_PRODUCER = f"""
WITH {VALID_D4},
k4 AS MATERIALIZED (SELECT * FROM v4 WHERE msg_key IS NOT NULL)
SELECT msg_key, kafka_partition, kafka_offset, ingest_ts, x0, x1, x2, x3 FROM k4 a WHERE NOT EXISTS (
  SELECT 1 FROM k4 b WHERE b.msg_key = a.msg_key
    AND (b.ingest_ts, b.kafka_partition, b.kafka_offset) < (a.ingest_ts, a.kafka_partition, a.kafka_offset)
    AND b.x0 <= a.x0 AND b.x1 <= a.x1 AND b.x2 <= a.x2 AND b.x3 <= a.x3
    AND (b.x0 < a.x0 OR b.x1 < a.x1 OR b.x2 < a.x2 OR b.x3 < a.x3))
"""
