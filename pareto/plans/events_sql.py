"""DuckDB statements stating what the event snapshot queries return."""

from __future__ import annotations

# Events as three-coordinate points with their epoch of eight days.
EVENT_POINTS = """
ev AS MATERIALIZED (
  SELECT event_id AS seq,
         CAST(floor((day(ts) - 1) / 8) + 1 AS BIGINT) AS epoch,
         CAST(round(value * 100) AS BIGINT) AS x0,
         TRY_CAST(regexp_extract(props, '([0-9]+)', 1) AS BIGINT) * 864 AS x1,
         CAST(hour(ts) * 3600 + minute(ts) * 60 AS BIGINT) AS x2
  FROM events),
ev3 AS MATERIALIZED (SELECT * FROM ev WHERE x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL AND epoch IS NOT NULL),
trig AS (SELECT DISTINCT CAST(floor((day(ts) - 1) / 8) + 1 AS BIGINT) AS trigger_id FROM events WHERE ts IS NOT NULL)"""

CUMULATIVE_EVENT_SNAPSHOTS = f"""
WITH {EVENT_POINTS},
u AS MATERIALIZED (SELECT DISTINCT trigger_id, x0, x1, x2 FROM ev3 JOIN trig ON epoch <= trigger_id)
SELECT * FROM u a WHERE NOT EXISTS (
  SELECT 1 FROM u b WHERE b.trigger_id = a.trigger_id AND b.x0 <= a.x0 AND b.x1 <= a.x1 AND b.x2 <= a.x2
    AND (b.x0 < a.x0 OR b.x1 < a.x1 OR b.x2 < a.x2))
"""

PER_EPOCH_EVENT_SNAPSHOTS = f"""
WITH {EVENT_POINTS},
u AS MATERIALIZED (SELECT DISTINCT epoch AS trigger_id, x0, x1, x2 FROM ev3)
SELECT * FROM u a WHERE NOT EXISTS (
  SELECT 1 FROM u b WHERE b.trigger_id = a.trigger_id AND b.x0 <= a.x0 AND b.x1 <= a.x1 AND b.x2 <= a.x2
    AND (b.x0 < a.x0 OR b.x1 < a.x1 OR b.x2 < a.x2))
"""

PROGRESSIVE_EVENTS = f"""
WITH {EVENT_POINTS}
SELECT seq, x0, x1, x2 FROM ev3 a WHERE NOT EXISTS (
  SELECT 1 FROM ev3 b WHERE b.seq < a.seq AND b.x0 <= a.x0 AND b.x1 <= a.x1 AND b.x2 <= a.x2
    AND (b.x0 < a.x0 OR b.x1 < a.x1 OR b.x2 < a.x2))
"""
