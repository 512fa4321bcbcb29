"""DuckDB statements stating what snapshot requests return."""

from __future__ import annotations

from .sql_fragments import JUDGED_RECORDS, VALID_D4, X4, dom

# Distinct points with first arrival, reduced to those no earlier-or-equal
# point dominates (only they can ever be on a snapshot), and the requests.
_SNAPSHOT_BASE = f"""{VALID_D4},
first AS MATERIALIZED (SELECT x0, x1, x2, x3, min(ingest_ts) AS t FROM v4 GROUP BY ALL),
cand AS MATERIALIZED (
  SELECT * FROM first a WHERE NOT EXISTS (SELECT 1 FROM first b WHERE b.t <= a.t AND {dom('b', 'a', X4)})),
req AS MATERIALIZED (
  SELECT DISTINCT kafka_partition AS request_partition, kafka_offset AS request_offset, ingest_ts AS request_ts
  FROM snapshot_requests WHERE topic = 'svc.qos.d4.snap'),
seen AS MATERIALIZED (SELECT req.*, cand.x0, cand.x1, cand.x2, cand.x3, cand.t FROM req JOIN cand ON cand.t <= req.request_ts),
snap AS MATERIALIZED (
  SELECT * FROM seen a WHERE NOT EXISTS (
    SELECT 1 FROM cand b WHERE b.t <= a.request_ts AND {dom('b', 'a', X4)}))"""

CUMULATIVE_REQUEST_SNAPSHOTS = f"""
WITH {_SNAPSHOT_BASE}
SELECT request_partition, request_offset, request_ts, x0, x1, x2, x3 FROM snap
"""

PUBLISHED_SNAPSHOT_RECORDS = f"""
WITH {_SNAPSHOT_BASE}
SELECT request_partition || ':' || request_offset AS msg_key,
       '[' || x0 || ', ' || x1 || ', ' || x2 || ', ' || x3 || ']' AS value FROM snap
"""

SNAPSHOT_POINT_LIFETIMES = f"""
WITH {_SNAPSHOT_BASE}
SELECT x0, x1, x2, x3, min(request_ts) AS first_seen_ts, max(request_ts) AS last_seen_ts, count(*) AS snapshots
FROM snap GROUP BY ALL
"""

SNAPSHOT_CHANGES = f"""
WITH {_SNAPSHOT_BASE},
ordered AS (
  SELECT *, lag(request_partition) OVER w AS prev_partition, lag(request_offset) OVER w AS prev_offset
  FROM req WINDOW w AS (ORDER BY request_ts, request_partition, request_offset)),
cur AS (SELECT o.*, s.x0, s.x1, s.x2, s.x3 FROM ordered o JOIN snap s USING (request_partition, request_offset)),
prev AS (SELECT o.*, s.x0, s.x1, s.x2, s.x3 FROM ordered o
         JOIN snap s ON s.request_partition = o.prev_partition AND s.request_offset = o.prev_offset)
SELECT request_partition, request_offset, 'added' AS change, x0, x1, x2, x3 FROM (
  SELECT request_partition, request_offset, x0, x1, x2, x3 FROM cur
  EXCEPT SELECT request_partition, request_offset, x0, x1, x2, x3 FROM prev)
UNION ALL
SELECT request_partition, request_offset, 'removed', x0, x1, x2, x3 FROM (
  SELECT request_partition, request_offset, x0, x1, x2, x3 FROM prev
  EXCEPT SELECT request_partition, request_offset, x0, x1, x2, x3 FROM cur)
"""

SNAPSHOT_CORRECTIONS = f"""
WITH {_SNAPSHOT_BASE},
sound AS MATERIALIZED (SELECT * FROM first WHERE least(x0, x1, x2, x3) >= 0 AND greatest(x0, x1, x2, x3) < 1000000),
sound_cand AS MATERIALIZED (
  SELECT * FROM sound a WHERE NOT EXISTS (SELECT 1 FROM sound b WHERE b.t <= a.t AND {dom('b', 'a', X4)})),
published AS MATERIALIZED (SELECT request_partition, request_offset, x0, x1, x2, x3 FROM snap),
corrected AS MATERIALIZED (
  SELECT request_partition, request_offset, x0, x1, x2, x3 FROM req JOIN sound_cand a ON a.t <= req.request_ts
  WHERE NOT EXISTS (SELECT 1 FROM sound_cand b WHERE b.t <= req.request_ts AND {dom('b', 'a', X4)}))
SELECT request_partition, request_offset, 'removed' AS change, x0, x1, x2, x3 FROM (SELECT * FROM published EXCEPT SELECT * FROM corrected)
UNION ALL
SELECT request_partition, request_offset, 'added', x0, x1, x2, x3 FROM (SELECT * FROM corrected EXCEPT SELECT * FROM published)
"""

PER_EPOCH_REQUEST_SNAPSHOTS = f"""
WITH {VALID_D4},
req AS MATERIALIZED (
  SELECT DISTINCT kafka_partition AS request_partition, kafka_offset AS request_offset, ingest_ts AS request_ts
  FROM snapshot_requests WHERE topic = 'svc.qos.d4.snap'),
bounds AS (
  SELECT *, lag(request_ts) OVER (ORDER BY request_ts, request_partition, request_offset) AS prev_ts FROM req),
ep AS MATERIALIZED (
  SELECT DISTINCT b.request_partition, b.request_offset, b.request_ts, v.x0, v.x1, v.x2, v.x3
  FROM bounds b JOIN v4 v ON v.ingest_ts <= b.request_ts AND (b.prev_ts IS NULL OR v.ingest_ts > b.prev_ts))
SELECT * FROM ep a WHERE NOT EXISTS (
  SELECT 1 FROM ep b WHERE b.request_partition = a.request_partition AND b.request_offset = a.request_offset
    AND {dom('b', 'a', X4)})
"""

_SNAPSHOTS_OF_TOPICS = f"""{JUDGED_RECORDS},
pts AS (SELECT topic, x0, x1, coalesce(x2, 0) AS x2, coalesce(x3, 0) AS x3, ingest_ts FROM valid),
first AS MATERIALIZED (SELECT topic, x0, x1, x2, x3, min(ingest_ts) AS t FROM pts GROUP BY ALL),
cand AS MATERIALIZED (
  SELECT * FROM first a WHERE NOT EXISTS (
    SELECT 1 FROM first b WHERE b.topic = a.topic AND b.t <= a.t AND {dom('b', 'a', X4)})),
req AS MATERIALIZED (
  SELECT DISTINCT replace(topic, '.snap', '') AS topic, kafka_partition AS request_partition,
         kafka_offset AS request_offset, ingest_ts AS request_ts
  FROM snapshot_requests WHERE topic IN ('svc.qos.d4.snap', 'svc.qos.d3.snap', 'svc.qos.d2.snap')),
seen AS MATERIALIZED (
  SELECT req.*, cand.x0, cand.x1, cand.x2, cand.x3 FROM req JOIN cand ON cand.topic = req.topic AND cand.t <= req.request_ts),
snap AS MATERIALIZED (
  SELECT * FROM seen a WHERE NOT EXISTS (
    SELECT 1 FROM cand b WHERE b.topic = a.topic AND b.t <= a.request_ts AND {dom('b', 'a', X4)}))"""

CUMULATIVE_SNAPSHOTS_ALL_TOPICS = f"""
WITH {_SNAPSHOTS_OF_TOPICS}
SELECT topic, request_partition, request_offset, x0, x1,
       CASE WHEN topic <> 'svc.qos.d2' THEN x2 END AS x2,
       CASE WHEN topic = 'svc.qos.d4' THEN x3 END AS x3
FROM snap
"""

_OF_REQUEST = "x.topic = r.topic AND x.request_partition = r.request_partition AND x.request_offset = r.request_offset"

FRONTIER_GROWTH_PER_REQUEST = f"""
WITH {_SNAPSHOTS_OF_TOPICS},
ordered AS (
  SELECT *, lag(request_partition) OVER w AS prev_partition, lag(request_offset) OVER w AS prev_offset
  FROM req WINDOW w AS (PARTITION BY topic ORDER BY request_ts, request_partition, request_offset)),
cur AS MATERIALIZED (SELECT topic, request_partition, request_offset, x0, x1, x2, x3 FROM snap),
prev AS MATERIALIZED (
  SELECT o.topic, o.request_partition, o.request_offset, s.x0, s.x1, s.x2, s.x3 FROM ordered o
  JOIN snap s ON s.topic = o.topic AND s.request_partition = o.prev_partition AND s.request_offset = o.prev_offset),
entered AS MATERIALIZED (SELECT * FROM cur EXCEPT SELECT * FROM prev),
gone AS MATERIALIZED (SELECT * FROM prev EXCEPT SELECT * FROM cur)
SELECT topic, request_partition, request_offset, request_ts,
       (SELECT count(*) FROM valid v WHERE v.topic = r.topic AND v.ingest_ts <= r.request_ts) AS points_seen,
       (SELECT count(*) FROM cur x WHERE {_OF_REQUEST}) AS frontier_size,
       (SELECT count(*) FROM entered x WHERE {_OF_REQUEST}) AS points_entered,
       (SELECT count(*) FROM gone x WHERE {_OF_REQUEST}) AS points_left
FROM req r
"""
