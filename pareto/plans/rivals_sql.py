"""DuckDB statements of what the queries about rival offers return."""

from __future__ import annotations

from .offers_sql import ELIGIBLE, M, OFFER_SKYLINE
from .sql_fragments import dom

SKYLINE_IN_SMALL_PIECES = OFFER_SKYLINE

PROVIDER_EXIT_REPLACEMENTS = f"""
WITH {ELIGIBLE}
SELECT min(b.provider_id) AS withdrawn_provider_id, a.offer_id, a.provider_id
FROM elig a JOIN elig b ON {dom('b', 'a', M)}
GROUP BY a.offer_id, a.provider_id
HAVING min(b.provider_id) = max(b.provider_id) AND min(b.provider_id) <> a.provider_id
"""

PRICE_TO_COMPETE = f"""
WITH {ELIGIBLE},
beaten AS (SELECT * FROM elig a WHERE EXISTS (SELECT 1 FROM elig b WHERE {dom('b', 'a', M)}))
SELECT a.offer_id, a.price_micros,
       min(b.price_micros - CASE WHEN (b.latency_ms, b.error_ppm, b.downtime_s) = (a.latency_ms, a.error_ppm, a.downtime_s) THEN 0 ELSE 1 END)
         AS target_price_micros
FROM beaten a JOIN elig b ON b.offer_id <> a.offer_id AND b.latency_ms <= a.latency_ms AND b.error_ppm <= a.error_ppm AND b.downtime_s <= a.downtime_s
GROUP BY a.offer_id, a.price_micros
"""

SKYLINE_CHANGES_DAILY = f"""
WITH {ELIGIBLE},
o AS (SELECT *, CAST(epoch_us(listed_ts) // 86400000000 AS BIGINT) AS day FROM elig),
life AS (
  SELECT a.offer_id, a.latency_ms, a.price_micros, a.error_ppm, a.downtime_s, a.day, min(CASE WHEN b.day IS NOT NULL THEN greatest(a.day, b.day) END) AS beaten
  FROM o a LEFT JOIN o b ON {dom('b', 'a', M)} GROUP BY ALL),
shown AS (SELECT * FROM life WHERE beaten IS NULL OR beaten > day)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS change_date, 'entered' AS change, offer_id, latency_ms, price_micros, error_ppm, downtime_s FROM shown
UNION ALL
SELECT DATE '1970-01-01' + CAST(beaten AS INTEGER), 'left', offer_id, latency_ms, price_micros, error_ppm, downtime_s FROM shown WHERE beaten IS NOT NULL
"""
