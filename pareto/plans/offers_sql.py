"""DuckDB statements stating what the offer-catalog queries return."""

from __future__ import annotations

from .sql_fragments import dom, keyed_skyline_of, skyline_of

M = ["latency_ms", "price_micros", "error_ppm", "downtime_s"]

# Eligible offers once each, and their distinct points.
ELIGIBLE = """
elig AS MATERIALIZED (
  SELECT DISTINCT offer_id, provider_id, region, listed_ts, tags, latency_ms, price_micros, error_ppm, downtime_s
  FROM service_offers
  WHERE latency_ms IS NOT NULL AND price_micros IS NOT NULL AND error_ppm IS NOT NULL AND downtime_s IS NOT NULL)"""

OFFER_SKYLINE = f"""
WITH {ELIGIBLE},
{skyline_of('elig', M)}
SELECT offer_id, latency_ms, price_micros, error_ppm, downtime_s FROM elig SEMI JOIN sky USING ({', '.join(M)})
"""

OFFER_SKYLINE_ROWS = f"""
WITH {ELIGIBLE},
{skyline_of('elig', M)}
SELECT DISTINCT offer_id, latency_ms, price_micros, error_ppm, downtime_s, provider_id, region, plan_name,
       throughput_rps, listed_ts, tags, sla
FROM service_offers SEMI JOIN sky USING ({', '.join(M)})
"""

OFFER_SKYLINE_PER_REGION = f"""
WITH {ELIGIBLE},
r AS (SELECT *, lower(trim(region)) AS nregion FROM elig),
{keyed_skyline_of('r', ['nregion'], M)}
SELECT r.nregion AS region, offer_id, latency_ms, price_micros, error_ppm, downtime_s
FROM r SEMI JOIN ksky ON r.nregion IS NOT DISTINCT FROM ksky.nregion
  AND r.latency_ms = ksky.latency_ms AND r.price_micros = ksky.price_micros
  AND r.error_ppm = ksky.error_ppm AND r.downtime_s = ksky.downtime_s
"""

OFFER_SKYLINE_PER_PROVIDER = f"""
WITH {ELIGIBLE},
{keyed_skyline_of('elig', ['provider_id'], M)}
SELECT provider_id, offer_id, latency_ms, price_micros, error_ppm, downtime_s
FROM elig SEMI JOIN ksky USING (provider_id, {', '.join(M)})
"""

OFFER_SKYLINE_MIXED_DIRECTIONS = """
WITH o AS MATERIALIZED (
  SELECT DISTINCT offer_id, latency_ms, price_micros, throughput_rps FROM service_offers
  WHERE latency_ms IS NOT NULL AND price_micros IS NOT NULL AND throughput_rps IS NOT NULL
    AND NOT isnan(throughput_rps))
SELECT * FROM o a WHERE NOT EXISTS (
  SELECT 1 FROM o b WHERE b.latency_ms <= a.latency_ms AND b.price_micros <= a.price_micros
    AND b.throughput_rps >= a.throughput_rps
    AND (b.latency_ms < a.latency_ms OR b.price_micros < a.price_micros OR b.throughput_rps > a.throughput_rps))
"""

OFFER_SKYLINE_ACTIVE_PROVIDERS = f"""
WITH {ELIGIBLE},
act AS (SELECT elig.* FROM elig JOIN providers p ON p.provider_id = elig.provider_id AND p.active),
{skyline_of('act', M)}
SELECT offer_id, latency_ms, price_micros, error_ppm, downtime_s, p.provider_code, p.display_name
FROM act SEMI JOIN sky USING ({', '.join(M)}) JOIN providers p USING (provider_id)
"""

OFFER_SKYLINE_MEMBERSHIP = f"""
WITH {ELIGIBLE},
{skyline_of('elig', M)},
every AS (SELECT DISTINCT offer_id, latency_ms, price_micros, error_ppm, downtime_s FROM service_offers)
SELECT offer_id,
       CASE WHEN latency_ms IS NULL OR price_micros IS NULL OR error_ppm IS NULL OR downtime_s IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM sky s WHERE s.latency_ms = e.latency_ms AND s.price_micros = e.price_micros
                         AND s.error_ppm = e.error_ppm AND s.downtime_s = e.downtime_s) END AS on_skyline
FROM every e
"""

OFFER_DOMINATOR_WITNESS = f"""
WITH {ELIGIBLE},
{skyline_of('elig', M)},
on_sky AS (SELECT * FROM elig SEMI JOIN sky USING ({', '.join(M)})),
off_sky AS (SELECT * FROM elig ANTI JOIN sky USING ({', '.join(M)}))
SELECT a.offer_id, min(b.offer_id) AS dominated_by
FROM off_sky a JOIN on_sky b ON {dom('b', 'a', M)}
GROUP BY a.offer_id
"""

PROVIDER_SKYLINE_SHARE = f"""
WITH {ELIGIBLE},
{skyline_of('elig', M)},
tagged AS (SELECT provider_id, EXISTS (SELECT 1 FROM sky s WHERE s.latency_ms = e.latency_ms
             AND s.price_micros = e.price_micros AND s.error_ppm = e.error_ppm AND s.downtime_s = e.downtime_s) AS is_on
           FROM elig e)
SELECT provider_id, count(*) AS eligible, count(*) FILTER (WHERE is_on) AS on_skyline,
       count(*) FILTER (WHERE is_on) / count(*) AS share
FROM tagged GROUP BY provider_id
"""

OFFER_SKYLINE_PER_DAY = f"""
WITH {ELIGIBLE},
d AS (SELECT *, CAST(timezone('UTC', listed_ts) AS DATE) AS listed_date FROM elig),
{keyed_skyline_of('d', ['listed_date'], M)}
SELECT listed_date, offer_id, latency_ms, price_micros, error_ppm, downtime_s
FROM d SEMI JOIN ksky USING (listed_date, {', '.join(M)})
"""

OFFER_SKYLINE_AT_WEEK_ENDS = f"""
WITH {ELIGIBLE},
cut AS (SELECT unnest([TIMESTAMPTZ '2026-03-09 00:00:00+00', TIMESTAMPTZ '2026-03-16 00:00:00+00',
                      TIMESTAMPTZ '2026-03-23 00:00:00+00', TIMESTAMPTZ '2026-03-30 00:00:00+00']) AS cutoff),
f AS (SELECT cutoff, elig.* FROM elig JOIN cut ON elig.listed_ts < cut.cutoff),
{keyed_skyline_of('f', ['cutoff'], M)}
SELECT cutoff, offer_id FROM f SEMI JOIN ksky USING (cutoff, {', '.join(M)})
"""

_SUBSPACES = [[m for j, m in enumerate(M) if mask >> (3 - j) & 1] for mask in range(1, 16)]
_SUBSPACE_SELECTS = " UNION ALL\n".join(
    f"SELECT '{'+'.join(sub)}' AS subspace, offer_id FROM elig a WHERE NOT EXISTS ("
    f"SELECT 1 FROM elig b WHERE {dom('b', 'a', sub)})" for sub in _SUBSPACES)

OFFER_SKYCUBE = f"""
WITH {ELIGIBLE}
{_SUBSPACE_SELECTS}
"""

_POINTS = f"""{ELIGIBLE},
pts AS MATERIALIZED (SELECT latency_ms, price_micros, error_ppm, downtime_s, count(*) AS offers FROM elig GROUP BY ALL),
pairs AS MATERIALIZED (
  SELECT a.latency_ms AS al, a.price_micros AS ap, a.error_ppm AS ae, a.downtime_s AS ad,
         b.latency_ms AS bl, b.price_micros AS bp, b.error_ppm AS be, b.downtime_s AS bd
  FROM pts a JOIN pts b ON {dom('b', 'a', M)}),
above AS (SELECT al, ap, ae, ad, count(*) AS n FROM pairs GROUP BY ALL),
below AS (SELECT bl, bp, be, bd, count(*) AS n FROM pairs GROUP BY ALL),
counted AS (
  SELECT p.*, coalesce(above.n, 0) AS dominated_by, coalesce(below.n, 0) AS dominates
  FROM pts p
  LEFT JOIN above ON above.al = p.latency_ms AND above.ap = p.price_micros AND above.ae = p.error_ppm AND above.ad = p.downtime_s
  LEFT JOIN below ON below.bl = p.latency_ms AND below.bp = p.price_micros AND below.be = p.error_ppm AND below.bd = p.downtime_s)"""

OFFER_POINT_DOMINANCE_COUNTS = f"""
WITH {_POINTS}
SELECT latency_ms, price_micros, error_ppm, downtime_s, offers, dominated_by, dominates FROM counted
"""

OFFERS_IN_THREE_SKYBAND = f"""
WITH {_POINTS}
SELECT offer_id, dominated_by AS dominators FROM elig JOIN counted USING ({', '.join(M)}) WHERE dominated_by < 3
"""

TOP_TEN_DOMINATING_POINTS = f"""
WITH {_POINTS},
ranked AS (SELECT *, rank() OVER (ORDER BY dominates DESC) AS rank FROM counted)
SELECT CAST(rank AS INTEGER) AS rank, latency_ms, price_micros, error_ppm, downtime_s, dominates
FROM ranked WHERE rank <= 10
"""

OFFER_SKYLINE_PER_TAG = f"""
WITH {ELIGIBLE},
t AS (SELECT DISTINCT offer_id, latency_ms, price_micros, error_ppm, downtime_s, unnest(tags) AS tag FROM elig),
tt AS (SELECT * FROM t WHERE tag IS NOT NULL),
{keyed_skyline_of('tt', ['tag'], M)}
SELECT tag, offer_id FROM tt SEMI JOIN ksky USING (tag, {', '.join(M)})
"""

MARKETPLACE_SKYLINE_PER_REGION_AND_TAG = f"""
WITH m AS (
  SELECT DISTINCT lower(trim(region)) AS region, offer_id, latency_ms, price_micros, error_ppm, downtime_s, unnest(tags) AS tag
  FROM marketplace_offers
  WHERE latency_ms IS NOT NULL AND price_micros IS NOT NULL AND error_ppm IS NOT NULL AND downtime_s IS NOT NULL),
t AS (SELECT * FROM m WHERE tag IS NOT NULL),
{keyed_skyline_of('t', ['region', 'tag'], M)}
SELECT t.region, t.tag, offer_id, latency_ms, price_micros, error_ppm, downtime_s
FROM t SEMI JOIN ksky ON t.region IS NOT DISTINCT FROM ksky.region AND t.tag = ksky.tag
  AND t.latency_ms = ksky.latency_ms AND t.price_micros = ksky.price_micros
  AND t.error_ppm = ksky.error_ppm AND t.downtime_s = ksky.downtime_s
"""

ELIGIBLE_OFFER_POINTS = f"""
WITH {ELIGIBLE}
SELECT offer_id, CAST(latency_ms AS BIGINT) AS latency_ms, price_micros, CAST(error_ppm AS BIGINT) AS error_ppm,
       CAST(downtime_s AS BIGINT) AS downtime_s FROM elig
"""

OFFER_SKYLINE_PER_REGION_IDS = f"""
WITH {ELIGIBLE},
r AS (SELECT *, lower(trim(region)) AS nregion FROM elig),
{keyed_skyline_of('r', ['nregion'], M)}
SELECT r.nregion AS region, offer_id
FROM r SEMI JOIN ksky ON r.nregion IS NOT DISTINCT FROM ksky.nregion
  AND r.latency_ms = ksky.latency_ms AND r.price_micros = ksky.price_micros
  AND r.error_ppm = ksky.error_ppm AND r.downtime_s = ksky.downtime_s
"""
