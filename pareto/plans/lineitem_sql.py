"""DuckDB statements stating what the line-item skylines return."""

from __future__ import annotations

from .sql_fragments import X4, keyed_skyline_of, skyline_of

# Line items as four smaller-is-better axes: price, missing quantity,
# missing discount and tax.
TRADEOFF_POINTS = """
li4 AS (
  SELECT l_returnflag AS grp,
         CAST(floor(l_extendedprice / 10.5) AS BIGINT)        AS x0,
         CAST((50 - l_quantity) * 200 AS BIGINT)              AS x1,
         CAST((10 - round(l_discount * 100)) * 999 AS BIGINT) AS x2,
         CAST(round(l_tax * 100) * 1249 AS BIGINT)            AS x3
  FROM lineitem
  WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL)"""

LINEITEM_TRADEOFF_SKYLINE = f"""
WITH {TRADEOFF_POINTS},
{skyline_of('li4', X4)}
SELECT x0, x1, x2, x3 FROM sky
"""

LINEITEM_TRADEOFF_SKYLINE_PER_FLAG = f"""
WITH {TRADEOFF_POINTS},
{keyed_skyline_of('li4', ['grp'], X4)}
SELECT grp, x0, x1, x2, x3 FROM ksky
"""

LINEITEM_TRADEOFF_SKYLINE_PER_SUPPLIER = f"""
WITH items AS (
  SELECT l_suppkey, l_extendedprice AS x0, -l_quantity AS x1, -l_discount AS x2, l_tax AS x3 FROM lineitem
  WHERE NOT isnan(l_extendedprice) AND NOT isnan(l_quantity) AND NOT isnan(l_discount) AND NOT isnan(l_tax)),
{keyed_skyline_of('items', ['l_suppkey'], X4)}
SELECT l_suppkey, s_name, x0 AS l_extendedprice, -x1 AS l_quantity, -x2 AS l_discount, x3 AS l_tax
FROM ksky LEFT JOIN (SELECT DISTINCT s_suppkey, s_name FROM supplier) ON s_suppkey = l_suppkey
"""

LINEITEM_ANTICORRELATED_SKYLINE = """
WITH anti2 AS (
  SELECT DISTINCT CAST(floor(l_extendedprice / 10.5) AS BIGINT) AS x0,
         CAST(9999 - floor(l_extendedprice / 10.5) + l_quantity AS BIGINT) AS x1
  FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL),
best AS (SELECT x0, min(x1) AS x1 FROM anti2 GROUP BY x0)
SELECT x0, x1 FROM best a
WHERE x1 < coalesce((SELECT min(b.x1) FROM best b WHERE b.x0 < a.x0), 9223372036854775807)
"""
