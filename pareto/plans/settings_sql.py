"""DuckDB statement stating what settings validation returns."""

from __future__ import annotations

JOB_SETTINGS_CHECKS = """
WITH c AS (
  SELECT *,
    CASE strategy WHEN 'dim' THEN CAST(splits AS DOUBLE)
                  WHEN 'grid' THEN pow(splits, dims)
                  WHEN 'angle' THEN pow(splits, dims - 1) END AS cells_d
  FROM job_settings),
r AS (
  SELECT *,
    CASE WHEN strategy IS NULL OR strategy NOT IN ('dim', 'grid', 'angle') THEN 'strategy'
         WHEN dims IS NULL OR dims < 1 THEN 'dims'
         WHEN workers IS NULL OR workers < 1 THEN 'workers'
         WHEN max_value IS NULL OR max_value < 1 THEN 'max_value'
         WHEN splits IS NULL OR splits < 1 THEN 'splits'
         WHEN cells_d >= 9.2233720368547758e18 THEN 'cells'
         WHEN coalesce(length(input_topic), 0) = 0 OR coalesce(length(output_topic), 0) = 0
              OR coalesce(length(trigger_topic), 0) = 0 THEN 'topics'
    END AS reason
  FROM c)
SELECT setting_id, reason IS NULL AS is_valid, reason,
       CASE WHEN reason IS NULL THEN CAST(cells_d AS BIGINT) END AS cells
FROM r
"""
