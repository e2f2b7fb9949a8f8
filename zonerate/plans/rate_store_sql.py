"""Reference SQL (DuckDB dialect) for the check of the rate store."""

from zonerate.plans.zone_rates_sql import ZONED_POINTS_CTE

RATE_STORE_RECONCILIATION_SQL = "WITH " + ZONED_POINTS_CTE + """,
logged AS (
  SELECT side, zone, computed_at, count_if(is_match) / count(*) AS log_rate
  FROM zoned GROUP BY side, zone, computed_at
),
distinct_docs AS (
  SELECT DISTINCT side, polygon_name AS zone, compute_at AS computed_at, rate, polygon, n_matched, n_pairs
  FROM rate_docs
),
stored AS (
  SELECT side, zone, computed_at,
         CASE WHEN count(n_matched) = count(*) AND count(n_pairs) = count(*) AND sum(n_pairs) > 0
                THEN sum(n_matched) / sum(n_pairs)
              WHEN count(*) = 1 THEN max(rate) END AS stored_rate
  FROM distinct_docs GROUP BY side, zone, computed_at
)
SELECT side, zone, computed_at,
       CASE WHEN s.side IS NULL THEN 'missing' WHEN l.side IS NULL THEN 'surplus'
            WHEN stored_rate IS NULL THEN 'unclear' ELSE 'different' END AS status,
       log_rate, stored_rate
FROM (SELECT *, side AS s_side FROM stored) s FULL JOIN logged l USING (side, zone, computed_at)
WHERE s.s_side IS NULL OR l.log_rate IS NULL OR stored_rate IS NULL OR abs(log_rate - stored_rate) > 1e-9
"""
