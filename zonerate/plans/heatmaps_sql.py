"""Reference SQL (DuckDB dialect) for the grid heat-map jobs (cell size 0.05)."""

_POINTS = """
WITH p AS (
  SELECT 'request' AS side, request_longitude AS x, request_latitude AS y, is_match, computed_at
  FROM matchings
  UNION ALL
  SELECT 'driver', driver_longitude, driver_latitude, is_match, computed_at FROM matchings
),
q AS (SELECT *, computed_at - computed_at % 300 AS period_start FROM p
      WHERE x IS NOT NULL AND y IS NOT NULL)
"""

SQUARE_GRID_RATE_SQL = _POINTS + """
SELECT side, CAST(floor(x / 0.05) AS BIGINT) AS cell_x, CAST(floor(y / 0.05) AS BIGINT) AS cell_y,
       period_start, count_if(is_match) AS n_matched, count(*) AS n_pairs,
       count_if(is_match) / count(*) AS rate
FROM q GROUP BY ALL
"""

HEX_GRID_RATE_SQL = _POINTS + """,
f AS (
  SELECT *, (sqrt(3.0) / 3.0 * x - y / 3.0) / 0.05 AS fq, (2.0 / 3.0 * y) / 0.05 AS fr FROM q
),
r AS (
  SELECT *, -fq - fr AS fs, floor(fq + 0.5) AS rq, floor(fr + 0.5) AS rr,
         floor(-fq - fr + 0.5) AS rs FROM f
),
c AS (
  SELECT *,
    CASE WHEN abs(rq - fq) > abs(rr - fr) AND abs(rq - fq) > abs(rs - fs) THEN -rr - rs
         ELSE rq END AS cq,
    CASE WHEN abs(rq - fq) > abs(rr - fr) AND abs(rq - fq) > abs(rs - fs) THEN rr
         WHEN abs(rr - fr) > abs(rs - fs) THEN -rq - rs
         ELSE rr END AS cr
  FROM r
)
SELECT side, CAST(cq AS BIGINT) AS q, CAST(cr AS BIGINT) AS r, period_start,
       count_if(is_match) AS n_matched, count(*) AS n_pairs, count_if(is_match) / count(*) AS rate
FROM c GROUP BY ALL
"""
