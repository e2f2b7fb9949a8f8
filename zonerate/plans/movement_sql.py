"""Reference SQL (DuckDB dialect) for the flows of drivers between zones."""

from __future__ import annotations

from zonerate.plans.zone_rates_sql import zoned_points_cte

# Each step is a row with the pair log's columns: its first position as the
# driver's, its second as the request's, and the row's number as both ids.
DRIVER_ZONE_FLOWS_SQL = """WITH seen AS (
  SELECT driver_id, computed_at, min(driver_longitude) AS x, min(driver_latitude) AS y, bool_or(is_match) AS trip
  FROM matchings
  WHERE driver_id <> '' AND driver_longitude IS NOT NULL AND driver_latitude IS NOT NULL
  GROUP BY driver_id, computed_at
  HAVING count(DISTINCT (driver_longitude, driver_latitude)) = 1
),
following AS (
  SELECT *, lead(x) OVER w AS next_x, lead(y) OVER w AS next_y, lead(computed_at) OVER w AS next_at
  FROM seen WINDOW w AS (PARTITION BY driver_id ORDER BY computed_at)
),
steps AS MATERIALIZED (
  SELECT row_number() OVER () AS request_id, row_number() OVER () AS driver_id, x AS driver_longitude, y AS driver_latitude,
         next_x AS request_longitude, next_y AS request_latitude, trip AS is_match, computed_at, next_at
  FROM following WHERE next_at IS NOT NULL
),
""" + zoned_points_cte("steps") + """
SELECT s.computed_at - (s.computed_at % 3600 + 3600) % 3600 AS hour_start, a.zone AS from_zone, b.zone AS to_zone,
       count(*) AS steps, count_if(s.is_match) AS trips, avg(s.next_at - s.computed_at) FILTER (s.is_match) AS mean_trip_s
FROM steps s
JOIN zoned a ON a.entity_id = s.driver_id AND a.side = 'driver'
JOIN zoned b ON b.entity_id = s.driver_id AND b.side = 'request'
GROUP BY ALL
"""
