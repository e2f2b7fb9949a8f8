"""Reference SQL (DuckDB dialect) for the zone and rate jobs.

Each constant states, as plain SQL over the stored tables registered as
views under their own names, what the job of the same name returns. The
tests run these in DuckDB and compare with the Spark jobs. Containment is
spelled out edge by edge with the same arithmetic as the Spark expression,
so both engines decide every point identically.
"""

# Valid zones and their edges, then every request and driver point of
# ``source`` (a table or a parenthesised query with the pair-log columns)
# with one row per covering zone (boundary included).
_ZONED_POINTS = r"""
zl AS (
  SELECT wkt, zone,
         regexp_matches(wkt, '(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*$') AS one_ring,
         regexp_extract(wkt, '(?i)^\s*POLYGON\s*\(\s*\(([^()]*)\)\s*\)\s*$', 1) AS body
  FROM zone_polygons
),
zp AS (
  SELECT zone,
    list_transform(string_split(body, ','), lambda p: {{
      'x': TRY_CAST(regexp_extract(p, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s+([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 1) AS DOUBLE),
      'y': TRY_CAST(regexp_extract(p, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s+([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$', 2) AS DOUBLE)}}) AS ring,
    list_bool_and(list_transform(string_split(body, ','), lambda p: regexp_matches(p,
      '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s+([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$'))) AS ok
  FROM zl
  WHERE one_ring AND zone IS NOT NULL AND zone <> ''
),
zc AS (
  SELECT DISTINCT zone, ring FROM zp
  WHERE ok AND len(ring) >= 4
    AND ring[1].x = ring[len(ring)].x AND ring[1].y = ring[len(ring)].y
),
zedge AS (
  SELECT zone, ring, i,
         ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2,
         ring[1].x AS x0, ring[1].y AS y0
  FROM (SELECT zone, ring, unnest(range(1, len(ring))) AS i FROM zc)
),
zarea AS (
  SELECT zone, ring
  FROM zedge
  GROUP BY zone, ring
  HAVING sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) <> 0
),
zv AS (
  SELECT zone, ring FROM zarea
  WHERE zone IN (SELECT zone FROM zarea GROUP BY zone HAVING count(*) = 1)
),
edges AS (
  SELECT e.zone, e.x1, e.y1, e.x2, e.y2 FROM zedge e JOIN zv USING (zone, ring)
),
pts AS (
  SELECT row_number() OVER () AS pid, * FROM (
    SELECT 'request' AS side, request_id AS entity_id, request_longitude AS x,
           request_latitude AS y, is_match, computed_at FROM {source}
    UNION ALL
    SELECT 'driver', driver_id, driver_longitude, driver_latitude, is_match, computed_at
    FROM {source})
),
hits AS (
  SELECT p.pid, e.zone,
    bool_or((e.x2 - e.x1) * (p.y - e.y1) = (e.y2 - e.y1) * (p.x - e.x1)
            AND p.x >= least(e.x1, e.x2) AND p.x <= greatest(e.x1, e.x2)
            AND p.y >= least(e.y1, e.y2) AND p.y <= greatest(e.y1, e.y2)) AS on_edge,
    sum(CASE WHEN (e.y1 <= p.y AND p.y < e.y2 AND (e.x2 - e.x1) * (p.y - e.y1) > (e.y2 - e.y1) * (p.x - e.x1))
               OR (e.y2 <= p.y AND p.y < e.y1 AND (e.x2 - e.x1) * (p.y - e.y1) < (e.y2 - e.y1) * (p.x - e.x1))
             THEN 1 ELSE 0 END) AS crossings
  FROM pts p JOIN edges e ON p.x IS NOT NULL AND p.y IS NOT NULL
  GROUP BY p.pid, e.zone
),
zoned AS (
  SELECT p.*, h.zone FROM pts p JOIN hits h USING (pid)
  WHERE h.on_edge OR h.crossings % 2 = 1
)
"""


def zoned_points_cte(source: str = "matchings") -> str:
    """The zoned-points CTE over any source of pair rows."""
    return _ZONED_POINTS.format(source=source)


ZONED_POINTS_CTE = zoned_points_cte()

REQUEST_MATCH_RATE_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT zone, computed_at, count_if(is_match) AS n_matched, count(*) AS n_pairs,
       count_if(is_match) / count(*) AS rate
FROM zoned WHERE side = 'request' GROUP BY zone, computed_at
"""

DRIVER_MATCH_RATE_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT zone, computed_at, count_if(is_match) AS n_matched, count(*) AS n_pairs,
       count_if(is_match) / count(*) AS rate
FROM zoned WHERE side = 'driver' GROUP BY zone, computed_at
"""

TICK_RATES_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT side, zone, computed_at, count_if(is_match) AS n_matched, count(*) AS n_pairs,
       count_if(is_match) / count(*) AS rate
FROM zoned GROUP BY side, zone, computed_at
"""

ZONE_JOIN_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT side, entity_id, x, y, is_match, computed_at, zone FROM zoned
"""

RATE_5MIN_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT side, zone, computed_at - (computed_at % 300) AS period_start,
       count_if(is_match) AS n_matched, count(*) AS n_pairs, count_if(is_match) / count(*) AS rate
FROM zoned GROUP BY ALL
"""

ZONE_COVERAGE_SUMMARY_SQL = "WITH " + ZONED_POINTS_CTE + """,
per_point AS (
  SELECT p.pid, p.side, p.x, p.y, count(z.zone) AS n
  FROM pts p LEFT JOIN zoned z USING (pid) GROUP BY p.pid, p.side, p.x, p.y
)
SELECT side, count(*) AS points,
       count_if(x IS NULL OR y IS NULL) AS null_points,
       count_if(x IS NOT NULL AND y IS NOT NULL AND n = 0) AS no_zone,
       count_if(x IS NOT NULL AND y IS NOT NULL AND n = 1) AS one_zone,
       count_if(x IS NOT NULL AND y IS NOT NULL AND n >= 2) AS multi_zone
FROM per_point GROUP BY side
"""

BORDER_POINTS_SQL = "WITH " + ZONED_POINTS_CTE + """,
per_point AS (
  SELECT pid, side, x, y, list_sort(list(zone)) AS zones FROM zoned GROUP BY pid, side, x, y
)
SELECT side, x, y, any_value(zones) AS zones, CAST(len(any_value(zones)) AS INTEGER) AS n_zones,
       count(*) AS rows
FROM per_point WHERE len(zones) >= 2 GROUP BY side, x, y
"""

HOURLY_RATE_ROLLUP_SQL = "WITH " + ZONED_POINTS_CTE + """,
h AS (SELECT side, computed_at - (computed_at % 3600) AS hour_start, zone, is_match FROM zoned)
SELECT side, hour_start, zone, count_if(is_match) AS n_matched, count(*) AS n_pairs,
       count_if(is_match) / count(*) AS rate
FROM h GROUP BY side, hour_start, zone
UNION ALL
SELECT side, hour_start, NULL, count_if(is_match), count(*), count_if(is_match) / count(*)
FROM h GROUP BY side, hour_start
"""

NIGHT_RATE_SERIES_SQL = "WITH " + ZONED_POINTS_CTE + """,
r AS (
  SELECT side, zone, computed_at - (computed_at % 300) AS period_start,
         count(*) AS n, count_if(is_match) / count(*) AS rate
  FROM zoned WHERE computed_at >= 1773435600 AND computed_at < 1773464400 GROUP BY ALL
)
SELECT zone, period_start,
       coalesce(max(n) FILTER (WHERE side = 'request'), 0) AS request_pairs,
       max(rate) FILTER (WHERE side = 'request') AS request_rate,
       coalesce(max(n) FILTER (WHERE side = 'driver'), 0) AS driver_pairs,
       max(rate) FILTER (WHERE side = 'driver') AS driver_rate
FROM r GROUP BY zone, period_start
"""

TOP_ZONES_BY_REQUEST_RATE_SQL = "WITH " + ZONED_POINTS_CTE + """,
r AS (
  SELECT computed_at - (computed_at % 3600) AS hour_start, zone,
         count_if(is_match) / count(*) AS rate, count(*) AS n_pairs
  FROM zoned WHERE side = 'request' GROUP BY ALL HAVING count(*) >= 30
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start
            ORDER BY rate DESC, n_pairs DESC, zone COLLATE "C" ASC) AS rank FROM r
)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, zone, rate, n_pairs FROM k WHERE rank <= 3
"""

RATE_CHANGE_ALERTS_SQL = "WITH " + ZONED_POINTS_CTE + """,
r AS (
  SELECT side, zone, computed_at - (computed_at % 300) AS period_start,
         count_if(is_match) / count(*) AS rate, count(*) AS n_pairs
  FROM zoned GROUP BY ALL
)
SELECT c.side, c.zone, c.period_start, p.rate AS prev_rate, c.rate, c.n_pairs
FROM r c JOIN r p ON p.side = c.side AND p.zone = c.zone AND p.period_start = c.period_start - 300
WHERE c.n_pairs >= 50 AND p.n_pairs >= 50 AND p.rate > 0 AND c.rate < p.rate / 2
"""

SUPPLY_DEMAND_BY_ZONE_5MIN_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT zone, computed_at - (computed_at % 300) AS period_start,
       count(DISTINCT entity_id) FILTER (WHERE side = 'request') AS requests,
       count(DISTINCT entity_id) FILTER (WHERE side = 'driver') AS drivers,
       CASE WHEN count(DISTINCT entity_id) FILTER (WHERE side = 'request') > 0
            THEN count(DISTINCT entity_id) FILTER (WHERE side = 'driver')
                 / count(DISTINCT entity_id) FILTER (WHERE side = 'request') END AS drivers_per_request
FROM zoned GROUP BY ALL
"""

DISTINCT_ENTITY_RATE_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT side, zone, computed_at - (computed_at % 300) AS period_start,
       count(DISTINCT entity_id) FILTER (WHERE is_match) AS n_matched_entities,
       count(DISTINCT entity_id) AS n_entities,
       count(DISTINCT entity_id) FILTER (WHERE is_match) / count(DISTINCT entity_id) AS rate
FROM zoned GROUP BY ALL
"""

MATCH_DISTANCE_BY_ZONE_HOUR_SQL = "WITH " + ZONED_POINTS_CTE + """,
m AS (
  SELECT row_number() OVER () AS mid, * FROM matchings
  WHERE is_match AND request_longitude IS NOT NULL AND request_latitude IS NOT NULL
    AND driver_longitude IS NOT NULL AND driver_latitude IS NOT NULL
),
mz AS (
  SELECT m.*, e.zone,
    bool_or((e.x2 - e.x1) * (m.request_latitude - e.y1) = (e.y2 - e.y1) * (m.request_longitude - e.x1)
            AND m.request_longitude >= least(e.x1, e.x2) AND m.request_longitude <= greatest(e.x1, e.x2)
            AND m.request_latitude >= least(e.y1, e.y2) AND m.request_latitude <= greatest(e.y1, e.y2)) AS on_edge,
    sum(CASE WHEN (e.y1 <= m.request_latitude AND m.request_latitude < e.y2
                   AND (e.x2 - e.x1) * (m.request_latitude - e.y1) > (e.y2 - e.y1) * (m.request_longitude - e.x1))
               OR (e.y2 <= m.request_latitude AND m.request_latitude < e.y1
                   AND (e.x2 - e.x1) * (m.request_latitude - e.y1) < (e.y2 - e.y1) * (m.request_longitude - e.x1))
             THEN 1 ELSE 0 END) AS crossings
  FROM m JOIN edges e ON TRUE
  GROUP BY ALL
),
d AS (
  SELECT zone, computed_at - (computed_at % 3600) AS hour_start,
         sqrt((request_longitude - driver_longitude) * (request_longitude - driver_longitude)
              + (request_latitude - driver_latitude) * (request_latitude - driver_latitude)) AS distance
  FROM mz WHERE on_edge OR crossings % 2 = 1
)
SELECT zone, hour_start, count(*) AS matches, avg(distance) AS mean_distance,
       max(distance) AS max_distance
FROM d GROUP BY zone, hour_start
"""

LOAD_ZONE_POLYGONS_SQL = "WITH " + ZONED_POINTS_CTE + """
SELECT zone, CAST(len(ring) - 1 AS INTEGER) AS n_vertices,
       list_min(list_transform(ring, lambda p: p.x)) AS min_x,
       list_max(list_transform(ring, lambda p: p.x)) AS max_x,
       list_min(list_transform(ring, lambda p: p.y)) AS min_y,
       list_max(list_transform(ring, lambda p: p.y)) AS max_y
FROM zv
"""

MATCH_POINTS_SQL = """
SELECT 'request' AS side, request_id AS entity_id, request_longitude AS x, request_latitude AS y,
       is_match, computed_at FROM matchings
UNION ALL
SELECT 'driver', driver_id, driver_longitude, driver_latitude, is_match, computed_at FROM matchings
"""

RATES_WITH_GEOMETRY_SQL = "WITH " + ZONED_POINTS_CTE + """,
r AS (
  SELECT side, zone, computed_at, count_if(is_match) / count(*) AS rate
  FROM zoned GROUP BY side, zone, computed_at
)
SELECT r.side, r.zone, r.computed_at, r.rate, list_transform(zv.ring, lambda p: [p.x, p.y]) AS ring
FROM r JOIN zv USING (zone)
"""

# Both ids are the row's number, so that a pair's two points find each other.
ZONE_TO_ZONE_MATCHES_SQL = """WITH numbered AS MATERIALIZED (
  SELECT * REPLACE (n AS request_id, n AS driver_id)
  FROM (SELECT *, row_number() OVER () AS n FROM matchings)
),
""" + zoned_points_cte("numbered") + """
SELECT d.zone AS driver_zone, r.zone AS request_zone, count_if(d.is_match) AS n_matched,
       count(*) AS n_pairs, count_if(d.is_match) / count(*) AS rate
FROM zoned d JOIN zoned r ON d.entity_id = r.entity_id AND d.side = 'driver' AND r.side = 'request'
GROUP BY d.zone, r.zone
"""
