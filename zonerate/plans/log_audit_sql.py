"""Reference SQL (DuckDB dialect) for the pair-log audit jobs.

Each constant states what the job of the same name returns, over the
stored tables registered as views under their own names.
"""

TICK_SUMMARY_SQL = """
SELECT matching_id, min(computed_at) AS min_computed_at, max(computed_at) AS max_computed_at,
       count(*) AS pairs, count(DISTINCT request_id) AS requests,
       count(DISTINCT driver_id) AS drivers, count_if(is_match) AS matched_rows,
       count(DISTINCT request_id) FILTER (WHERE is_match) AS matched_requests
FROM matchings GROUP BY matching_id
"""

REQUEST_OUTCOMES_SQL = """
SELECT request_id, min(computed_at) AS first_seen, max(computed_at) AS last_seen,
       count(DISTINCT computed_at) AS ticks_seen, count(*) AS pairs, bool_or(is_match) AS matched,
       min(computed_at) FILTER (WHERE is_match) AS first_match_at,
       min(computed_at) FILTER (WHERE is_match) - min(computed_at) AS wait_s
FROM matchings WHERE request_id <> '' GROUP BY request_id
"""

REQUEST_WAIT_BY_HOUR_SQL = """
WITH r AS (""" + REQUEST_OUTCOMES_SQL + """)
SELECT first_seen - first_seen % 3600 AS hour_start, count(*) AS requests,
       count_if(matched) AS matched_requests, count_if(NOT matched) AS unmatched_requests,
       avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM r GROUP BY ALL
"""

# A position as text, nulls included, for distinct counts over coordinates.
_POSITION = ("coalesce(CAST({a} AS VARCHAR), 'null') || '|' || coalesce(CAST({b} AS VARCHAR), 'null')")

DRIVER_ACTIVITY_SQL = """
WITH t AS (
  SELECT driver_id, computed_at, count(*) AS n, count_if(is_match) AS m,
         count(DISTINCT """ + _POSITION.format(a="driver_longitude", b="driver_latitude") + """) AS pos
  FROM matchings GROUP BY ALL
)
SELECT driver_id, sum(n) AS pairs, count(*) AS ticks_seen, sum(m) AS matched_rows,
       min(computed_at) AS first_seen, max(computed_at) AS last_seen, max(pos) AS max_positions
FROM t GROUP BY driver_id
"""

MATCH_CONFLICTS_SQL = """
WITH m AS (
  SELECT DISTINCT matching_id, request_id, request_latitude, request_longitude, driver_id,
         driver_latitude, driver_longitude, is_match, computed_at
  FROM matchings WHERE is_match
),
s AS (
  SELECT 'request' AS side, request_id AS entity_id, driver_id AS partner, computed_at FROM m
  UNION ALL
  SELECT 'driver', driver_id, request_id, computed_at FROM m
)
SELECT side, entity_id, computed_at, count(*) AS n_matches, count(DISTINCT partner) AS partners
FROM s GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_PAIR_ROWS_SQL = """
SELECT matching_id, request_id, request_latitude, request_longitude, driver_id, driver_latitude,
       driver_longitude, is_match, computed_at, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM matchings GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_PAIR_POSITIONS_SQL = """
SELECT matching_id, request_id, driver_id, count(*) AS rows,
       count(DISTINCT """ + _POSITION.format(a="request_latitude", b="request_longitude") + """ || '|' ||
             """ + _POSITION.format(a="driver_latitude", b="driver_longitude") + """) AS positions,
       count_if(is_match) AS matched_rows
FROM matchings GROUP BY ALL
HAVING count(DISTINCT """ + _POSITION.format(a="request_latitude", b="request_longitude") + """ || '|' ||
             """ + _POSITION.format(a="driver_latitude", b="driver_longitude") + """) >= 2
"""

LATE_ROWS_BY_PERIOD_SQL = """
WITH d AS (
  SELECT computed_at - computed_at % 300 AS period_start,
         (epoch_us(received_at) - computed_at * 1000000) / 1e6 AS delay_s
  FROM matchings
)
SELECT period_start, count(*) AS rows, count_if(delay_s > 120) AS late_rows,
       max(delay_s) AS max_delay_s, count_if(delay_s > 120) / count(*) AS late_share
FROM d GROUP BY period_start
"""

ENGINE_TICK_GAPS_SQL = """
WITH b AS (SELECT min(computed_at) AS t0 FROM matchings),
t AS (
  SELECT DISTINCT computed_at AS c FROM matchings, b WHERE (computed_at - t0) % 10 = 0
),
g AS (SELECT c, lag(c) OVER (ORDER BY c) AS p FROM t)
SELECT p + 10 AS gap_start, c - 10 AS gap_end, (c - p) // 10 - 1 AS missing_ticks
FROM g WHERE c - p > 10
"""
