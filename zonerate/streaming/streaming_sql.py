"""Reference SQL (DuckDB dialect) for the final results of the streaming
jobs once all input has arrived (with no row behind the lateness allowance).

Each states the batch equivalent of a stream: the same rows, aggregated once.
"""

from zonerate.plans.ingest_sql import DECODE_MATCH_LINES_SQL, _LINES, _grammar
from zonerate.plans.zone_rates_sql import DISTINCT_ENTITY_RATE_SQL, RATE_5MIN_SQL, zoned_points_cte

_PAIR_COLUMNS = ("matching_id, request_id, request_latitude, request_longitude, driver_id, "
                 "driver_latitude, driver_longitude, is_match, computed_at")

STREAM_RATE_5MIN_SQL = """
SELECT side, zone, period_start AS window_start, n_matched, n_pairs, rate FROM (""" + RATE_5MIN_SQL + ")"

STREAM_DISTINCT_ENTITY_RATE_SQL = """
SELECT side, zone, period_start AS window_start, n_matched_entities, n_entities, rate
FROM (""" + DISTINCT_ENTITY_RATE_SQL + ")"

STREAM_DEDUP_TICK_RATES_SQL = "WITH " + zoned_points_cte(
    f"(SELECT DISTINCT {_PAIR_COLUMNS} FROM matchings)") + """
SELECT side, zone, computed_at, count_if(is_match) AS n_matched, count(*) AS n_pairs,
       count_if(is_match) / count(*) AS rate
FROM zoned GROUP BY side, zone, computed_at
"""

MATCH_STREAM_TO_RATES_SQL = "WITH " + zoned_points_cte("(" + DECODE_MATCH_LINES_SQL + ")") + """
SELECT side, zone, computed_at, count_if(is_match) AS n_matched, count(*) AS n_pairs,
       count_if(is_match) / count(*) AS rate
FROM zoned GROUP BY side, zone, computed_at
"""

_FILE_RECORDS = "(WITH " + _LINES + "," + _grammar("lines", "object_key") + """
SELECT f[1] AS matching_id, f[2] AS request_id,
       CAST(trim(f[3]) AS DOUBLE) AS request_latitude, CAST(trim(f[4]) AS DOUBLE) AS request_longitude,
       f[5] AS driver_id, CAST(trim(f[6]) AS DOUBLE) AS driver_latitude,
       CAST(trim(f[7]) AS DOUBLE) AS driver_longitude, lower(f[8]) = 'true' AS is_match,
       CAST(f[9] AS BIGINT) AS computed_at
FROM c WHERE reason IS NULL)"""

NEW_FILES_TO_RATES_5MIN_SQL = "WITH " + zoned_points_cte(_FILE_RECORDS) + """
SELECT side, zone, computed_at - computed_at % 300 AS period_start,
       count_if(is_match) AS n_matched, count(*) AS n_pairs, count_if(is_match) / count(*) AS rate
FROM zoned GROUP BY ALL
"""

STREAM_LATE_ARRIVAL_MONITOR_SQL = """
WITH d AS (
  SELECT date_trunc('minute', received_at) AS minute_start, computed_at,
         (epoch_us(received_at) - computed_at * 1000000) / 1e6 AS delay_s
  FROM matchings
)
SELECT minute_start, count(*) AS rows, count_if(delay_s > 120) AS late_rows,
       max(delay_s) AS max_delay_s, min(computed_at) AS oldest_tick
FROM d GROUP BY minute_start
"""

STREAM_REQUEST_SESSIONS_SQL = """
WITH t AS (
  SELECT request_id, computed_at, count(*) AS n, bool_or(is_match) AS m
  FROM matchings WHERE request_id <> '' GROUP BY request_id, computed_at
),
g AS (
  SELECT *, CASE WHEN computed_at - lag(computed_at) OVER w > 20 OR lag(computed_at) OVER w IS NULL
                 THEN 1 ELSE 0 END AS starts
  FROM t WINDOW w AS (PARTITION BY request_id ORDER BY computed_at)
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY request_id ORDER BY computed_at) AS session FROM g)
SELECT request_id, min(computed_at) AS session_start, max(computed_at) AS session_end,
       count(*) AS ticks, sum(n) AS pairs, bool_or(m) AS matched
FROM s GROUP BY request_id, session
"""

STREAM_RATE_DOCS_UPSERT_SQL = """
WITH d AS (
  SELECT DISTINCT side, polygon_name, compute_at, rate, polygon, n_matched, n_pairs FROM rate_docs
),
g AS (
  SELECT side, polygon_name, compute_at, count(*) AS docs,
         count_if(n_matched IS NULL OR n_pairs IS NULL) AS lacking,
         sum(n_matched) AS m, sum(n_pairs) AS n
  FROM d GROUP BY side, polygon_name, compute_at
)
SELECT side, polygon_name, compute_at, docs,
       CASE WHEN lacking = 0 THEN CAST(m AS BIGINT) END AS n_matched,
       CASE WHEN lacking = 0 THEN CAST(n AS BIGINT) END AS n_pairs,
       CASE WHEN lacking = 0 AND n > 0 THEN m / n END AS rate
FROM g
"""
