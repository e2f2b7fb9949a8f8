"""Reference SQL (DuckDB dialect) for the rate-document jobs, with the
parameters the jobs use by default."""

SCAN_RATES_SQL = """
SELECT doc_id, polygon_name, compute_at, rate, n_matched, n_pairs
FROM rate_docs WHERE side = 'driver'
"""

RATES_AS_OF_SQL = """
SELECT doc_id, side, polygon_name, compute_at, rate
FROM rate_docs WHERE compute_at <= 1773446403
"""

LATEST_P_RATES_SQL = """
WITH r AS (
  SELECT side, polygon_name, row_number() OVER (
           PARTITION BY side, polygon_name ORDER BY compute_at DESC, doc_id ASC) AS rank,
         doc_id, compute_at, rate
  FROM rate_docs
)
SELECT side, polygon_name, CAST(rank AS INTEGER) AS rank, doc_id, compute_at, rate
FROM r WHERE rank <= 5
"""

RATE_DOC_CONFLICTS_SQL = """
WITH d AS (
  SELECT side, polygon_name, compute_at, rate, polygon, n_matched, n_pairs, count(*) AS copies
  FROM rate_docs GROUP BY ALL
),
g AS (
  SELECT side, polygon_name, compute_at, sum(copies) AS docs, count(*) AS distinct_docs,
         min(rate) AS min_rate, max(rate) AS max_rate,
         bool_and(n_matched IS NOT NULL AND n_pairs IS NOT NULL) AS counted,
         sum(n_matched) AS m, sum(n_pairs) AS n
  FROM d GROUP BY side, polygon_name, compute_at
)
SELECT side, polygon_name, compute_at, CAST(docs AS BIGINT) AS docs, distinct_docs,
       CAST(docs - distinct_docs AS BIGINT) AS replays, min_rate, max_rate, counted,
       CASE WHEN counted AND n > 0 THEN m / n END AS merged_rate
FROM g WHERE docs >= 2
"""
