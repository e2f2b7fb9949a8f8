"""Reference SQL (DuckDB dialect) for the topic and bucket line jobs.

The match line grammar is spelled out once (``_GRAMMAR``) over a table
``l(…, value)`` and reused by each query.
"""

_DECIMAL = r"^\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"


def _grammar(source: str, keep: str) -> str:
    """Split fields ``f`` and the first failing ``reason`` for each line."""
    return f"""
s AS (
  SELECT {keep}, value,
         CASE WHEN value IS NULL THEN NULL
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM {source}
),
c AS (
  SELECT *,
    CASE
      WHEN f IS NULL OR len(f) <> 9 THEN 'field_count'
      WHEN NOT (regexp_matches(f[3], '{_DECIMAL}') AND regexp_matches(f[4], '{_DECIMAL}')
                AND regexp_matches(f[6], '{_DECIMAL}') AND regexp_matches(f[7], '{_DECIMAL}'))
        THEN 'bad_number'
      WHEN lower(f[8]) NOT IN ('true', 'false') THEN 'bad_flag'
      WHEN NOT regexp_matches(f[9], '^[+-]?\\d+$') OR TRY_CAST(f[9] AS BIGINT) IS NULL THEN 'bad_time'
    END AS reason
  FROM s
)"""


DECODE_MATCH_LINES_SQL = "WITH " + _grammar("match_messages", "message_id") + """
SELECT message_id, f[1] AS matching_id, f[2] AS request_id,
       CAST(trim(f[3]) AS DOUBLE) AS request_latitude, CAST(trim(f[4]) AS DOUBLE) AS request_longitude,
       f[5] AS driver_id, CAST(trim(f[6]) AS DOUBLE) AS driver_latitude,
       CAST(trim(f[7]) AS DOUBLE) AS driver_longitude, lower(f[8]) = 'true' AS is_match,
       CAST(f[9] AS BIGINT) AS computed_at
FROM c WHERE reason IS NULL
"""

REJECT_MALFORMED_LINES_SQL = "WITH " + _grammar("match_messages", "message_id") + """
SELECT message_id, value, reason FROM c WHERE reason IS NOT NULL
"""

DEDUPE_MATCH_MESSAGES_SQL = """
WITH r AS (
  SELECT value, message_id, published_at,
         row_number() OVER (PARTITION BY value ORDER BY published_at, message_id) AS k,
         count(*) OVER (PARTITION BY value) AS copies
  FROM match_messages
)
SELECT value, copies, message_id AS first_message_id, published_at AS first_published_at
FROM r WHERE k = 1
"""

_LINES = r"""
o AS (SELECT object_key, last_modified, body FROM match_files WHERE suffix(object_key, '.csv')),
b AS (
  SELECT object_key, last_modified,
         CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(regexp_replace(body, '\n$', ''), chr(10)) END AS ls
  FROM o
),
lines AS (
  SELECT object_key, last_modified, CAST(i AS BIGINT) AS line_no,
         regexp_replace(ls[i], '\r$', '') AS value
  FROM (SELECT *, unnest(range(1, len(ls) + 1)) AS i FROM b)
)"""

SCAN_FIRST_N_FILES_SQL = "WITH " + _LINES + """,
chosen AS (SELECT object_key FROM o ORDER BY object_key LIMIT 5)
SELECT object_key, line_no, value FROM lines WHERE object_key IN (SELECT object_key FROM chosen)
"""

INGEST_MATCH_FILES_TO_TOPIC_SQL = "WITH " + _LINES + """
SELECT object_key, line_no, value FROM lines
"""

MATCH_FILE_AUDIT_SQL = "WITH " + _LINES + "," + _grammar("lines", "object_key, last_modified") + """,
per AS (
  SELECT object_key, count(*) AS lines, count_if(reason IS NULL) AS valid_lines,
         min(TRY_CAST(f[9] AS BIGINT)) FILTER (WHERE reason IS NULL) AS first_tick,
         max(TRY_CAST(f[9] AS BIGINT)) FILTER (WHERE reason IS NULL) AS last_tick
  FROM c GROUP BY object_key
)
SELECT o.object_key, o.last_modified, coalesce(lines, 0) AS lines,
       coalesce(valid_lines, 0) AS valid_lines, coalesce(lines, 0) - coalesce(valid_lines, 0) AS invalid_lines,
       first_tick, last_tick
FROM o LEFT JOIN per USING (object_key)
"""
