"""Expected answers for the app-log queries, written as DuckDB SQL.

They restate the judging rules with a different engine and JSON parser
(DuckDB's JSON functions and RE2 regular expressions) over the ``app_log``
table, so the Spark plans can be checked against an independent
implementation. DuckDB's validator accepts a few non-standard forms (NaN,
Infinity, trailing commas) that strict JSON refuses; the log tables do not
use them.
"""

from __future__ import annotations

# Shared prefix: one judged row per distinct seq.
JUDGED_LINES_SQL = r"""
WITH lines AS (
  SELECT DISTINCT seq, line FROM app_log
),
env AS (
  SELECT seq, line, NULLIF(regexp_extract(line, '(?s)\{".*"\}', 0), '') AS envelope
  FROM lines
),
dec AS (
  SELECT *, COALESCE(json_valid(envelope), false) AS env_ok FROM env
),
ev AS (
  SELECT *,
    CASE WHEN env_ok AND json_type(envelope, '$.device_id') = 'VARCHAR'
         THEN json_extract_string(envelope, '$.device_id') END AS device_id,
    CASE WHEN NOT env_ok THEN NULL
         WHEN json_type(envelope, '$.events') IS NULL OR json_type(envelope, '$.events') = 'NULL' THEN 'absent'
         WHEN json_type(envelope, '$.events') = 'VARCHAR' THEN 'string'
         WHEN json_type(envelope, '$.events') = 'ARRAY' THEN 'array'
         ELSE 'other' END AS events_kind
  FROM dec
),
arr AS (
  SELECT *,
    CASE WHEN events_kind = 'array' THEN json_extract(envelope, '$.events')
         WHEN events_kind = 'string'
              AND json_valid(json_extract_string(envelope, '$.events'))
              AND json_type(try_cast(json_extract_string(envelope, '$.events') AS JSON)) = 'ARRAY'
         THEN try_cast(json_extract_string(envelope, '$.events') AS JSON) END AS events_json
  FROM ev
),
elems AS (
  SELECT *, json_extract(events_json, '$[*]') AS elements FROM arr
),
addr AS (
  SELECT *,
    list_transform(
      list_filter(elements, lambda e: json_type(e) = 'OBJECT'
                              AND json_type(e, '$.segmentation') = 'OBJECT'
                              AND json_type(e, '$.segmentation.address') IS NOT NULL),
      lambda e: CASE WHEN json_type(e, '$.segmentation.address') = 'VARCHAR'
                THEN json_extract_string(e, '$.segmentation.address') END) AS addresses
  FROM elems
),
loc AS (
  SELECT *,
    len(addresses) AS n_address,
    addresses[1] AS address,
    list_filter(addresses, lambda a: a IS NOT NULL
                 AND regexp_matches(a, '(?s)province\s*:(.*)city\s*:(.*?)\n'))[1] AS loc_addr
  FROM addr
),
parts AS (
  SELECT *,
    CASE WHEN loc_addr IS NOT NULL THEN regexp_replace(
      regexp_extract(loc_addr, '(?s)province\s*:(.*)city\s*:(.*?)\n', 1),
      '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g') END AS province,
    CASE WHEN loc_addr IS NOT NULL
         THEN regexp_extract(loc_addr, '(?s)province\s*:(.*)city\s*:(.*?)\n', 2) END AS city
  FROM loc
),
judged AS (
  SELECT *,
    CASE WHEN envelope IS NULL THEN 'no_envelope'
         WHEN NOT env_ok THEN 'bad_envelope'
         WHEN events_kind = 'absent' THEN 'no_events'
         WHEN events_json IS NULL THEN 'bad_events'
         WHEN n_address = 0 THEN 'no_address'
         WHEN loc_addr IS NULL THEN 'bad_address'
         WHEN province = '' OR city = '' THEN 'incomplete_location'
         WHEN device_id IS NULL THEN 'no_device' END AS reason
  FROM parts
)
"""

LOG_EXTRACT_JSON_SQL = JUDGED_LINES_SQL + "SELECT seq, envelope FROM judged"

LOG_DECODE_ENVELOPE_SQL = (
    JUDGED_LINES_SQL + "SELECT seq, device_id, events_kind FROM judged WHERE env_ok"
)

LOG_FIRST_ADDRESS_SQL = JUDGED_LINES_SQL + "SELECT seq, address FROM judged WHERE n_address > 0"

LOG_HAS_ADDRESS_SQL = JUDGED_LINES_SQL + "SELECT seq, line FROM judged WHERE n_address > 0"

LOG_LOCATIONS_SQL = (
    JUDGED_LINES_SQL
    + "SELECT seq, device_id, province, city FROM judged WHERE loc_addr IS NOT NULL"
)

LOG_HAS_LOCATION_SQL = JUDGED_LINES_SQL + "SELECT seq, line FROM judged WHERE loc_addr IS NOT NULL"

LOG_COMPLETE_LOCATION_SQL = (
    JUDGED_LINES_SQL
    + "SELECT seq, device_id, province, city FROM judged "
    + "WHERE loc_addr IS NOT NULL AND province <> '' AND city <> ''"
)

LOG_REJECTS_SQL = (
    JUDGED_LINES_SQL + "SELECT seq, line, reason FROM judged WHERE reason IS NOT NULL"
)

LOG_REJECT_SUMMARY_SQL = (
    JUDGED_LINES_SQL
    + """
, outcomes(outcome) AS (
  VALUES ('no_envelope'), ('bad_envelope'), ('no_events'), ('bad_events'), ('no_address'),
         ('bad_address'), ('incomplete_location'), ('no_device'), ('accepted')
)
SELECT o.outcome, COALESCE(c.lines, 0)::BIGINT AS lines
FROM outcomes o
LEFT JOIN (SELECT COALESCE(reason, 'accepted') AS outcome, count(*) AS lines
           FROM judged GROUP BY 1) c USING (outcome)
"""
)

DEVICE_FIRST_SEEN_SQL = (
    JUDGED_LINES_SQL
    + """
SELECT device_id, min(seq) AS seq, arg_min(province, seq) AS province, arg_min(city, seq) AS city
FROM judged WHERE reason IS NULL GROUP BY device_id
"""
)

_FIRST_SEEN_CTE = (
    JUDGED_LINES_SQL
    + """
, first_seen AS (
  SELECT device_id, min(seq) AS seq, arg_min(city, seq) AS city
  FROM judged WHERE reason IS NULL GROUP BY device_id
)
"""
)

CITY_DEVICE_COUNTS_SQL = (
    _FIRST_SEEN_CTE + "SELECT city, count(*)::BIGINT AS devices FROM first_seen GROUP BY city"
)

CITY_LEADERBOARD_SQL = (
    _FIRST_SEEN_CTE
    + """
SELECT (row_number() OVER (ORDER BY devices DESC, city COLLATE "binary"))::INTEGER AS position,
       city, devices
FROM (SELECT city, count(*)::BIGINT AS devices FROM first_seen GROUP BY city)
"""
)

CITY_RUNNING_COUNT_SQL = (
    _FIRST_SEEN_CTE
    + """
SELECT device_id, seq, city,
       (row_number() OVER (PARTITION BY city ORDER BY seq))::BIGINT AS running
FROM first_seen
"""
)

STREAM_DEVICE_FIRST_SEEN_SQL = (
    JUDGED_LINES_SQL
    + """
SELECT device_id, min(seq) AS seq, arg_min(line, seq) AS line, arg_min(province, seq) AS province,
       arg_min(city, seq) AS city
FROM judged WHERE reason IS NULL GROUP BY device_id
"""
)

# Exact distinct devices per city over complete locations (the estimate must lie within 10 %).
DISTINCT_DEVICES_LOCATED_SQL = (
    JUDGED_LINES_SQL
    + """
SELECT city, count(DISTINCT device_id)::BIGINT AS devices
FROM judged WHERE loc_addr IS NOT NULL AND province <> '' AND city <> '' AND device_id IS NOT NULL
GROUP BY city
"""
)

CITY_FIRST_SEEN_HOURLY_SQL = (
    JUDGED_LINES_SQL.replace("SELECT DISTINCT seq, line FROM app_log", "SELECT DISTINCT seq, line, logged_at FROM app_log")
    .replace("SELECT seq, line, NULLIF(", "SELECT seq, line, logged_at, NULLIF(")
    + """
, first AS (
  SELECT device_id, arg_min(city, seq) AS city, arg_min(logged_at, seq) AS logged_at
  FROM judged WHERE reason IS NULL GROUP BY device_id
)
SELECT city, make_timestamp((epoch_us(logged_at) // 3600000000) * 3600000000) AS hour,
       count(*)::BIGINT AS devices
FROM first GROUP BY 1, 2
"""
)

LOG_LATE_LINES_SQL = """
WITH d AS (SELECT DISTINCT seq, logged_at FROM app_log),
b AS (
  SELECT seq, logged_at,
         max(logged_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM d
)
SELECT seq, logged_at, latest_before,
       (epoch_us(latest_before) - epoch_us(logged_at)) / 1e6 AS lag_seconds
FROM b WHERE logged_at < latest_before
"""

# Cities without white space at both ends; each line's predecessor by time, then seq.
CITY_MOVES_SQL = JUDGED_LINES_SQL + r"""
, positions AS (
  SELECT j.device_id, j.seq, t.logged_at, regexp_replace(j.city,
      '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
      '', 'g') AS city
  FROM judged j JOIN (SELECT DISTINCT seq, logged_at FROM app_log) t USING (seq) WHERE reason IS NULL
),
moved AS (
  SELECT device_id, city AS to_city, lag(city) OVER (PARTITION BY device_id ORDER BY logged_at, seq) AS from_city
  FROM positions WHERE city <> ''
)
SELECT from_city, to_city, count(*)::BIGINT AS moves, count(DISTINCT device_id)::BIGINT AS devices
FROM moved WHERE from_city <> to_city GROUP BY ALL
"""

DEVICE_RETENTION_SQL = JUDGED_LINES_SQL + """
, active AS (
  SELECT DISTINCT device_id, logged_at::DATE AS day FROM judged JOIN app_log USING (seq) WHERE device_id IS NOT NULL
),
cohorts AS (SELECT device_id, min(day) AS cohort FROM active GROUP BY ALL),
counts AS (
  SELECT cohort, (day - cohort)::INTEGER AS day_number, count(*)::BIGINT AS devices
  FROM active JOIN cohorts USING (device_id) GROUP BY ALL
)
SELECT *, devices / max(devices) OVER (PARTITION BY cohort) AS share FROM counts
"""

LOG_EVENT_TABLE_SQL = JUDGED_LINES_SQL + """
, each_event AS (
  SELECT seq, device_id, unnest(elements) AS e, generate_subscripts(elements, 1) - 1 AS pos FROM loc
)
SELECT seq, pos::INTEGER AS pos, device_id, day,
  CASE WHEN json_type(e, '$.key') = 'VARCHAR' THEN e->>'$.key' END AS event_key,
  CASE WHEN json_type(e, '$.count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e->>'$.count' AS BIGINT) END AS n,
  CASE WHEN json_type(e, '$.sum') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e->>'$.sum' AS DOUBLE) END AS total,
  CASE WHEN json_type(e, '$.segmentation') = 'OBJECT' AND json_type(e, '$.segmentation.address') = 'VARCHAR'
       THEN e->>'$.segmentation.address' END AS address
FROM each_event JOIN (SELECT DISTINCT seq, logged_at::DATE AS day FROM app_log) USING (seq)
WHERE json_type(e) = 'OBJECT'
"""
