WITH c0 AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM click_lines),
c1 AS (SELECT topic, "partition", "offset", string_split(CASE WHEN suffix(v, chr(10)) THEN left(v, length(v) - 1) ELSE v END, chr(9)) AS f FROM c0),
clicks AS (
  SELECT topic, "partition", "offset",
         CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) AS event_date,
         TRY_CAST(f[2] AS BIGINT) AS ts_ms,
         CASE WHEN f[3] = 'null' THEN NULL ELSE TRY_CAST(f[3] AS BIGINT) END AS user_id,
         TRY_CAST(f[4] AS BIGINT) AS page_id, f[5] AS channel, f[6] AS action
  FROM c1
  WHERE len(f) = 6 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND (f[3] = 'null' OR regexp_full_match(f[3], '-?[0-9]+'))
    AND regexp_full_match(f[4], '-?[0-9]+')
)
, d AS (SELECT *, CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS ts_date FROM clicks)
SELECT topic, "partition", "offset", event_date, ts_date, CAST(date_diff('day', event_date, ts_date) AS INTEGER) AS days_behind
FROM d WHERE event_date <> ts_date
