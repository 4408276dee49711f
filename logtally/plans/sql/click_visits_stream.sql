WITH c0 AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM click_lines),
c1 AS (SELECT topic, "partition", "offset", string_split(CASE WHEN suffix(v, chr(10)) THEN left(v, length(v) - 1) ELSE v END, chr(9)) AS f FROM c0),
clicks AS (
  SELECT topic, "partition", "offset", TRY_CAST(f[2] AS BIGINT) AS ts_ms, TRY_CAST(f[3] AS BIGINT) AS user_id,
         TRY_CAST(f[4] AS BIGINT) AS page_id, f[5] AS channel, f[6] AS action
  FROM c1
  WHERE len(f) = 6 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
),
steps AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true) AS starts
  FROM clicks WHERE ts_ms BETWEEN -62135596800000 AND 253402300799999
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, topic, "partition", "offset")
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts_ms, topic, "partition", "offset") AS visit FROM steps)
SELECT user_id, CAST(epoch_ms(min(ts_ms)) AS TIMESTAMPTZ) AS visit_start, CAST(epoch_ms(max(ts_ms)) AS TIMESTAMPTZ) AS visit_end,
       count(*) AS clicks, count(DISTINCT page_id) AS pages,
       first(page_id ORDER BY ts_ms, topic, "partition", "offset") AS entry_page,
       first(channel ORDER BY ts_ms, topic, "partition", "offset") AS entry_channel,
       count(*) FILTER (action = 'Register') AS registrations
FROM numbered GROUP BY user_id, visit
