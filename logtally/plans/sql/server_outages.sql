-- A run of down moments lies between the same two moments at which the server was up.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", string_split(decode(value), '#!@!#') AS p FROM log_messages WHERE contains(decode(value), '#!@!#')),
valid AS (
  SELECT regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS server, p[6] AS t, p[8] AS status
  FROM recs WHERE length(array_to_string(p[8:], '')) > 0 AND p[8] <> '' AND length(p[6]) > 8
),
requests AS (
  SELECT server, status LIKE '5%' AS failed,
         CASE WHEN t LIKE '0000%' THEN NULL
              WHEN regexp_full_match(t, '[0-9]{14}') THEN try_strptime(t, '%Y%m%d%H%M%S')
              WHEN regexp_full_match(t, '[0-9]{17}') THEN try_strptime(t[:14], '%Y%m%d%H%M%S') + to_milliseconds(CAST(t[15:] AS INT))
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM valid
),
moments AS (SELECT server, ts, bool_and(failed) AS down, count(*) AS n FROM requests WHERE ts IS NOT NULL GROUP BY server, ts),
marked AS (
  SELECT *, max(CASE WHEN NOT down THEN ts END) OVER (PARTITION BY server ORDER BY ts) AS up_before,
         min(CASE WHEN NOT down THEN ts END) OVER (PARTITION BY server ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS up_after
  FROM moments
)
SELECT server, CAST(min(ts) AS TIMESTAMPTZ) AS down_from, CAST(max(ts) AS TIMESTAMPTZ) AS last_failure,
       CAST(up_after AS TIMESTAMPTZ) AS recovered_at, CAST(sum(n) AS BIGINT) AS failed_requests
FROM marked WHERE down GROUP BY server, up_before, up_after HAVING sum(n) >= 2
