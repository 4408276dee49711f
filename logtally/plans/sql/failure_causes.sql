-- States the result by pairing every request with the errors of its app.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS line FROM log_messages),
split AS (
  SELECT topic, "partition", "offset", family, string_split(line, marker) AS p, least_fields, app_at, time_at
  FROM recs, (VALUES ('java_error', '#@#', 5, 2, 4), ('php_error', '#~@~#', 5, 2, 4), ('nginx_access', '#!@!#', 8, 2, 6)) f(family, marker, least_fields, app_at, time_at)
  WHERE contains(line, marker)
),
valid AS (
  SELECT topic, "partition", "offset", family, regexp_replace(p[app_at], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS app_name,
         p[time_at] AS t, string_split(string_split(p[5], chr(10))[1], ':')[1] AS signature, p[8] AS status
  FROM split
  WHERE length(array_to_string(p[least_fields:], '')) > 0 AND length(p[time_at]) > 8 AND (family <> 'nginx_access' OR p[8] <> '')
),
events AS (
  SELECT *, CASE WHEN t LIKE '0000%' THEN NULL
              WHEN regexp_full_match(t, '[0-9]{14}') THEN try_strptime(t, '%Y%m%d%H%M%S')
              WHEN regexp_full_match(t, '[0-9]{17}') THEN try_strptime(t[:14], '%Y%m%d%H%M%S') + to_milliseconds(CAST(t[15:] AS INT))
              WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM valid
),
errors AS (SELECT app_name, signature, ts FROM events WHERE family <> 'nginx_access' AND ts IS NOT NULL),
requests AS (SELECT topic, "partition", "offset", app_name, status LIKE '5%' AS failed, ts FROM events WHERE family = 'nginx_access' AND ts IS NOT NULL),
following AS (
  SELECT DISTINCT e.app_name, e.signature, r.topic, r."partition", r."offset", r.failed
  FROM errors e JOIN requests r ON r.app_name = e.app_name AND r.ts BETWEEN e.ts AND e.ts + INTERVAL 5 MINUTE
),
after AS (SELECT app_name, signature, count(*) FILTER (failed) AS failed_after, count(*) FILTER (NOT failed) AS other_after FROM following GROUP BY ALL),
totals AS (SELECT app_name, count(*) FILTER (failed) AS failed_requests, count(*) FILTER (NOT failed) AS other_requests FROM requests GROUP BY ALL),
kinds AS (SELECT app_name, signature, count(*) AS errors FROM errors GROUP BY ALL)
SELECT app_name, signature, errors, coalesce(failed_after, 0) AS failed_after, coalesce(failed_requests, 0) AS failed_requests,
       coalesce(other_after, 0) AS other_after, coalesce(other_requests, 0) AS other_requests
FROM kinds LEFT JOIN after USING (app_name, signature) LEFT JOIN totals USING (app_name)
