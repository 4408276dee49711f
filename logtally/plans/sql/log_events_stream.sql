WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line FROM log_messages),
split AS (
  SELECT recs.*, f.*, string_split(line, marker) AS p
  FROM recs, (VALUES ('java_error', '#@#', 5, 2, 4), ('php_error', '#~@~#', 5, 2, 4), ('nginx_error', '#~#', 6, 6, 2),
                     ('nginx_access', '#!@!#', 8, 2, 6)) f(family, marker, least_fields, app_field, time_field)
  WHERE contains(line, marker)
),
valid AS (
  SELECT *, p[time_field] AS t, family = 'nginx_access' AS request FROM split
  WHERE length(array_to_string(p[least_fields:], '')) > 0 AND length(p[time_field]) > 8 AND (family <> 'nginx_access' OR p[8] <> '')
)
SELECT topic, "partition", "offset", family,
       CAST(CASE WHEN t LIKE '0000%' THEN NULL
            WHEN regexp_full_match(t, '[0-9]{14}') THEN try_strptime(t, '%Y%m%d%H%M%S')
            WHEN regexp_full_match(t, '[0-9]{17}') THEN try_strptime(t[:14], '%Y%m%d%H%M%S') + to_milliseconds(CAST(t[15:] AS INT))
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
       END AS TIMESTAMPTZ) AS event_time,
       "timestamp" AS arrived_at, p[1] AS host, p[app_field] AS app_name,
       CASE WHEN family = 'java_error' THEN p[app_field] ELSE regexp_replace(p[app_field], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS lookup_key,
       CASE WHEN NOT request THEN p[3] END AS level, CASE WHEN NOT request THEN p[5] END AS message,
       CASE WHEN request THEN p[3] END AS client, CASE WHEN request THEN p[4] END AS "method",
       CASE WHEN request THEN p[5] END AS path, CASE WHEN request THEN p[8] END AS status,
       CASE WHEN request AND regexp_full_match(p[7], '[0-9]{1,18}') THEN CAST(p[7] AS BIGINT) END AS bytes
FROM valid
