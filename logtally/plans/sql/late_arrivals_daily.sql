WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
  FROM log_messages
),
s_java_error AS (
  SELECT topic, "partition", "offset", "timestamp", line, string_split(line, '#@#') AS p
  FROM recs WHERE contains(line, '#@#')
),
n_java_error AS (SELECT *, CASE WHEN line = '' THEN 1 ELSE coalesce(len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1, 0) END AS nf FROM s_java_error),
p_java_error AS (
  SELECT topic, "partition", "offset", "timestamp", line, 'java_error' AS family,
         CASE WHEN nf >= 5 THEN p[2] END AS app,
         CASE WHEN nf >= 5 THEN p[2] END AS lookup_key,
         CAST(NULL AS VARCHAR) AS detail,
         CASE WHEN (CASE WHEN nf < 5 THEN 'too_few_fields' WHEN length(p[4]) <= 8 THEN 'short_time' END) IS NULL THEN substr(p[4], 1, 8) END AS atdate,
         CASE WHEN nf < 5 THEN 'too_few_fields' WHEN length(p[4]) <= 8 THEN 'short_time' END AS reject_reason
  FROM n_java_error
),
s_php_error AS (
  SELECT topic, "partition", "offset", "timestamp", line, string_split(line, '#~@~#') AS p
  FROM recs WHERE contains(line, '#~@~#')
),
n_php_error AS (SELECT *, CASE WHEN line = '' THEN 1 ELSE coalesce(len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1, 0) END AS nf FROM s_php_error),
p_php_error AS (
  SELECT topic, "partition", "offset", "timestamp", line, 'php_error' AS family,
         CASE WHEN nf >= 5 THEN p[2] END AS app,
         CASE WHEN nf >= 5 THEN regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS lookup_key,
         CAST(NULL AS VARCHAR) AS detail,
         CASE WHEN (CASE WHEN nf < 5 THEN 'too_few_fields' WHEN length(p[4]) <= 8 THEN 'short_time' END) IS NULL THEN substr(p[4], 1, 8) END AS atdate,
         CASE WHEN nf < 5 THEN 'too_few_fields' WHEN length(p[4]) <= 8 THEN 'short_time' END AS reject_reason
  FROM n_php_error
),
s_nginx_error AS (
  SELECT topic, "partition", "offset", "timestamp", line, string_split(line, '#~#') AS p
  FROM recs WHERE contains(line, '#~#')
),
n_nginx_error AS (SELECT *, CASE WHEN line = '' THEN 1 ELSE coalesce(len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1, 0) END AS nf FROM s_nginx_error),
p_nginx_error AS (
  SELECT topic, "partition", "offset", "timestamp", line, 'nginx_error' AS family,
         CASE WHEN nf >= 6 THEN p[6] END AS app,
         CASE WHEN nf >= 6 THEN regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS lookup_key,
         CASE WHEN nf >= 6 THEN p[3] END AS detail,
         CASE WHEN (CASE WHEN nf < 6 THEN 'too_few_fields' WHEN length(p[2]) <= 8 THEN 'short_time' END) IS NULL THEN substr(p[2], 1, 8) END AS atdate,
         CASE WHEN nf < 6 THEN 'too_few_fields' WHEN length(p[2]) <= 8 THEN 'short_time' END AS reject_reason
  FROM n_nginx_error
),
s_nginx_access AS (
  SELECT topic, "partition", "offset", "timestamp", line, string_split(line, '#!@!#') AS p
  FROM recs WHERE contains(line, '#!@!#')
),
n_nginx_access AS (SELECT *, CASE WHEN line = '' THEN 1 ELSE coalesce(len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1, 0) END AS nf FROM s_nginx_access),
p_nginx_access AS (
  SELECT topic, "partition", "offset", "timestamp", line, 'nginx_access' AS family,
         CASE WHEN nf >= 8 THEN p[2] END AS app,
         CASE WHEN nf >= 8 THEN regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS lookup_key,
         CASE WHEN nf >= 8 AND p[8] <> '' THEN substr(p[8], 1, 1) || '00' END AS detail,
         CASE WHEN (CASE WHEN nf < 8 THEN 'too_few_fields' WHEN p[8] = '' THEN 'empty_status' WHEN length(p[6]) <= 8 THEN 'short_time' END) IS NULL THEN substr(p[6], 1, 8) END AS atdate,
         CASE WHEN nf < 8 THEN 'too_few_fields' WHEN p[8] = '' THEN 'empty_status' WHEN length(p[6]) <= 8 THEN 'short_time' END AS reject_reason
  FROM n_nginx_access
),
valid AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", family, app, lookup_key, atdate FROM p_java_error WHERE reject_reason IS NULL UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp", family, app, lookup_key, atdate FROM p_php_error WHERE reject_reason IS NULL UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp", family, app, lookup_key, atdate FROM p_nginx_error WHERE reject_reason IS NULL UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp", family, app, lookup_key, atdate FROM p_nginx_access WHERE reject_reason IS NULL)
, dated AS (
  SELECT family, atdate, CAST(try_strptime(atdate, '%Y%m%d') AS DATE) AS day,
         CAST(timezone('UTC', "timestamp") AS DATE) AS arrival
  FROM valid WHERE regexp_full_match(atdate, '[0-9]{8}')
)
SELECT family, atdate, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE arrival > day) AS BIGINT) AS late_lines,
       CAST(coalesce(max(date_diff('day', day, arrival)) FILTER (WHERE arrival > day), 0) AS INTEGER) AS max_days_late
FROM dated WHERE day IS NOT NULL GROUP BY family, atdate
