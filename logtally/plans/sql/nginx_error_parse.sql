WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
  FROM log_messages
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
)
SELECT topic, "partition", "offset", app AS server, lookup_key, detail AS level, atdate, reject_reason
FROM p_nginx_error
