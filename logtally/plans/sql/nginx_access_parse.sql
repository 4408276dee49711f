WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
  FROM log_messages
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
)
SELECT topic, "partition", "offset", app AS server, lookup_key, detail AS status_class, atdate, reject_reason
FROM p_nginx_access
