WITH pos AS (SELECT topic, "partition", max(next_offset) AS next_offset FROM consumer_offsets WHERE group_id = 'log-rollup' GROUP BY topic, "partition"),
recs AS (
  SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp", decode(r.value) AS line
  FROM log_messages r LEFT JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
  WHERE p.next_offset IS NULL OR p.next_offset < 0 OR r."offset" >= p.next_offset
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
lk_s AS (SELECT line_no, line, string_split(line, ':') AS p FROM app_mapping_lines),
lk_n AS (SELECT *, CASE WHEN line = '' THEN 1 ELSE coalesce(len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1, 0) END AS nparts FROM lk_s),
lookup AS (
  SELECT p[1] AS app_key, arg_max(p[2], line_no) AS mapping, max(line_no) AS line_no
  FROM lk_n WHERE nparts = 2 GROUP BY p[1]
),
h_s AS (SELECT app_key, mapping, string_split(mapping, '=') AS m FROM lookup),
h_n AS (SELECT *, CASE WHEN mapping = '' THEN 1 ELSE coalesce(len(m) - list_position(list_transform(list_reverse(m), lambda x: x <> ''), true) + 1, 0) END AS nm FROM h_s),
hier AS (
  SELECT app_key, mapping,
         CASE WHEN nm = 2 THEN m[1] END AS system_name,
         CASE WHEN nm = 2 THEN m[2] END AS group_name
  FROM h_n
),
c_java_error AS (
  SELECT 'java_error' AS family, v.atdate, CAST(NULL AS VARCHAR) AS collation_sum_name, CASE WHEN h.group_name IS NOT NULL THEN h.group_name WHEN h.app_key IS NOT NULL THEN h.mapping ELSE v.app END AS collation_name,
         v.app AS app_name, v.detail, CAST(count(*) AS BIGINT) AS log_count
  FROM (SELECT DISTINCT topic, "partition", "offset", app, lookup_key, detail, atdate
        FROM p_java_error WHERE reject_reason IS NULL) v
  LEFT JOIN hier h ON v.lookup_key = h.app_key
  GROUP BY ALL
),
c_php_error AS (
  SELECT 'php_error' AS family, v.atdate, CAST(NULL AS VARCHAR) AS collation_sum_name, CASE WHEN h.group_name IS NOT NULL THEN h.group_name WHEN h.app_key IS NOT NULL THEN h.mapping ELSE v.app END AS collation_name,
         v.app AS app_name, v.detail, CAST(count(*) AS BIGINT) AS log_count
  FROM (SELECT DISTINCT topic, "partition", "offset", app, lookup_key, detail, atdate
        FROM p_php_error WHERE reject_reason IS NULL) v
  LEFT JOIN hier h ON v.lookup_key = h.app_key
  GROUP BY ALL
),
c_nginx_error AS (
  SELECT 'nginx_error' AS family, v.atdate, CASE WHEN h.group_name IS NOT NULL THEN h.group_name ELSE v.app END AS collation_sum_name, CASE WHEN h.group_name IS NOT NULL THEN h.system_name ELSE v.app END AS collation_name,
         v.app AS app_name, v.detail, CAST(count(*) AS BIGINT) AS log_count
  FROM (SELECT DISTINCT topic, "partition", "offset", app, lookup_key, detail, atdate
        FROM p_nginx_error WHERE reject_reason IS NULL) v
  LEFT JOIN hier h ON v.lookup_key = h.app_key
  GROUP BY ALL
),
c_nginx_access AS (
  SELECT 'nginx_access' AS family, v.atdate, CASE WHEN h.group_name IS NOT NULL THEN h.group_name WHEN h.app_key IS NOT NULL THEN h.mapping ELSE v.app END AS collation_sum_name, CASE WHEN h.group_name IS NOT NULL THEN h.system_name WHEN h.app_key IS NOT NULL THEN h.mapping ELSE v.app END AS collation_name,
         v.app AS app_name, v.detail, CAST(count(*) AS BIGINT) AS log_count
  FROM (SELECT DISTINCT topic, "partition", "offset", app, lookup_key, detail, atdate
        FROM p_nginx_access WHERE reject_reason IS NULL) v
  LEFT JOIN hier h ON v.lookup_key = h.app_key
  GROUP BY ALL
),
counts AS (SELECT * FROM c_java_error UNION ALL SELECT * FROM c_php_error UNION ALL SELECT * FROM c_nginx_error UNION ALL SELECT * FROM c_nginx_access)
SELECT family, atdate, collation_sum_name, collation_name, app_name, detail, CAST(sum(log_count) AS BIGINT) AS log_count FROM (
  SELECT family, atdate, collation_sum_name, collation_name, app_name, detail, log_count FROM log_totals UNION ALL SELECT family, atdate, collation_sum_name, collation_name, app_name, detail, log_count FROM counts
) GROUP BY ALL
