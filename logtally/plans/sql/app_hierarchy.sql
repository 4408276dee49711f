WITH lk_s AS (SELECT line_no, line, string_split(line, ':') AS p FROM app_mapping_lines),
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
)
SELECT app_key, mapping, system_name, group_name,
       coalesce(group_name, mapping) AS error_owner,
       CASE WHEN group_name IS NOT NULL THEN group_name ELSE app_key END AS nginx_error_sum,
       CASE WHEN group_name IS NOT NULL THEN system_name ELSE app_key END AS nginx_error_name,
       CASE WHEN group_name IS NOT NULL THEN group_name ELSE mapping END AS nginx_access_sum,
       CASE WHEN group_name IS NOT NULL THEN system_name ELSE mapping END AS nginx_access_name
FROM hier
