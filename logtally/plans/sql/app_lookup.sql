WITH lk_s AS (SELECT line_no, line, string_split(line, ':') AS p FROM app_mapping_lines),
lk_n AS (SELECT *, CASE WHEN line = '' THEN 1 ELSE coalesce(len(p) - list_position(list_transform(list_reverse(p), lambda x: x <> ''), true) + 1, 0) END AS nparts FROM lk_s),
lookup AS (
  SELECT p[1] AS app_key, arg_max(p[2], line_no) AS mapping, max(line_no) AS line_no
  FROM lk_n WHERE nparts = 2 GROUP BY p[1]
)
SELECT app_key, mapping, line_no FROM lookup
