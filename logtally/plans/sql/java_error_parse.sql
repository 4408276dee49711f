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
)
SELECT topic, "partition", "offset", app, lookup_key, atdate, reject_reason
FROM p_java_error
