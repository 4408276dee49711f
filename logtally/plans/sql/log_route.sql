WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
  FROM log_messages
)
SELECT topic, "partition", "offset", family, line
FROM recs, (VALUES ('java_error', '#@#'), ('php_error', '#~@~#'), ('nginx_error', '#~#'), ('nginx_access', '#!@!#')) m(family, marker)
WHERE contains(line, marker)
