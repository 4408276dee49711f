WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
  FROM log_messages
)
SELECT topic, "partition", "offset", line AS value_text
FROM recs WHERE line IS NULL OR NOT (contains(line, '#@#') OR contains(line, '#~@~#') OR contains(line, '#~#') OR contains(line, '#!@!#'))
