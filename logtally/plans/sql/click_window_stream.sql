WITH t AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line FROM click_lines),
tok AS (
  SELECT topic, "partition", "offset", "timestamp", list_slice(string_split(line, chr(32)), 1, CASE WHEN line = '' THEN 1 ELSE coalesce(len(string_split(line, chr(32))) - list_position(list_transform(list_reverse(string_split(line, chr(32))), lambda x: x <> ''), true) + 1, 0) END) AS words
  FROM t WHERE line IS NOT NULL
),
w AS (SELECT topic, "partition", "offset", "timestamp", unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM tok)
, ws AS (
  SELECT word, (floor(epoch_us("timestamp") / 5000000) - k) * 5 AS start_s
  FROM w, range(0, 3) r(k)
)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 15) AS window_end, word, CAST(count(*) AS BIGINT) AS "count"
FROM ws GROUP BY start_s, word
