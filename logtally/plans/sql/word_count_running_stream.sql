WITH t AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line FROM text_messages),
tok AS (
  SELECT topic, "partition", "offset", "timestamp", list_slice(string_split(line, chr(32)), 1, CASE WHEN line = '' THEN 1 ELSE coalesce(len(string_split(line, chr(32))) - list_position(list_transform(list_reverse(string_split(line, chr(32))), lambda x: x <> ''), true) + 1, 0) END) AS words
  FROM t WHERE line IS NOT NULL
),
w AS (SELECT topic, "partition", "offset", "timestamp", unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM tok),
wc AS (SELECT word, CAST(count(*) AS BIGINT) AS "count" FROM w GROUP BY word)
SELECT word, CAST(sum("count") AS BIGINT) AS "count" FROM (
  SELECT word, "count" FROM word_totals UNION ALL SELECT word, "count" FROM wc
) GROUP BY word
