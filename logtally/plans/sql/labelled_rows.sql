WITH l0 AS (SELECT line_no, line, list_slice(string_split(line, chr(9)), 1, CASE WHEN line = '' THEN 1 ELSE coalesce(len(string_split(line, chr(9))) - list_position(list_transform(list_reverse(string_split(line, chr(9))), lambda x: x <> ''), true) + 1, 0) END) AS f FROM labelled_lines),
l1 AS (
  SELECT line_no, line, f, len(f) - 1 AS width,
         CASE WHEN len(f) < 2 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(array_to_string(f, chr(9)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?(\t[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)*') THEN 'bad_number'
              WHEN TRY_CAST(f[1] AS DOUBLE) NOT IN (0.0, 1.0) THEN 'bad_label' END AS reason
  FROM l0
),
wmode AS (SELECT width FROM l1 WHERE reason IS NULL GROUP BY width ORDER BY count(*) DESC, width LIMIT 1),
l2 AS (SELECT l1.line_no, l1.line, l1.f, CASE WHEN l1.reason IS NULL AND l1.width <> (SELECT width FROM wmode) THEN 'bad_width' ELSE l1.reason END AS reason FROM l1)
SELECT line_no, CAST(f[1] AS DOUBLE) AS label, CAST(f[2:] AS DOUBLE[]) AS features FROM l2 WHERE reason IS NULL
