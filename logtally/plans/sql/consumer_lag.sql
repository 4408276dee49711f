WITH offs AS (
  SELECT topic, "partition", "offset" FROM log_messages
  UNION ALL SELECT topic, "partition", "offset" FROM text_messages
  UNION ALL SELECT topic, "partition", "offset" FROM click_lines
),
rng AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset FROM offs GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.next_offset, r.end_offset,
       CASE WHEN r.end_offset IS NULL THEN NULL
            ELSE greatest(0, r.end_offset - CASE WHEN c.next_offset < 0 OR c.next_offset < r.first_offset THEN r.first_offset ELSE c.next_offset END) END AS lag
FROM consumer_offsets c LEFT JOIN rng r ON c.topic = r.topic AND c."partition" = r."partition"
