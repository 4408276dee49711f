WITH pos AS (SELECT topic, "partition", max(next_offset) AS next_offset FROM consumer_offsets WHERE group_id = 'log-rollup' GROUP BY topic, "partition"),
unread AS (
  SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp", r.value
  FROM log_messages r LEFT JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
  WHERE p.next_offset IS NULL OR p.next_offset < 0 OR r."offset" >= p.next_offset
)
SELECT topic, "partition", "offset", "timestamp", value FROM unread
