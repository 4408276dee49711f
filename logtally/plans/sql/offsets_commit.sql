WITH pos AS (SELECT topic, "partition", max(next_offset) AS next_offset FROM consumer_offsets WHERE group_id = 'log-rollup' GROUP BY topic, "partition"),
unread AS (
  SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp", r.value
  FROM log_messages r LEFT JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
  WHERE p.next_offset IS NULL OR p.next_offset < 0 OR r."offset" >= p.next_offset
)
, adv AS (SELECT topic, "partition", max("offset") + 1 AS nxt FROM unread GROUP BY ALL)
SELECT group_id, topic, "partition", next_offset FROM consumer_offsets WHERE group_id <> 'log-rollup'
UNION ALL
SELECT 'log-rollup', coalesce(p.topic, a.topic), coalesce(p."partition", a."partition"),
       CASE WHEN a.nxt IS NULL THEN p.next_offset WHEN p.next_offset IS NULL THEN a.nxt ELSE greatest(a.nxt, p.next_offset) END
FROM pos p FULL OUTER JOIN adv a ON p.topic = a.topic AND p."partition" = a."partition"
