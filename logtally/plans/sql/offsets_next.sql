SELECT topic, "partition", max("offset") + 1 AS next_offset FROM log_messages GROUP BY topic, "partition"
