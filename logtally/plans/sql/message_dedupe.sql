SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM log_messages
