SELECT topic, "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM log_messages
