SELECT topic, "partition", arrival_day, CAST(sum(n) AS BIGINT) AS records,
       CAST(count(*) AS BIGINT) AS distinct_records, CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM (
  SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_day, "offset", count(*) AS n
  FROM log_messages GROUP BY ALL
) GROUP BY topic, "partition", arrival_day
