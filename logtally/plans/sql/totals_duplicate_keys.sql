SELECT family, atdate, collation_sum_name, collation_name, app_name, detail, CAST(count(*) AS BIGINT) AS "rows", CAST(sum(log_count) AS BIGINT) AS log_count
FROM log_totals GROUP BY ALL HAVING count(*) >= 2
