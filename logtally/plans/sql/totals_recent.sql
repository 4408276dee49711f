SELECT family, atdate, collation_sum_name, collation_name, app_name, detail, log_count FROM log_totals WHERE atdate > '20260302'
