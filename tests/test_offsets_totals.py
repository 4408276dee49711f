def _records(spark, rows):
    return spark.createDataFrame(rows, "topic string, partition int, offset long")


def _totals(spark, rows):
    return spark.createDataFrame(
        rows,
        "family string, atdate string, collation_sum_name string, collation_name string, app_name string, detail string, log_count long",
    )


def test_recent_filter_reaches_parquet_scan(spark, sf001):
    from logtally.plans.totals import totals_recent

    plan = totals_recent(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(atdate,20260302)" in plan
