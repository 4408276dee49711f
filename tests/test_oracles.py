"""Every query with DuckDB SQL beside its code gives the same rows as DuckDB
running that SQL over the same parquet tables."""

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.plans import clicks, logs, offsets, totals, training, words

SQL_DIR = Path(logs.__file__).resolve().parent / "sql"

QUERIES = {
    "message_decode": logs.message_decode,
    "message_dedupe": logs.message_dedupe,
    "redelivery_daily": logs.redelivery_daily,
    "log_route": logs.log_route,
    "log_route_overlap": logs.log_route_overlap,
    "unrouted_messages": logs.unrouted_messages,
    "java_error_parse": logs.java_error_parse,
    "php_error_parse": logs.php_error_parse,
    "nginx_error_parse": logs.nginx_error_parse,
    "nginx_access_parse": logs.nginx_access_parse,
    "log_quarantine": logs.log_quarantine,
    "log_rejects": logs.log_rejects,
    "log_rejects_daily": logs.log_rejects_daily,
    "app_lookup": logs.app_lookup,
    "app_lookup_rejects": logs.app_lookup_rejects,
    "app_hierarchy": logs.app_hierarchy,
    "unmapped_apps": logs.unmapped_apps,
    "late_arrivals_daily": logs.late_arrivals_daily,
    "java_error_daily": logs.java_error_daily,
    "php_error_daily": logs.php_error_daily,
    "nginx_error_daily": logs.nginx_error_daily,
    "nginx_access_daily": logs.nginx_access_daily,
    "log_counts_all": logs.log_counts_all,
    "nginx_error_rate_daily": logs.nginx_error_rate_daily,
    "top_error_apps_daily": logs.top_error_apps_daily,
    "app_error_trend_daily": logs.app_error_trend_daily,
    "server_outages": logs.server_outages,
    "failure_causes": logs.failure_causes,
    "offsets_next": offsets.offsets_next,
    "offsets_resume": offsets.offsets_resume,
    "offsets_commit": offsets.offsets_commit,
    "consumer_lag": offsets.consumer_lag,
    "totals_recent": totals.totals_recent,
    "totals_merge": totals.totals_merge,
    "totals_changes": totals.totals_changes,
    "totals_compacted": totals.totals_compacted,
    "totals_audit": totals.totals_audit,
    "totals_duplicate_keys": totals.totals_duplicate_keys,
    "word_tokenize": words.word_tokenize,
    "word_count": words.word_count,
    "word_totals_merge": words.word_totals_merge,
    "word_totals_changes": words.word_totals_changes,
    "window_tumbling": words.window_tumbling,
    "window_sliding": words.window_sliding,
    "window_preview": words.window_preview,
    "click_parse": clicks.click_parse,
    "click_encode": clicks.click_encode,
    "click_date_check": clicks.click_date_check,
    "labelled_rows": training.labelled_rows,
    "labelled_rows_rejects": training.labelled_rows_rejects,
    "train_test_split": training.train_test_split,
}

TABLES = [
    "log_messages", "text_messages", "click_lines", "consumer_offsets",
    "app_mapping_lines", "log_totals", "word_totals", "labelled_lines",
]


def _canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            raise AssertionError("naive datetime")
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else repr(v)
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _spark_rows(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(_canon(v) for v in r))
    return out, [f.name for f in df.schema.fields]


def _duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = [tuple(_canon(v) for v in r) for r in rel.fetchall()]
    return rows, names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem in QUERIES))
def test_query_matches_sql(spark, data_root, folder, name):
    tables_dir = str(data_root / folder)
    got, got_cols = _spark_rows(QUERIES[name](spark, tables_dir))
    want, want_cols = _duck_rows(tables_dir, (SQL_DIR / f"{name}.sql").read_text())
    assert got_cols == want_cols
    assert len(got) == len(want)
    diff_a = Counter(got) - Counter(want)
    diff_b = Counter(want) - Counter(got)
    assert not diff_a and not diff_b, (list(diff_a)[:3], list(diff_b)[:3])
