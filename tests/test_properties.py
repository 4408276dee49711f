"""Totals do not depend on batch boundaries, copies or replays; click
messages round-trip."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from logtally.operators.lookup import app_lookup


def _sorted(df):
    return sorted(map(repr, map(tuple, df.collect())))


CLICK = st.tuples(
    st.dates(min_value=dt.date(1971, 1, 1), max_value=dt.date(2100, 12, 31)),
    st.integers(0, 4_000_000_000_000),
    st.one_of(st.none(), st.integers(0, 10**12)),
    st.integers(0, 10**12),
    st.text(alphabet=st.characters(blacklist_characters="\t\n", blacklist_categories=("Cs",)), max_size=12),
    st.text(alphabet=st.characters(blacklist_characters="\t\n", blacklist_categories=("Cs",)), max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CLICK, min_size=1, max_size=20))
def test_click_messages_round_trip(spark, clicks):
    from logtally.operators import clicks as ck

    rows = spark.createDataFrame(
        clicks, "event_date date, ts_ms long, user_id long, page_id long, channel string, action string"
    )
    messages = ck.encode_clicks(rows, keep=[]).select(F.col("value").cast("binary").alias("value"))
    back = ck.parse_clicks(messages, keep=[])
    assert _sorted(back) == _sorted(rows)
