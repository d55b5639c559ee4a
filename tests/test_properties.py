"""Invariants over generated event sets (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import event, records
from cartlane.functions.payload import encode_payload
from cartlane.operators import clean, reports, sessions
from cartlane.schemas import PAYLOAD_FIELDS

KINDS = ["page_view", "add_to_cart", "cart_view", "checkout_start", "checkout_complete", "wish"]
START = dt.datetime(2024, 3, 1, 8, 0)

events_strategy = st.lists(
    st.tuples(
        st.sampled_from(["u1", "u2", "U1"]),
        st.sampled_from(["s1", "s2", "s3"]),
        st.sampled_from(KINDS),
        st.one_of(st.none(), st.integers(0, 600)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, 19.99, 100.0, 100.01])),
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.sampled_from(["P1", "P2"])),
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def payloads(rows):
    out = []
    for user, session, kind, minute, price, quantity, product in rows:
        ts = None if minute is None else START + dt.timedelta(minutes=minute)
        extra = {} if product is None else {"product_id": product}
        out.append(event(user, session, kind, ts, price, quantity, **extra))
    return out


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=events_strategy)
def test_hourly_outcomes_never_exceed_sessions(spark, rows):
    events = clean.clean_events(records(spark, payloads(rows)))
    for row in reports.hourly_stats(events).collect():
        assert row.abandoned_sessions + row.converted_sessions <= row.total_sessions
        assert 0.0 <= row.abandonment_rate <= 100.0
    summary = reports.run_summary(sessions.session_totals(events)).first()
    assert summary.abandoned_sessions == sessions.abandoned_carts(events).count()


@SETTINGS
@given(rows=events_strategy, seed=st.integers(0, 1000))
def test_order_and_repeats_change_nothing(spark, rows, seed):
    stamp = dt.datetime(2024, 1, 1)
    base = payloads(rows)
    shuffled = sorted(base * 2, key=lambda p: hash((p, seed)))
    first = as_counter(clean.clean_events(records(spark, base), stamp))
    second = as_counter(clean.clean_events(records(spark, shuffled), stamp))
    assert first == second


@SETTINGS
@given(rows=events_strategy)
def test_cleaning_encoded_events_is_idempotent(spark, rows):
    stamp = dt.datetime(2024, 1, 1)
    silver = clean.clean_events(records(spark, payloads(rows)), stamp)
    fields = {c: F.col(c) for c in PAYLOAD_FIELDS[:-1]}
    messages = silver.select(
        F.lit(None).cast("binary").alias("key"),
        encode_payload(timestamp=F.col("event_timestamp"), **fields).cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(START).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestamp_type"),
    )
    again = clean.clean_events(messages, stamp)
    assert as_counter(again) == as_counter(silver)
