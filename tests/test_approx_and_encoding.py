"""Approximate reports stay within their error bounds; encoded messages round-trip."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from builders import records
from cartlane.functions.payload import encode_payload
from cartlane.functions.timecols import utc_date, utc_hour
from cartlane.operators import clean, reports, sessions
from cartlane.plans import queries
from cartlane.schemas import PAYLOAD_FIELDS


@pytest.fixture(scope="module")
def events(spark, medium_tables):
    return queries.silver(spark, medium_tables).cache()


def test_sessions_per_hour_within_five_percent(events):
    approx = {r.hour: r.approx_sessions for r in reports.sessions_per_hour_approx(events).collect()}
    exact = {r.hour: r.n for r in events.groupBy(utc_hour(F.col("event_timestamp")).alias("hour"))
             .agg(F.count_distinct("session_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(approx[hour] - n) <= 0.05 * n


def test_shoppers_per_day_within_five_percent(events):
    approx = {r.event_date: r.approx_shoppers
              for r in reports.shoppers_per_day_approx(events).collect()}
    timed = events.filter(F.col("event_timestamp").isNotNull())
    exact = {r.d: r.n for r in timed.groupBy(utc_date(F.col("event_timestamp")).alias("d"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(events):
    carts = sessions.abandoned_carts(events)
    values = sorted(r.cart_value for r in carts.collect() if r.cart_value is not None)
    n = len(values)
    for row in reports.cart_value_quantiles_approx(carts).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, row
        assert any(abs(rank - row.q * n) <= 0.01 * n + 1 for rank in ranks)


def test_quantiles_of_nothing_is_empty(spark):
    empty = sessions.abandoned_carts(clean.clean_events(records(spark, [])))
    assert reports.cart_value_quantiles_approx(empty).count() == 0


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_encoded_messages_parse_back_exactly(spark, request, tables):
    silver = queries.silver(spark, request.getfixturevalue(tables))
    cols = PAYLOAD_FIELDS[:-1] + ["event_timestamp"]
    fields = {c: F.col(c) for c in PAYLOAD_FIELDS[:-1]}
    encoded = silver.select(
        F.struct(*cols).alias("original"),
        encode_payload(timestamp=F.col("event_timestamp"), **fields).alias("value"),
    )
    back = clean.parse_events(encoded, "value")
    mismatched = 0
    for row in back.collect():
        for name in cols:
            a, b = row.original[name], row[name]
            if not (a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b))):
                mismatched += 1
    assert mismatched == 0
    timed = back.filter(F.col("event_timestamp").isNotNull())
    assert timed.filter(~F.col("value").contains("+00:00")).count() == 0
