"""Golden cases: a hand-built day of shopper events and the tables it must give."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import event, records
from cartlane.operators import clean, recovery, reports, sessions

D = dt.datetime


def at(h, m, s=0, us=0, day=1):
    return D(2024, 3, day, h, m, s, us)


GOLDEN = [
    event("u01", "s01", "page_view", at(10, 0), 20, 1),
    event("u01", "s01", "add_to_cart", at(10, 0, 30), 20, 2),
    event("u02", "s02", "page_view", at(10, 5), 100, 1),
    event("u02", "s02", "add_to_cart", at(10, 6), 100, 1),
    event("u02", "s02", "cart_view", at(10, 7), 100, 1),
    event("u02", "s02", "checkout_start", at(10, 8), 100, 1),
    event("u02", "s02", "checkout_complete", at(10, 9), 100, 1),
    event("u03", "s03", "add_to_cart", at(10, 10), 50, 1),
    event("u03", "s03", "checkout_start", at(10, 40), 50, 1),
    event("u04", "s04", "add_to_cart", at(10, 59), 40, 1),
    event("u04", "s04", "checkout_complete", at(11, 1), 40, 1),
    event("u05", "s05", "page_view", at(12, 0), 10, 1),
    event("u06", "s06", "add_to_cart", at(11, 15), 30, 1),
    event("u07", "s07", "add_to_cart", at(11, 20), 29.99, 1),
    event("u01", "s08", "add_to_cart", at(10, 30, day=2), 100.01, 1),
    event("u09", "s09", "add_to_cart", at(11, 30), None, 1),
    event("u10", "s10", "add_to_cart", None, 15, 1),
    event("u11", "s11", "add_to_cart", at(13, 0), 10, 1),
    event("u12", "s11", "checkout_complete", at(13, 1), 10, 1),
    event("u13", "s12", "add_to_cart", at(14, 0, 0, 900000), 5, 1),
    event("u13", "s12", "cart_view", at(14, 0, 3, 100000), 5, 1),
]


@pytest.fixture(scope="module")
def silver(spark):
    return clean.clean_events(records(spark, GOLDEN), D(2024, 3, 3)).cache()


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_silver_keeps_every_golden_event(silver):
    assert silver.count() == 21


def test_abandoned_carts(silver):
    carts = by_key(sessions.abandoned_carts(silver), "session_id", "user_id")
    expected = {
        ("s01", "u01"): (60.00, 2, 0.5),
        ("s03", "u03"): (100.00, 2, 30.0),
        ("s06", "u06"): (30.00, 1, 0.0),
        ("s07", "u07"): (29.99, 1, 0.0),
        ("s08", "u01"): (100.01, 1, 0.0),
        ("s09", "u09"): (None, 1, 0.0),
        ("s10", "u10"): (15.00, 1, None),
        ("s11", "u11"): (10.00, 1, 0.0),
        ("s12", "u13"): (10.00, 2, 0.1),
    }
    got = {k: (v["cart_value"], v["item_count"], v["minutes_inactive"]) for k, v in carts.items()}
    assert got == expected
    assert all(v["recovery_sent"] is False for v in carts.values())
    assert carts[("s01", "u01")]["abandoned_at"] == at(10, 0, 30)
    assert carts[("s01", "u01")]["first_add_time"] == at(10, 0)


def test_value_basis_adds(silver):
    carts = by_key(sessions.abandoned_carts(silver, basis="adds"), "session_id", "user_id")
    values = {k: v["cart_value"] for k, v in carts.items()}
    assert values[("s01", "u01")] == 40.00
    assert values[("s03", "u03")] == 50.00
    assert values[("s12", "u13")] == 5.00
    assert values[("s09", "u09")] is None
    assert carts[("s01", "u01")]["item_count"] == 2
    assert carts[("s01", "u01")]["first_add_time"] == at(10, 0, 30)


def test_duration_gate_keeps_long_sessions(silver):
    gated = sessions.abandoned_carts(silver, min_span_minutes=30).collect()
    assert [(r.session_id, r.user_id) for r in gated] == [("s03", "u03")]
    assert sessions.abandoned_carts(silver, min_span_minutes=0).count() == 9


def test_hourly_stats(silver):
    rows = [tuple(r) for r in reports.hourly_stats(silver).collect()]
    assert rows == [
        (None, 1, 0, 0, 0.0, 0.0),
        (10, 5, 4, 1, 80.0, 300.01),
        (11, 4, 3, 1, 75.0, 59.99),
        (12, 1, 0, 0, 0.0, 0.0),
        (13, 1, 0, 1, 0.0, 0.0),
        (14, 1, 1, 0, 100.0, 10.0),
    ]


def test_hourly_report_drops_converted(silver):
    report = reports.hourly_report(reports.hourly_stats(silver))
    assert report.columns == ["hour", "total_sessions", "abandoned_sessions",
                              "abandonment_rate", "revenue_lost"]
    assert report.count() == 6


def test_run_summary(silver):
    row = reports.run_summary(sessions.session_totals(silver)).first()
    assert tuple(row) == (12, 9, 3, 75.0, 3)


def test_recovery_tiers_and_summary(spark, silver):
    carts = sessions.abandoned_carts(silver)
    empty_ledger = spark.createDataFrame([], "session_id string, user_id string")
    actions = recovery.assign_actions(recovery.pending_carts(carts, empty_ledger))
    tiers = {(r.session_id, r.user_id): r.tier for r in actions.collect()}
    assert tiers == {
        ("s01", "u01"): "standard", ("s03", "u03"): "standard", ("s06", "u06"): "standard",
        ("s07", "u07"): "urgency", ("s08", "u01"): "discount", ("s09", "u09"): "unpriced",
        ("s10", "u10"): "urgency", ("s11", "u11"): "urgency", ("s12", "u13"): "urgency",
    }
    summary = recovery.recovery_summary(actions).first().asDict()
    assert summary == {"total_actioned": 8, "email_count": 4, "push_count": 4,
                       "discount_count": 1, "standard_count": 3, "urgency_count": 4,
                       "unpriced_count": 1}
    first = actions.first()
    assert first.session_id == "s08"
    assert first.action_line == '$100.01   → email  "10% discount — complete your order"  user=u01'


def test_pending_excludes_ledger_keys_and_null_users(spark, silver):
    carts = sessions.abandoned_carts(silver)
    ledger = spark.createDataFrame(
        [("s01", "u01"), ("s01", "u01"), ("s03", None), ("zz", "zz")],
        "session_id string, user_id string",
    )
    pending = {(r.session_id, r.user_id) for r in recovery.pending_carts(carts, ledger).collect()}
    assert ("s01", "u01") not in pending
    assert ("s03", "u03") in pending
    assert len(pending) == 8
    marked = by_key(recovery.with_sent_flag(carts, ledger), "session_id", "user_id")
    assert marked[("s01", "u01")]["recovery_sent"] is True
    assert sum(v["recovery_sent"] for v in marked.values()) == 1


def test_checkout_dropoff_gets_help_email(spark, silver):
    carts = sessions.abandoned_carts(silver, extra=("checkout_start_count",)).withColumn(
        "checkout_started", F.col("checkout_start_count") > 0)
    empty_ledger = spark.createDataFrame([], "session_id string, user_id string")
    pending = recovery.pending_carts(carts, empty_ledger, keep=("checkout_started",))
    out = by_key(recovery.checkout_dropoff(pending), "session_id")
    assert (out[("s03",)]["tier"], out[("s03",)]["channel"]) == ("help", "email")
    assert out[("s01",)]["tier"] == "standard"


def test_returning_shopper(spark, silver):
    out = by_key(sessions.returning_offers(sessions.abandoned_carts(silver), silver),
                 "session_id", "user_id")
    assert out[("s08", "u01")]["returning"] is True
    assert out[("s08", "u01")]["tier"] == "discount"
    assert out[("s01", "u01")]["returning"] is False
    assert out[("s07", "u07")]["tier"] == "urgency"
    assert out[("s09", "u09")]["tier"] == "unpriced"


def test_rounding_of_rates(spark):
    payloads = [event("u", f"x{i:02d}", "page_view", at(9, 0, i), 1, 1) for i in range(31)]
    payloads.append(event("u", "x31", "add_to_cart", at(9, 0, 40), 1, 1))
    events = clean.clean_events(records(spark, payloads))
    hourly = reports.hourly_stats(events).first()
    assert hourly.abandonment_rate == 3.13
    summary = reports.run_summary(sessions.session_totals(events)).first()
    assert summary.abandonment_rate == 3.12


def test_empty_input(spark):
    events = clean.clean_events(records(spark, []))
    assert sessions.abandoned_carts(events).count() == 0
    assert reports.hourly_stats(events).count() == 0
    assert tuple(reports.run_summary(sessions.session_totals(events)).first()) == (
        0, 0, 0, 0.0, 0)
    audit = clean.cleaning_audit(records(spark, [])).first()
    assert tuple(audit) == (0, 0, 0, 0, 0, 0)
