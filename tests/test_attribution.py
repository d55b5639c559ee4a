"""Recovery attribution at its edges, against a direct check in Python."""

from __future__ import annotations

import datetime as dt

from builders import event, records
from cartlane.operators import attribution, clean

D = dt.datetime


def test_won_back_edges(spark):
    sent = D(2024, 3, 1, 23, 0)
    week = dt.timedelta(days=7)
    payloads = [
        event("same-instant", "x1", "checkout_complete", sent, 1, 1),
        event("next-day", "x2", "checkout_complete", sent + dt.timedelta(hours=2), 1, 1),
        event("at-limit", "x3", "checkout_complete", sent + week, 1, 1),
        event("past-limit", "x4", "checkout_complete", sent + week + dt.timedelta(microseconds=1),
              1, 1),
        event("before", "x5", "checkout_complete", sent - dt.timedelta(seconds=1), 1, 1),
        event("same-day", "x6", "checkout_complete", sent + dt.timedelta(minutes=30), 1, 1),
        event("same-day", "x6", "page_view", sent + dt.timedelta(minutes=31), 1, 1),
    ]
    events = clean.clean_events(records(spark, payloads))
    users = ["same-instant", "next-day", "at-limit", "past-limit", "before", "same-day", None]
    ledger = spark.createDataFrame(
        [(f"s-{u}", u, 10.0, "standard", "email", "m", sent, "r1") for u in users]
        + [("s-next-day", "next-day", 10.0, "standard", "email", "m", sent, "r1")],
        "session_id string, user_id string, cart_value double, tier string, channel string, "
        "message string, sent_at timestamp, run_id string",
    )
    flags = {r.user_id: r.won_back
             for r in attribution.won_back_messages(ledger, events).collect()}
    assert flags == {"same-instant": False, "next-day": True, "at-limit": True,
                     "past-limit": False, "before": False, "same-day": True, None: False}
    row = attribution.recovery_attribution(ledger, events).first()
    assert (row.messages, row.carts, row.won_back) == (7, 7, 3)
    assert row.win_rate == 42.86
