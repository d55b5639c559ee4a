"""Streaming jobs: restarts, cross-batch deduplication, live hourly table, detection."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import event, records
from cartlane.sources.tables import read_input
from cartlane.streaming import bronze, hourly_live, silver
from cartlane.streaming.start import start_stream


def test_live_hourly_follows_a_session_through_its_states(spark, scratch):
    live = hourly_live.LiveHourly(os.path.join(scratch, "live"))
    at = lambda day, minute: dt.datetime(2024, 3, day, 10, minute)
    # One session, on two days at the same hour of day, batch by batch; the last copy replaces a dearer one.
    steps = [
        ([event("u", "s", "page_view", at(1, 0), 5, 1)], (1, 0, 0, 0.0)),
        ([event("u", "s", "add_to_cart", at(2, 0), 7.255, 1, product_id="b")], (1, 1, 0, 12.26)),
        ([event("u", "s", "add_to_cart", at(2, 0), 2, 1, product_id="a")], (1, 1, 0, 7.0)),
        ([event("u", "s", "checkout_complete", at(1, 5), 1, 1)], (1, 0, 1, 0.0)),
    ]
    for n, (payloads, expected) in enumerate(steps):
        live.process(records(spark, payloads), n)
        hourly_live.start_hour_stage(spark, live.root, os.path.join(scratch, "ck"), available_now=True).awaitTermination()
        row = live.current(spark).first()
        assert (row.total_sessions, row.abandoned_sessions, row.converted_sessions, row.revenue_lost) == expected


def streaming_plan(spark, frame, scratch, mode) -> str:
    """The plan that a stream's last micro-batch ran with."""
    writer = frame.writeStream.format("memory").queryName("planned").outputMode(mode).option(
        "checkpointLocation", os.path.join(scratch, "plan"))
    query = start_stream(spark, writer, available_now=True)
    query.awaitTermination()
    return query._jsq.explainInternal(False)


def test_live_hourly_needs_no_python_workers(spark, small_tables, scratch):
    live = hourly_live.LiveHourly(os.path.join(scratch, "live"))
    live.process(read_input(spark, small_tables, "cart_messages"), 0)
    plan = streaming_plan(spark, live.session_hours(spark), scratch, "update")
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan


def _write_piece(spark, folder, name, payloads):
    times = [dt.datetime(2024, 3, 1, 23, 59)] * len(payloads)
    records(spark, payloads, times).write.parquet(os.path.join(folder, name))
