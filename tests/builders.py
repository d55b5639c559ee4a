"""Builders of small broker-record tables for tests.

Every shopper, session and event built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from cartlane.schemas import BROKER_RECORD

BROKER_TIME = dt.datetime(2024, 3, 1, 12, 0, 0)


def event(user, session, event_type, ts, price=None, quantity=None, **extra) -> str:
    """JSON payload of one shopper event; `ts` may be a datetime, text or a number."""
    body = {"user_id": user, "session_id": session, "event_type": event_type}
    if isinstance(ts, dt.datetime):
        body["timestamp"] = ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
    elif ts is not None:
        body["timestamp"] = ts
    if price is not None:
        body["price"] = price
    if quantity is not None:
        body["quantity"] = quantity
    body.update(extra)
    return json.dumps(body)


def records(spark, payloads, broker_times=None, partition: int = 0):
    """A broker-record DataFrame with one record per payload, offsets 0, 1, ..."""
    rows = []
    for i, payload in enumerate(payloads):
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
        when = broker_times[i] if broker_times else BROKER_TIME
        rows.append((None, value, "shop-events", partition, i, when, 0))
    return spark.createDataFrame(rows, BROKER_RECORD)
