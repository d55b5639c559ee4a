"""Gap-split visits against a brute-force split in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import event, records
from cartlane.operators import clean, visits

START = dt.datetime(2024, 3, 1, 22, 0)


def brute_force(rows, gap_minutes):
    by_session = {}
    for user, session, kind, ts in rows:
        by_session.setdefault((session, user), []).append((ts, kind))
    out = set()
    for (session, user), evs in by_session.items():
        evs.sort()
        groups, current = [], [evs[0]]
        for prev, cur in zip(evs, evs[1:]):
            if (cur[0] - prev[0]) > dt.timedelta(minutes=gap_minutes):
                groups.append(current)
                current = []
            current.append(cur)
        groups.append(current)
        for g in groups:
            kinds = {k for _, k in g}
            out.add((session, user, g[0][0], g[-1][0], len(g),
                     "add_to_cart" in kinds and "checkout_complete" not in kinds))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_visits_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for s in range(12):
        user, session = f"u{s % 5}", f"s{s}"
        ts = START + dt.timedelta(minutes=rng.randint(0, 120))
        for _ in range(rng.randint(1, 25)):
            # Gaps of exactly 30 minutes and gaps that cross the hourly chunks on purpose.
            ts += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 90, 200]),
                               microseconds=rng.choice([0, 0, 1]))
            kind = rng.choice(["page_view", "add_to_cart", "cart_view", "checkout_complete"])
            rows.append((user, session, kind, ts))
    payloads = [event(u, s, k, t, 1.5, 2) for u, s, k, t in rows]
    payloads.append(event("u0", "s0", "add_to_cart", None, 1, 1))
    silver = clean.clean_events(records(spark, payloads))
    deduped = {(r.user_id, r.session_id, r.event_type, r.event_timestamp)
               for r in silver.collect() if r.event_timestamp is not None}
    expected = brute_force(deduped, 30)
    for chunk in (60, 7):
        got = {(r.session_id, r.user_id, r.visit_start, r.visit_end, r.events, r.abandoned)
               for r in visits.gap_visits(silver, 30, chunk_minutes=chunk).collect()}
        assert got == expected
