"""Recovery dispatch: each cart is sent once, across reruns and gold rebuilds."""

from __future__ import annotations

import datetime as dt
import os

from cartlane.operators import recovery, sessions
from cartlane.plans import jobs, queries
from cartlane.sources.ledger import Ledger
from cartlane.sources.tables import Target, table_path


def new_ledger(folder, tables) -> Ledger:
    return Ledger(os.path.join(folder, "ledger"), Target(table_path(tables, "recovery_log")))


def test_dispatch_twice_sends_nothing_the_second_time(spark, small_tables, scratch):
    ledger = new_ledger(scratch, small_tables)
    carts = sessions.abandoned_carts(queries.silver(spark, small_tables))
    first, counts = jobs.dispatch(spark, carts, ledger, "run-1", dt.datetime(2026, 3, 2, 6))
    n = first.count()
    assert n > 0 and counts["total"] == n
    assert counts["email"] + counts["push"] == n
    assert first.filter("tier = 'unpriced'").count() == 0
    assert first.select("sent_at").distinct().count() == 1

    rebuilt = sessions.abandoned_carts(queries.silver(spark, small_tables))
    for run_id in ("run-2", "run-1"):
        again, counts = jobs.dispatch(spark, rebuilt, ledger, run_id)
        assert again.count() == 0 and counts["total"] == 0
    assert ledger.sent(spark).count() == n


def carts_of(spark, *names):
    return spark.createDataFrame([(name, "u", 50.0) for name in names], "session_id string, user_id string, cart_value double")


def sessions_in(rows):
    return sorted(r.session_id for r in rows.collect())


def test_a_run_that_meets_another_leaves_its_carts_out(spark, scratch):
    ledger = Ledger(os.path.join(scratch, "ledger"))

    class Late(Ledger):
        """A ledger in which another run commits between this run's look and its own commit."""

        def _write(self, rows):
            if len(Ledger.commits(self, spark)) == 0:
                jobs.dispatch(spark, carts_of(spark, "a", "b"), ledger, "other")
            return super()._write(rows)

    sent, counts = jobs.dispatch(spark, carts_of(spark, "b", "c"), Late(ledger.root), "mine")
    assert sessions_in(sent) == ["c"] and counts["total"] == 1
    assert sessions_in(ledger.read(spark)) == ["a", "b", "c"]


def test_messages_without_a_marker_were_never_sent(spark, scratch):
    ledger = Ledger(os.path.join(scratch, "ledger"))
    rows = recovery.dispatchable(recovery.choose_actions(carts_of(spark, "a")), "stopped", dt.datetime(2026, 3, 2))
    ledger._write(rows)
    assert ledger.read(spark).count() == 0
    sent, _ = jobs.dispatch(spark, carts_of(spark, "a"), ledger, "next")
    assert sessions_in(sent) == ["a"]


def test_merging_the_ledger_keeps_every_send(spark, scratch):
    ledger = Ledger(os.path.join(scratch, "ledger"))
    for name in "abc":
        jobs.dispatch(spark, carts_of(spark, name), ledger, f"run-{name}")
    before = sorted(map(tuple, ledger.read(spark).collect()))
    ledger.merge(spark)
    assert len(ledger.commits(spark)) == 1
    jobs.dispatch(spark, carts_of(spark, "c", "d"), ledger, "run-d")
    assert jobs.dispatch(spark, carts_of(spark, "e"), ledger, "run-a")[1]["total"] == 0
    after = sorted(map(tuple, ledger.read(spark).collect()))
    assert [r for r in after if r[-1] != "run-d"] == before and len(after) == 4


def test_dispatch_matches_pending_priced_actions(spark, small_tables):
    sent = queries.recovery_dispatch(spark, small_tables, run_id="recovery-20260302-0600")
    actions = queries.recovery_actions(spark, small_tables).filter("tier <> 'unpriced'")
    cols = ["session_id", "user_id", "cart_value", "tier", "channel", "message"]
    assert sorted(map(tuple, sent.select(*cols).collect()), key=str) == sorted(
        map(tuple, actions.select(*cols).collect()), key=str)
    assert {r.run_id for r in sent.select("run_id").distinct().collect()} == {
        "recovery-20260302-0600"}


def test_engagement_rates_between_zero_and_one(spark, small_tables):
    rates = queries.recovery_engagement_rates(spark, small_tables).collect()
    assert rates
    for r in rates:
        assert 0 <= r.opened <= r.sessions and 0 <= r.clicked <= r.sessions
        assert r.open_rate == r.opened / r.sessions


def test_numeric_looking_run_ids_stay_text(spark, small_tables, scratch):
    ledger = new_ledger(scratch, small_tables)
    jobs.dispatch(spark, carts_of(spark, "a"), ledger, "0000123", dt.datetime(2026, 3, 2, 6))
    ids = {r.run_id for r in ledger.sent(spark).select("run_id").distinct().collect()}
    assert ids == {"0000123"}


def test_ledger_duplicates_counts_copies_and_resends(spark):
    from cartlane.operators.recovery import ledger_duplicates

    sent = dt.datetime(2026, 2, 3, 6, 0)
    # A made-up ledger: run A writes c1 twice (a retried append) and c2; run B resends c1
    # and sends a cart without a user twice.
    rows = [("c1", "u1", "A"), ("c1", "u1", "A"), ("c2", "u2", "A"),
            ("c1", "u1", "B"), ("c3", None, "B"), ("c3", None, "B")]
    ledger = spark.createDataFrame(
        [(s, u, 10.0, "standard", "email", "m", sent, r) for s, u, r in rows],
        "session_id string, user_id string, cart_value double, tier string, channel string, "
        "message string, sent_at timestamp, run_id string",
    )
    got = [tuple(r) for r in ledger_duplicates(ledger).collect()]
    assert got == [("A", 3, 2, 1, 0), ("B", 3, 2, 1, 1)]
