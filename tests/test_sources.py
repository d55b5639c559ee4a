"""Sources and sinks: topic options, table targets, the gold job and warehouse reads."""

from __future__ import annotations

import datetime as dt
import os

from cartlane.operators import reports, sessions
from cartlane.plans import jobs, queries
from cartlane.schemas import ABANDONED_CARTS, HOURLY_STATS_WAREHOUSE
from cartlane.sources.ledger import Ledger
from cartlane.sources.tables import Target, overwrite, read_input


def test_gold_job_publishes_both_tables_and_summary(spark, small_tables, scratch):
    silver, counts = jobs.refresh_silver(spark, read_input(spark, small_tables, "cart_messages"),
                                         Target(os.path.join(scratch, "silver")))
    assert counts["rows_read"] == counts["rows_parsed"]
    assert counts["deduplicated_rows"] == silver.count()
    targets = jobs.GoldTargets(*(Target(os.path.join(scratch, n)) for n in
                                 ("cl", "cw", "hl", "hw")))
    carts, hourly, summary = jobs.run_gold(spark, silver, targets)
    assert summary.first().abandoned_sessions == carts.count()
    same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert same(carts, sessions.abandoned_carts(silver)) and same(hourly, reports.hourly_stats(silver))
    assert same(summary, reports.run_summary(sessions.session_totals(silver)))
    warehouse_hourly = spark.read.parquet(os.path.join(scratch, "hw"))
    assert warehouse_hourly.schema["hour"].dataType == HOURLY_STATS_WAREHOUSE["hour"].dataType
    assert warehouse_hourly.count() == hourly.count()
    assert [f.name for f in spark.read.parquet(os.path.join(scratch, "cw")).schema] == [
        f.name for f in ABANDONED_CARTS]


def test_recovery_run_reads_published_carts(spark, small_tables, scratch):
    carts = queries.abandoned_carts(spark, small_tables)
    target = Target(os.path.join(scratch, "warehouse_carts"))
    overwrite(carts, target, ABANDONED_CARTS)
    history = Target(os.path.join(small_tables, "recovery_log.parquet"))
    ledger = Ledger(os.path.join(scratch, "ledger"), history)
    sent, counts = jobs.recovery_run(spark, target, ledger, "r1", dt.datetime(2026, 3, 2))
    assert sent.count() == counts["total"] == queries.recovery_summary(
        spark, small_tables).first().total_actioned


def test_tables_in_folders_and_datasets():
    assert Target("s3://lake/gold/").member("hourly_stats").location == "s3://lake/gold/hourly_stats"
    in_dataset = Target("shop", "bigquery", {"temporaryGcsBucket": "staging"}).member("hourly_stats")
    assert in_dataset == Target("shop.hourly_stats", "bigquery", {"temporaryGcsBucket": "staging"})
