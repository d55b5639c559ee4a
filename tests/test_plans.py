"""Plan shape: no Python in the hot path, one scan for hourly stats, pruned reads."""

from __future__ import annotations

from cartlane.operators import reports
from cartlane.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_the_gold_plans(spark, small_tables):
    for name in ("abandoned_carts", "session_rollup", "hourly_stats_by_timestamp", "gap_sessions",
                 "recovery_actions", "shopper_summary", "returning_offers", "idle_carts"):
        text = plan_text(getattr(queries, name)(spark, small_tables))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_hourly_stats_reads_the_topic_once(spark, small_tables):
    hourly = reports.hourly_stats(queries.silver(spark, small_tables))
    text = hourly._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 1


def test_scan_reads_only_needed_columns(spark, small_tables):
    text = plan_text(queries.session_rollup(spark, small_tables))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<value:binary")
    for unused in ("key:", "topic:", "timestamp_type:", "timestamp:"):
        assert unused not in schema
