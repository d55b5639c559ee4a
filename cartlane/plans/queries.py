"""Ready-to-run queries over a folder of input tables.

Each function takes a SparkSession and the folder that holds the input tables
(`cart_messages`, `recovery_log`, `engagement_events` as `<name>.parquet`) and
returns a DataFrame. Queries that publish tables write them under a fresh
folder of the session's workspace (see `cartlane.sources.workspace`) and
return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlane.functions.payload import encode_payload
from cartlane.operators import (
    attribution,
    clean,
    outreach,
    propensity,
    recovery,
    reports,
    sessions,
    visits,
)
from cartlane.operators.ingest import raw_sample as sample_records
from cartlane.plans import jobs
from cartlane.sources.ledger import Ledger
from cartlane.sources.tables import Target, overwrite, read_input, read_messages, table_path
from cartlane.sources.workspace import Workspace

log = logging.getLogger("cartlane")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean events of the topic, computed in the same plan as the query using them."""
    return clean.clean_events(messages(spark, tables_dir), jobs.utc_now())


def complete_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with all required fields, duplicates included: enough for distinct counts."""
    raw = clean.raw_records(messages(spark, tables_dir))
    return clean.drop_incomplete(clean.parse_events(raw))


def ledger(spark: SparkSession, tables_dir: str) -> Ledger:
    """The ledger of all recovery runs, which takes over the folder's `recovery_log`."""
    return Ledger.of_session(spark, Target(table_path(tables_dir, "recovery_log")))


def sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message sent so far."""
    return ledger(spark, tables_dir).read(spark)


def engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "engagement_events")


# --- bronze and silver -------------------------------------------------------


def events_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker record with its payload parsed into nine typed columns."""
    return clean.parse_events(clean.raw_records(messages(spark, tables_dir)))


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and overwrite the clean table; returns it as written."""
    ws = Workspace.fresh(spark, "silver_refresh")
    table, _ = jobs.refresh_silver(spark, messages(spark, tables_dir), Target(ws.path("silver")))
    return table


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records surviving each cleaning stage."""
    return clean.cleaning_audit(messages(spark, tables_dir))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the records the clean table drops; returns the quarantine table."""
    ws = Workspace.fresh(spark, "rejected_messages")
    target = Target(ws.path("quarantine"))
    overwrite(clean.rejected_messages(messages(spark, tables_dir)), target, count_as="quarantined")
    return target.read(spark)


def raw_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n records of the topic by offset."""
    return sample_records(read_input(spark, tables_dir, "cart_messages"), n)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of events against broker time, per broker date."""
    parsed = clean.drop_incomplete(events_parsed(spark, tables_dir))
    return reports.late_event_report(parsed)


# --- sessions and gold -------------------------------------------------------


def session_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_rollup(silver(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and publish the abandoned-carts table (lake and warehouse)."""
    ws = Workspace.fresh(spark, "abandoned_carts")
    carts = sessions.abandoned_carts(silver(spark, tables_dir))
    return jobs.publish_carts(spark, carts, jobs.GoldTargets.in_workspace(ws))


def abandoned_carts_gated(spark: SparkSession, tables_dir: str, minutes: float = 30) -> DataFrame:
    return sessions.abandoned_carts(silver(spark, tables_dir), min_span_minutes=minutes)


def abandoned_carts_adds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.abandoned_carts(silver(spark, tables_dir), basis="adds")


def idle_carts(spark: SparkSession, tables_dir: str, minutes: float = 30, as_of=None) -> DataFrame:
    """Carts idle for `minutes` at the time `as_of`, by default the latest event time seen.

    The latest event time is the maximum of the sessions' last events, so the
    moment and the carts come from the same per-session rollup.
    """
    totals = sessions.session_totals(silver(spark, tables_dir))
    moment = totals.agg(F.max("last_event_time")).scalar() if as_of is None else F.lit(as_of)
    return sessions.idle_carts(sessions.carts_from_totals(totals), moment, minutes)


def top_carts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most valuable abandoned carts."""
    carts = sessions.abandoned_carts(silver(spark, tables_dir))
    order = recovery.priority_order()
    top = carts.select(*recovery.PENDING_COLUMNS).orderBy(*order).limit(k)
    return sessions.with_position(top, order)


def hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and publish the hourly table (lake and warehouse)."""
    ws = Workspace.fresh(spark, "hourly_stats")
    hourly = reports.hourly_stats(silver(spark, tables_dir))
    return jobs.publish_hourly(spark, hourly, jobs.GoldTargets.in_workspace(ws))


def hourly_stats_by_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_stats(silver(spark, tables_dir), grain="timestamp")


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_report(reports.hourly_stats(silver(spark, tables_dir)))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_summary(sessions.session_totals(silver(spark, tables_dir)))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh silver, then both gold tables from it, and count all three."""
    ws = Workspace.fresh(spark, "table_row_counts")
    table, _ = jobs.refresh_silver(spark, messages(spark, tables_dir), Target(ws.path("silver")))
    carts, hourly, _ = jobs.run_gold(spark, table, jobs.GoldTargets.in_workspace(ws))
    return reports.table_row_counts(table, carts, hourly)


def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_counts(silver(spark, tables_dir))


def busiest_sessions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return sessions.busiest_sessions(silver(spark, tables_dir), k)


def shopper_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.shopper_summary(silver(spark, tables_dir))


def gap_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    return visits.gap_visits(silver(spark, tables_dir), gap_minutes)


def returning_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = silver(spark, tables_dir)
    return sessions.returning_offers(sessions.abandoned_carts(events), events)


def sessions_per_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sessions_per_hour_approx(complete_events(spark, tables_dir))


def shoppers_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shoppers_per_day_approx(complete_events(spark, tables_dir))


def cart_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    carts = sessions.abandoned_carts(silver(spark, tables_dir))
    return reports.cart_value_quantiles_approx(carts)


# --- recovery ----------------------------------------------------------------


def _pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    carts = sessions.abandoned_carts(silver(spark, tables_dir))
    return recovery.pending_carts(carts, sends(spark, tables_dir))


def recovery_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pending(spark, tables_dir)


def recovery_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery.assign_actions(_pending(spark, tables_dir))


def recovery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery.recovery_summary(recovery.assign_actions(_pending(spark, tables_dir)))


def recovery_marked(spark: SparkSession, tables_dir: str) -> DataFrame:
    carts = sessions.abandoned_carts(silver(spark, tables_dir))
    return recovery.with_sent_flag(carts, sends(spark, tables_dir))


def recovery_dispatch(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Run recovery once against the ledger; returns the messages this run sent."""
    now = jobs.utc_now()
    run_id = run_id or f"recovery-{now:%Y%m%d-%H%M}"
    carts = sessions.abandoned_carts(silver(spark, tables_dir))
    sent, _ = jobs.dispatch(spark, carts, ledger(spark, tables_dir), run_id, now)
    return sent


def checkout_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    carts = sessions.abandoned_carts(silver(spark, tables_dir), extra=("checkout_start_count",))
    flagged = carts.withColumn("checkout_started", F.col("checkout_start_count") > 0)
    pending = recovery.pending_carts(flagged, sends(spark, tables_dir),
                                     keep=("checkout_started",))
    return recovery.checkout_dropoff(pending)


def channel_escalation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery.channel_escalation(sends(spark, tables_dir), engagement(spark, tables_dir))


def recovery_engagement_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery.engagement_rates(sends(spark, tables_dir), engagement(spark, tables_dir))


def conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each open cart's modelled chance of converting."""
    return propensity.conversion_propensity(
        silver(spark, tables_dir), sends(spark, tables_dir), engagement(spark, tables_dir)
    )


def recovery_attribution(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Per tier and channel, the carts whose shopper checked out within a week of a message."""
    return attribution.recovery_attribution(
        sends(spark, tables_dir), silver(spark, tables_dir), window_days
    )


def category_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandonment and the value left in carts per product category."""
    return attribution.category_abandonment(silver(spark, tables_dir))


def ledger_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recovery run, copies written by retried appends and carts sent again."""
    return recovery.ledger_duplicates(sends(spark, tables_dir))


def ledger_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sends of daily and streaming runs as one history, stored as a table that either can start from."""
    target = Target(Workspace.fresh(spark, "ledger_merged").path("recovery_log"))
    streamed = read_input(spark, tables_dir, "stream_recovery_log")
    overwrite(recovery.send_history(sends(spark, tables_dir), streamed), target, count_as="merged_ledger")
    return target.read(spark)


def contact_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers who must get no more messages on a channel; logs opt-outs of unknown shoppers."""
    stops = outreach.opt_outs(engagement(spark, tables_dir), sends(spark, tables_dir))
    unknown = stops.filter(F.col("user_id").isNull()).select("callback_id").distinct().count()
    log.info("contact suppression: %d opt-outs have no known shopper", unknown)
    return outreach.contact_suppression(stops, recovery_actions(spark, tables_dir))


def price_drop_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in abandoned carts that have become cheaper since."""
    return outreach.price_drop_offers(silver(spark, tables_dir))


# --- monitoring --------------------------------------------------------------
