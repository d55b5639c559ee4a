"""The pipeline's jobs: rebuild silver, publish gold, dispatch recovery.

Each job takes its inputs as DataFrames and its outputs as `Target`s, writes
through Spark's file commit protocol, counts what it writes while writing
(`observe`), and returns the published table read back from storage, so the
caller never re-runs the plan that produced it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartlane.operators import clean, recovery, reports, sessions
from cartlane.schemas import (
    ABANDONED_CARTS,
    HOURLY_STATS,
    HOURLY_STATS_WAREHOUSE,
    SILVER,
    conform,
)
from cartlane.sources.ledger import Ledger
from cartlane.sources.tables import Target, overwrite
from cartlane.sources.workspace import Workspace

log = logging.getLogger("cartlane")


def utc_now() -> dt.datetime:
    """The run's clock time, taken once on the driver and used as a literal."""
    return dt.datetime.now(dt.timezone.utc)


# --- silver -----------------------------------------------------------------


def read_silver(spark: SparkSession, target: Target) -> DataFrame:
    """Read the clean table back in its declared column order.

    The table is partitioned by event_type, and an empty event type is stored
    in the default partition, which reads back as NULL; since NULL event
    types never reach the table, NULL here always means the empty string.
    """
    df = target.read(spark)
    return conform(df.withColumn("event_type", F.coalesce("event_type", F.lit(""))), SILVER)


def refresh_silver(spark: SparkSession, messages: DataFrame, target: Target,
                   processed_at: dt.datetime | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Rebuild the clean table from broker records and overwrite `target`.

    Returns the table read back and the stage counts (rows read, parsed,
    kept by the required-field rule, kept after dedup), all observed during
    the single write job.
    """
    return _refresh(spark, clean.raw_records(messages), target, processed_at)


def refresh_silver_from_bronze(spark: SparkSession, bronze: DataFrame, target: Target,
                               processed_at: dt.datetime | None = None
                               ) -> tuple[DataFrame, dict[str, int]]:
    """Rebuild the clean table from the landed bronze table (its `raw_event` text)."""
    raw = bronze.select("partition", "offset", "kafka_timestamp", "raw_event")
    return _refresh(spark, raw, target, processed_at)


def _refresh(spark: SparkSession, raw: DataFrame, target: Target,
             processed_at: dt.datetime | None) -> tuple[DataFrame, dict[str, int]]:
    stamp = processed_at or utc_now()
    parsed = clean.parse_events(raw)
    seen = Observation("silver_parsed")
    parsed = parsed.observe(
        seen,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(clean.has_required_fields()).alias("non_null_rows"),
    )
    deduped = clean.dedupe_events(clean.drop_incomplete(parsed))
    silver = clean.silver_events(deduped, stamp)
    kept = Observation("silver_kept")
    silver = silver.observe(kept, F.count(F.lit(1)).alias("deduplicated_rows"))
    target = Target(target.location, target.format, target.options, ("event_type",))
    overwrite(silver, target)
    counts = {
        "rows_read": int(seen.get.get("rows_read", 0)),
        "rows_parsed": int(seen.get.get("rows_read", 0)),
        "non_null_rows": int(seen.get.get("non_null_rows", 0)),
        "deduplicated_rows": int(kept.get.get("deduplicated_rows", 0)),
    }
    log.info("silver refresh: %s", counts)
    return read_silver(spark, target), counts


# --- gold -------------------------------------------------------------------


@dataclass(frozen=True)
class GoldTargets:
    """Lake and warehouse locations of both gold tables."""

    carts_lake: Target
    carts_warehouse: Target
    hourly_lake: Target
    hourly_warehouse: Target

    @classmethod
    def within(cls, lake: Target, warehouse: Target) -> GoldTargets:
        """Both tables in a lake folder and in a warehouse folder or dataset."""
        return cls(lake.member("abandoned_carts"), warehouse.member("abandoned_carts"),
                   lake.member("hourly_stats"), warehouse.member("hourly_stats"))

    @classmethod
    def in_workspace(cls, ws: Workspace) -> GoldTargets:
        return cls.within(Target(ws.path("lake")), Target(ws.path("warehouse")))


def publish_carts(spark: SparkSession, carts: DataFrame, targets: GoldTargets) -> DataFrame:
    """Overwrite the lake and warehouse abandoned-carts tables; report the row count.

    The plan runs once: the warehouse copy is written from the lake table.
    """
    overwrite(carts, targets.carts_lake, ABANDONED_CARTS, count_as="abandoned_carts")
    lake = targets.carts_lake.read(spark, ABANDONED_CARTS)
    overwrite(lake, targets.carts_warehouse, ABANDONED_CARTS)
    return lake


def publish_hourly(spark: SparkSession, hourly: DataFrame, targets: GoldTargets) -> DataFrame:
    """Overwrite the lake and warehouse hourly tables (hour as a 64-bit integer there)."""
    overwrite(hourly, targets.hourly_lake, HOURLY_STATS, count_as="hourly_stats")
    lake = targets.hourly_lake.read(spark, HOURLY_STATS)
    overwrite(lake, targets.hourly_warehouse, HOURLY_STATS_WAREHOUSE)
    return lake.orderBy(F.col("hour").asc_nulls_first())


def run_gold(spark: SparkSession, silver: DataFrame, targets: GoldTargets,
             min_span_minutes: float = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The gold job: both gold tables from one clean table, then the run summary.

    The events are read once and rolled up per session and hour. Only that rollup is kept, on
    disk where memory is short, until both tables are written. Returns the published carts,
    the published hourly table and the summary row.
    """
    hours = sessions.session_hours(silver).persist()
    try:
        totals = sessions.totals_from_hours(hours)
        carts = publish_carts(
            spark, sessions.carts_from_totals(totals, min_span_minutes=min_span_minutes), targets
        )
        hourly = publish_hourly(spark, reports.hourly_from_buckets(reports.buckets_from_hours(hours)), targets)
        summary = reports.run_summary(totals)
        summary_row = summary.first()
        log.info("gold run summary: %s", summary_row.asDict() if summary_row else {})
    finally:
        hours.unpersist()
    return carts, hourly, spark.createDataFrame([summary_row], summary.schema)


# --- recovery ---------------------------------------------------------------


def dispatch(spark: SparkSession, carts: DataFrame, ledger: Ledger, run_id: str,
             sent_at: dt.datetime | None = None, rules=None) -> tuple[DataFrame, dict[str, int]]:
    """Send each priced cart that the ledger does not know its message, and record it there.

    Returns the rows sent now and their counts by channel and tier. A run id that already
    committed sends and returns nothing.
    """
    actions = recovery.choose_actions(carts, *([rules] if rules else []))
    rows = recovery.dispatchable(actions, run_id, sent_at or utc_now())
    sent, counts = ledger.send(spark, rows, run_id)
    log.info("recovery run %s: %s", run_id, counts)
    return sent, counts


def recovery_run(spark: SparkSession, carts: Target, ledger: Ledger, run_id: str,
                 sent_at: dt.datetime | None = None) -> tuple[DataFrame, dict[str, int]]:
    """A scheduled recovery run: `dispatch` for the carts of a published table."""
    return dispatch(spark, carts.read(spark, ABANDONED_CARTS), ledger, run_id, sent_at)
