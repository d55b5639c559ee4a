"""The whole daily job, from the topic to recovery messages, over tables that outlive the run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from cartlane.plans import jobs
from cartlane.schemas import BRONZE
from cartlane.sources.files import read_or_empty
from cartlane.sources.ledger import Ledger
from cartlane.sources.tables import Target
from cartlane.sources.topic import TopicSource
from cartlane.sources.workspace import Workspace
from cartlane.streaming.bronze import start_bronze


@dataclass(frozen=True)
class Stores:
    """Every table the daily job keeps, each with its own format and options."""

    bronze: Target
    checkpoint: str
    silver: Target
    gold: jobs.GoldTargets
    ledger: Ledger

    @classmethod
    def in_workspace(cls, ws: Workspace, history: Target) -> Stores:
        lake, warehouse = jobs.GoldTargets.in_workspace(ws), Target(ws.path("warehouse", "shop"))
        # Warehouse tables carry their dataset's name: shop.abandoned_carts, shop.hourly_stats.
        gold = replace(lake, carts_warehouse=replace(warehouse, location=f"{warehouse.location}.abandoned_carts"),
                       hourly_warehouse=replace(warehouse, location=f"{warehouse.location}.hourly_stats"))
        return cls(Target(ws.path("bronze")), ws.path("_checkpoints", "bronze"), Target(ws.path("silver")), gold,
                   Ledger(ws.path("ledger"), history))


def refresh(spark: SparkSession, source: TopicSource, stores: Stores, run_id: str | None = None) -> DataFrame:
    """Land, clean, publish and send; returns rows read and written per stage.

    Each stage reads the stored table of the stage before. A second run over the same records
    lands and sends nothing and leaves the other tables with the same rows.
    """
    stored = lambda: read_or_empty(spark, stores.bronze.location, BRONZE, stores.bronze.format,
                                   stores.bronze.options).count()
    before = stored()
    landing = start_bronze(spark, source, stores.bronze, stores.checkpoint, available_now=True)
    landing.awaitTermination()
    if landing.exception() is not None:
        raise landing.exception()

    bronze = stores.bronze.read(spark, BRONZE)
    silver, cleaned = jobs.refresh_silver_from_bronze(spark, bronze, stores.silver)
    carts, hourly, _ = jobs.run_gold(spark, silver, stores.gold)
    run_id = run_id or f"recovery-{jobs.utc_now():%Y%m%d-%H%M}-{uuid.uuid4().hex[:8]}"
    _, sent = jobs.recovery_run(spark, stores.gold.carts_warehouse, stores.ledger, run_id)

    clean_rows, cart_rows = cleaned["deduplicated_rows"], carts.count()
    return spark.createDataFrame([
        (1, "bronze", source.count(spark), stored() - before),
        (2, "silver", cleaned["rows_read"], clean_rows),
        (3, "abandoned_carts", clean_rows, cart_rows),
        (4, "hourly_stats", clean_rows, hourly.count()),
        (5, "recovery_log", cart_rows, sent["total"]),
    ], "step int, table_name string, source_rows bigint, written_rows bigint")
