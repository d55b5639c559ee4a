"""Landing raw broker records: the bronze table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlane.functions.payload import as_text
from cartlane.functions.timecols import utc_date
from cartlane.schemas import BRONZE, conform


def land_raw(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Broker records as bronze rows: the value as text, its position, broker time
    and lineage columns. Nothing is parsed, filtered or deduplicated.

    `now` is the landing clock; by default the time of the (micro-)batch.
    """
    clock = now if now is not None else F.current_timestamp()
    landed = messages.select(
        as_text(F.col("value")).alias("raw_event"),
        "offset",
        "partition",
        F.col("timestamp").alias("kafka_timestamp"),
        clock.alias("ingestion_timestamp"),
        F.lit("bronze").alias("pipeline_layer"),
    ).withColumn("ingestion_date", utc_date(F.col("ingestion_timestamp")))
    return conform(landed, BRONZE)


def raw_sample(messages: DataFrame, n: int = 5) -> DataFrame:
    """The n records with the smallest offset (then partition), in that order."""
    return (
        messages.select(
            "partition",
            "offset",
            F.col("timestamp").alias("kafka_timestamp"),
            as_text(F.col("value")).alias("raw_event"),
        )
        .orderBy("offset", "partition")
        .limit(n)
    )
