"""Continuous, restartable landing of the topic into the bronze table.

A stateless append stream: each micro-batch lands its records as bronze rows
(unparsed, unfiltered, with lineage columns) in a table partitioned by
ingestion date. The checkpoint stores the read positions and the file sink
commits each batch once, so a restart resumes where it stopped with no
record lost or landed twice.

Landing leaves new small files with every micro-batch. `start_merged_bronze` lands into a table
that merges them as it goes, so that their number follows the data and not the batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartlane.operators.ingest import land_raw
from cartlane.sources.files import read_text
from cartlane.sources.merged_table import TARGET_BYTES, MergedTable
from cartlane.sources.tables import Target
from cartlane.sources.topic import TopicSource
from cartlane.streaming.start import start_stream


def start_bronze(spark: SparkSession, source: TopicSource, table: Target, checkpoint: str,
                 interval: str = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Start landing `source` into the bronze table `table`.

    By default a micro-batch runs every `interval`; with `available_now` the
    query lands everything available and stops (backfills, tests).
    """
    landed = land_raw(source.read_stream(spark))
    writer = (
        landed.writeStream.format(table.format)
        .outputMode("append")
        .options(**table.options)
        .option("checkpointLocation", checkpoint)
        .option("path", table.location)
        .partitionBy("ingestion_date")
    )
    return start_stream(spark, writer, interval, available_now)


def start_merged_bronze(spark: SparkSession, source: TopicSource, table: MergedTable, checkpoint: str,
                        interval: str = "30 seconds", available_now: bool = False,
                        merge_every: int | None = 120, target_bytes: int = TARGET_BYTES) -> StreamingQuery:
    """Start landing `source` into `table`, merging its small files every `merge_every` batches.

    Files replaced by one merge are removed at the next, which gives readers that long to finish.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        # The stream's id lasts as long as its checkpoint, so batch numbers never mix with another's.
        stream = json.loads(read_text(batch.sparkSession, f"{checkpoint}/metadata"))["id"]
        table.land(batch, stream, batch_id)
        if merge_every and (batch_id + 1) % merge_every == 0:
            table.remove_replaced(batch.sparkSession)
            table.merge(batch.sparkSession, target_bytes)

    writer = land_raw(source.read_stream(spark)).writeStream.foreachBatch(land).option(
        "checkpointLocation", checkpoint)
    return start_stream(spark, writer, interval, available_now)
