"""Keeping the clean table current from the topic stream.

Records are parsed and filtered like the batch rebuild, then deduplicated by
Spark's streaming deduplication on the event key (user, session, event type,
event time; two NULL times are equal). The state store remembers every key
it has written, so a copy that arrives hours or weeks later is still dropped,
and no record is dropped for being late. A batch looks up only its own keys
in the state (RocksDB on a cluster), not the table. Which copy of a key
survives is the first one seen.

The file sink and the checkpoint commit each batch together: a restart
writes no key twice and loses none. The table is partitioned by the event's
UTC date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlane.functions.timecols import utc_date
from cartlane.operators.clean import dedupe_events, drop_incomplete, parse_events, raw_records
from cartlane.schemas import DEDUP_KEY, EVENT_COLUMNS, SILVER, conform
from cartlane.sources.files import read_or_empty
from cartlane.sources.topic import TopicSource
from cartlane.streaming.start import start_stream

STREAMED_SILVER = T.StructType([*SILVER.fields, T.StructField("event_date", T.DateType())])


def batch_events(batch: DataFrame) -> DataFrame:
    """One micro-batch of broker records as deduplicated events with their date."""
    events = dedupe_events(drop_incomplete(parse_events(raw_records(batch))))
    return events.withColumn("event_date", utc_date(F.col("event_timestamp")))


def streamed_events(records: DataFrame) -> DataFrame:
    """Stream of clean events, each event key once, with lineage and date columns."""
    events = drop_incomplete(parse_events(raw_records(records))).select(*EVENT_COLUMNS)
    unique = events.dropDuplicates(DEDUP_KEY)
    return conform(
        unique.withColumns({
            "pipeline_layer": F.lit("silver"),
            "processed_at": F.current_timestamp(),
            "event_date": utc_date(F.col("event_timestamp")),
        }),
        STREAMED_SILVER,
    )


def start_silver_stream(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                        interval: str = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Start keeping the streamed clean table at `path` current."""
    writer = (
        streamed_events(source.read_stream(spark)).writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
    )
    return start_stream(spark, writer, interval, available_now)


def read_streamed_silver(spark: SparkSession, path: str) -> DataFrame:
    """The streamed clean table in the clean table's columns."""
    return conform(read_or_empty(spark, path, STREAMED_SILVER), SILVER)
