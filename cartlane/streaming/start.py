"""Starting streaming queries with the settings that keep their state small and spread out."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Used where the session does not set them itself. A running stream keeps those of its start.
SETTINGS = {
    # State lives in files beside the executor, not in its memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the rows of the state would look each key up once more for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Every task first merges its own events of a session, so a busy session reaches the task
    # that holds its state as one row per task and not as all its events.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def start_stream(spark: SparkSession, writer: DataStreamWriter, interval: str = "30 seconds",
                 available_now: bool = False) -> StreamingQuery:
    """Start `writer`: a micro-batch every `interval`, or everything available and then stop."""
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    ours = [name for name in SETTINGS if spark.conf.get(name, None) is None]
    for name in ours:
        spark.conf.set(name, SETTINGS[name])
    try:
        return writer.trigger(**trigger).start()
    finally:
        for name in ours:
            spark.conf.unset(name)
