"""Keeping the hourly abandonment table current from the topic stream.

Two streaming queries, chained through a table of changes:

1. The event stage reads the topic. Each micro-batch is parsed, filtered and deduplicated
   within itself. Its rows are compared with the survivors already recorded for the same
   event keys: a table partitioned by the event's day and sorted by its hour, of which a
   batch reads the parts that hold its own hours. A key that is new, or whose new copy
   becomes the survivor (smallest product id, name, category, price, quantity), is a winner.
   The batch records its winners and writes, per (session, hour of day), the change they
   bring: new event types and the difference in value. The changes of a batch become
   visible in one step and are written once; a replayed batch finds them and does nothing.
2. The hour stage streams those changes into Spark's state store, which keeps one row per
   (session, hour): the batches in which it appeared, first had an add and first had a
   completion, and its exact value. From these batch numbers follows what each session-hour
   touched now counted for before, so the hourly counters advance by the differences. Every
   version of the counters says up to which batch it is complete; a replayed batch starts
   from the version before it and gives the same result.

A batch costs what it touches: the hours of its events and the session-hours they fall in. No
record is dropped for being late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlane.functions.money import difference, line_amount, money, total
from cartlane.functions.timecols import hours_since_epoch, utc_hour
from cartlane.operators.reports import percentage
from cartlane.operators.sessions import ADD, COMPLETE
from cartlane.schemas import DEDUP_KEY, HOURLY_STATS, SURVIVOR_ORDER, conform, struct_of
from cartlane.sources.files import exists, make_folder, move_folder, read_or_empty
from cartlane.sources.topic import TopicSource
from cartlane.streaming.silver import batch_events
from cartlane.streaming.start import start_stream

_AMOUNT = T.StructType().add("units", T.DecimalType(38, 0)).add("rest", T.DecimalType(38, 18))

_ROW = struct_of("product_id string, product_name string, category string, price double, quantity int")

SURVIVORS = (struct_of("user_id string, session_id string, event_type string, event_timestamp timestamp")
             .add("row", _ROW).add("event_hour", "long").add("batch_id", "long").add("event_day", "long"))

CHANGES = (struct_of("session_id string, hour int, has_add boolean, has_complete boolean")
           .add("value", _AMOUNT).add("batch_id", "long"))

# One version of the hourly counters, complete up to the event stage's batch `through`.
COUNTERS = (struct_of("hour int, total_sessions bigint, abandoned_sessions bigint, converted_sessions bigint")
            .add("lost", _AMOUNT).add("version", "long").add("through", "long"))

# Versions take turns in this many folders, so the last ones stay readable and files do not pile up.
KEPT_VERSIONS = 3


def _zero() -> Column:
    return F.struct(F.lit(0).cast("decimal(38,0)").alias("units"), F.lit(0).cast("decimal(38,18)").alias("rest"))


def _amount(row: Column) -> Column:
    amount = F.coalesce(line_amount(row["price"], row["quantity"]), _zero())
    return amount.cast(_AMOUNT)


class LiveHourly:
    """The folders of one live hourly table."""

    def __init__(self, root: str):
        self.root = root
        self.survivors = f"{root}/survivors"
        self.changes = f"{root}/session_hour_changes"
        self.versions = f"{root}/hourly"

    # --- event stage ---------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Event stage, one micro-batch of broker records."""
        spark = batch.sparkSession
        final = f"{self.changes}/batch_id={batch_id}"
        if exists(spark, final):
            return
        hour = hours_since_epoch(F.col("event_timestamp"))
        found = batch_events(batch).select(
            *DEDUP_KEY, hour.alias("event_hour"), F.floor(hour / 24).alias("event_day"),
            F.struct(*SURVIVOR_ORDER).alias("row")).persist()
        winners = self._winners(spark, found, batch_id).persist()
        try:
            # A retried batch may record its survivors again; that changes no minimum.
            (winners.select(*DEDUP_KEY, "row", "event_hour", F.lit(batch_id).cast("bigint").alias("batch_id"), "event_day")
             .repartitionByRange("event_hour", "session_id").sortWithinPartitions("event_hour", "session_id")
             .write.mode("append").partitionBy("event_day").parquet(self.survivors))
            draft = f"{self.root}/drafts/{uuid.uuid4().hex}"
            self._session_hour_changes(winners).write.parquet(draft)
            move_folder(spark, draft, final)
        finally:
            winners.unpersist()
            found.unpersist()

    def _winners(self, spark: SparkSession, found: DataFrame, batch_id: int) -> DataFrame:
        """Rows of the batch that are new event keys or new survivors of known keys."""
        # The hours of one micro-batch: a few in steady operation, those of the backlog after a stop.
        places = found.select("event_day", "event_hour").distinct().collect()
        earlier = read_or_empty(spark, self.survivors, SURVIVORS).where(F.col("batch_id") < batch_id)
        timed = F.col("event_hour").isin([p.event_hour for p in places if p.event_hour is not None]) & F.col(
            "event_day").isin(sorted({p.event_day for p in places if p.event_day is not None}))
        earlier = earlier.where(timed | (F.col("event_day").isNull() if any(p.event_day is None for p in places)
                                         else F.lit(False)))
        old = earlier.groupBy(*DEDUP_KEY).agg(F.min("row").alias("old_row"))

        c, o = found.alias("c"), old.alias("o")
        same = [F.col("c." + k) == F.col("o." + k) for k in ("user_id", "session_id", "event_type")]
        same.append(F.col("c.event_timestamp").eqNullSafe(F.col("o.event_timestamp")))
        joined = c.join(o, same, "left").select("c.*", "o.old_row")
        is_new = F.col("old_row").isNull()
        value = _amount(F.col("row"))
        return joined.where(is_new | (F.col("row") < F.col("old_row"))).withColumns({
            "_new": is_new,
            "_change": F.when(is_new, value).otherwise(difference(value, _amount(F.col("old_row")))),
        })

    @staticmethod
    def _session_hour_changes(winners: DataFrame) -> DataFrame:
        """Per (session, hour): event types first seen in this batch and the change in value."""
        return winners.groupBy("session_id", utc_hour(F.col("event_timestamp")).alias("hour")).agg(
            F.bool_or(F.col("_new") & (F.col("event_type") == ADD)).alias("has_add"),
            F.bool_or(F.col("_new") & (F.col("event_type") == COMPLETE)).alias("has_complete"),
            total(F.col("_change")).cast(_AMOUNT).alias("value"),
        )

    # --- hour stage ----------------------------------------------------------

    def session_hours(self, spark: SparkSession) -> DataFrame:
        """Stream of the session-hours that a batch of changes touches, as they are now."""
        changes = spark.readStream.schema(CHANGES).parquet(self.changes)
        batch = F.col("batch_id")
        return changes.groupBy("session_id", "hour").agg(
            F.min(batch).alias("seen_in"),
            F.min(F.when(F.col("has_add"), batch)).alias("added_in"),
            F.min(F.when(F.col("has_complete"), batch)).alias("completed_in"),
            F.max(batch).alias("latest"),
            total(F.col("value")).alias("value"),
        )

    def _changes_between(self, spark: SparkSession, after: int, through: int) -> DataFrame:
        """Change in value per session-hour over the event stage's batches after `after`."""
        folders = [f"{self.changes}/batch_id={n}" for n in range(after + 1, through + 1)]
        rows = spark.read.schema(CHANGES).option("basePath", self.changes).parquet(*folders)
        return rows.groupBy("session_id", "hour").agg(total(F.col("value")).alias("change"))

    def advance(self, touched: DataFrame, version: int) -> None:
        """Hour stage, one micro-batch: add what the touched session-hours changed to the counters."""
        spark = touched.sparkSession
        touched = touched.persist()
        try:
            through = touched.agg(F.max("latest")).first()[0]
            if through is None:
                return
            previous = self._latest(spark, version)
            after = previous[0].through if previous else -1
            c, r = touched.alias("c"), self._changes_between(spark, after, through).alias("r")
            joined = c.join(r, F.col("c.session_id").eqNullSafe(F.col("r.session_id"))
                            & F.col("c.hour").eqNullSafe(F.col("r.hour"))).select("c.*", "r.change")

            timed = F.col("hour").isNotNull()
            before = lambda name: F.coalesce(F.col(name) <= after, F.lit(False))
            now = lambda name: F.col(name).isNotNull()
            abandoned = lambda at: timed & at("added_in") & ~at("completed_in")
            count = lambda state: state.cast("int")
            lost = difference(F.when(abandoned(now), F.col("value")).otherwise(_zero()),
                              F.when(abandoned(before), difference(F.col("value"), F.col("change"))).otherwise(_zero()))
            moved = joined.select(
                "hour", count(~before("seen_in")).alias("total_sessions"),
                (count(abandoned(now)) - count(abandoned(before))).alias("abandoned_sessions"),
                (count(timed & now("completed_in")) - count(timed & before("completed_in"))).alias("converted_sessions"),
                lost.cast(_AMOUNT).alias("lost"))
            counters = moved.unionByName(spark.createDataFrame(previous, COUNTERS).select(moved.columns))
            summed = counters.groupBy("hour").agg(
                *[F.sum(f"{name}_sessions").alias(f"{name}_sessions") for name in ("total", "abandoned", "converted")],
                total(F.col("lost")).alias("lost"), F.lit(version).alias("version"), F.lit(through).alias("through"))
            conform(summed, COUNTERS).coalesce(1).write.mode("overwrite").parquet(
                f"{self.versions}/slot={version % KEPT_VERSIONS}")
        finally:
            touched.unpersist()

    def _latest(self, spark: SparkSession, before: int | None = None) -> list:
        """The last version of the counters, or the last one before a given version: at most 25 rows."""
        rows = conform(read_or_empty(spark, self.versions, COUNTERS), COUNTERS).collect()
        numbers = [r.version for r in rows if before is None or r.version < before]
        return [r for r in rows if numbers and r.version == max(numbers)]

    def current(self, spark: SparkSession) -> DataFrame:
        """The hourly table as of the last finished batch."""
        table = spark.createDataFrame(self._latest(spark), COUNTERS).select(
            "hour",
            "total_sessions",
            "abandoned_sessions",
            "converted_sessions",
            percentage(F.col("abandoned_sessions"), F.col("total_sessions")).alias("abandonment_rate"),
            money(F.col("lost")).alias("revenue_lost"),
        )
        return conform(table, HOURLY_STATS).orderBy(F.col("hour").asc_nulls_first())


def start_event_stage(spark: SparkSession, source: TopicSource, root: str, checkpoint: str,
                      interval: str = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Start the event stage: topic records to survivors and session-hour changes."""
    writer = source.read_stream(spark).writeStream.foreachBatch(LiveHourly(root).process).option(
        "checkpointLocation", checkpoint)
    return start_stream(spark, writer, interval, available_now)


def start_hour_stage(spark: SparkSession, root: str, checkpoint: str,
                     interval: str = "30 seconds", available_now: bool = False) -> StreamingQuery:
    """Start the hour stage: session-hour changes to versions of the hourly table."""
    live = LiveHourly(root)
    make_folder(spark, live.changes)
    writer = live.session_hours(spark).writeStream.outputMode("update").foreachBatch(live.advance).option(
        "checkpointLocation", checkpoint)
    return start_stream(spark, writer, interval, available_now)


def start_hourly_live(spark: SparkSession, source: TopicSource, root: str, checkpoint: str,
                      interval: str = "30 seconds") -> tuple[StreamingQuery, StreamingQuery]:
    """Start both stages of the live hourly table, running continuously."""
    return (
        start_event_stage(spark, source, root, f"{checkpoint}/events", interval),
        start_hour_stage(spark, root, f"{checkpoint}/session_hours", interval),
    )


def catch_up(spark: SparkSession, source: TopicSource, root: str, checkpoint: str) -> None:
    """Run both stages until everything available is in the hourly table, then stop."""
    start_event_stage(spark, source, root, f"{checkpoint}/events", available_now=True).awaitTermination()
    start_hour_stage(spark, root, f"{checkpoint}/session_hours", available_now=True).awaitTermination()
