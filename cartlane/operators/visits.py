"""Visits: sessions split by inactivity gaps.

Within a (session_id, user_id), events in time order belong to one visit
until the time since the previous event exceeds the gap; events exactly one
gap apart stay together.

A window over whole sessions would put a hot session (an automated shopper
can send a large share of all traffic) into one task. Instead time is cut
into fixed chunks and the window runs per (session, user, chunk), whose size
is bounded by the event rate, not by the session's length:

1. per chunk, each event's predecessor inside the chunk gives the visits
   that start inside it, and a running maximum tracks the latest such start;
2. a summary row per chunk (first and last time, latest inner start) is
   small; a window over the summaries of one session links each chunk to the
   one before it, deciding whether the chunk's first event starts a visit and
   carrying the latest visit start forward;
3. joining the summaries back gives every event its visit start, and the
   visits are an ordinary aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlane.functions.money import line_amount, money, total
from cartlane.functions.timecols import MICROS_PER_MINUTE
from cartlane.operators.sessions import ADD, COMPLETE, SESSION_KEY


def gap_visits(events: DataFrame, gap_minutes: float = 30, chunk_minutes: int = 60) -> DataFrame:
    """One row per visit: start, end, events, abandoned flag and exact value."""
    gap = int(round(gap_minutes * MICROS_PER_MINUTE))
    chunk_len = int(chunk_minutes * MICROS_PER_MINUTE)
    timed = events.filter(F.col("event_timestamp").isNotNull()).select(
        *SESSION_KEY,
        F.unix_micros("event_timestamp").alias("_t"),
        "event_type",
        line_amount(F.col("price"), F.col("quantity")).alias("_amount"),
    )
    timed = timed.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_len)).cast("bigint"))
    chunk_key = [*SESSION_KEY, "_chunk"]

    in_chunk = Window.partitionBy(*chunk_key).orderBy("_t")
    prev = F.lag("_t").over(in_chunk)
    marked = timed.withColumn(
        "_inner_start", F.when(F.col("_t") - prev > F.lit(gap), F.col("_t"))
    ).withColumn(
        "_latest_inner",
        F.max("_inner_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)),
    )

    chunks = marked.groupBy(*chunk_key).agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max("_inner_start").alias("_last_inner"),
    )
    by_session = Window.partitionBy(*SESSION_KEY).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_session)
    chunks = chunks.withColumn(
        "_opens", prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap))
    ).withColumn(
        "_chunk_start", F.coalesce(F.col("_last_inner"), F.when(F.col("_opens"), F.col("_first")))
    ).withColumn(
        "_carried",
        F.max("_chunk_start").over(by_session.rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*chunk_key, "_first", "_opens", "_carried")

    placed = marked.join(chunks, chunk_key, "inner").withColumn(
        "_visit",
        F.coalesce(
            F.col("_latest_inner"), F.when(F.col("_opens"), F.col("_first")), F.col("_carried")
        ),
    )
    grouped = placed.groupBy(*SESSION_KEY, "_visit").agg(
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("event_type") == ADD).alias("_add"),
        F.bool_or(F.col("event_type") == COMPLETE).alias("_done"),
        total(F.col("_amount")).alias("_value"),
    )
    return grouped.select(
        *SESSION_KEY,
        F.timestamp_micros("_visit").alias("visit_start"),
        F.timestamp_micros("_end").alias("visit_end"),
        "events",
        (F.col("_add") & ~F.col("_done")).alias("abandoned"),
        money(F.col("_value")).alias("cart_value"),
    )
