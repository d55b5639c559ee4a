"""Hourly abandonment statistics, run summaries and traffic reports.

Hourly statistics take one pass: clean events are rolled up per
(session_id, hour bucket), which decides whether that session-bucket was
abandoned or converted, and a second, tiny rollup per bucket counts them.
Both rollups are combined map-side, so neither a hot session nor a hot hour
concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlane.functions.money import line_amount, money, round_as_stored, total
from cartlane.functions.timecols import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    utc_hour,
    utc_hour_start,
)
from cartlane.operators.sessions import ADD, COMPLETE, FUNNEL_STEPS, is_abandoned

HOURLY_COLUMNS = [
    "total_sessions",
    "abandoned_sessions",
    "converted_sessions",
    "abandonment_rate",
    "revenue_lost",
]


def percentage(part: Column, whole: Column, digits: int = 2) -> Column:
    """part / whole x 100 on exact decimals, rounded half up; 0.0 when `whole` is 0."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.coalesce(F.round(ratio, digits).cast("double"), F.lit(0.0))


def summary_rate(part: Column, whole: Column) -> Column:
    """part / whole x 100 in doubles, rounded by the exact value of that double; 0.0 when `whole` is 0."""
    rate = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return F.coalesce(round_as_stored(rate), F.lit(0.0))


def bucket_column(grain: str) -> tuple[str, Column]:
    """Name and expression of the hour bucket: hour of day, or calendar hour."""
    if grain == "hour_of_day":
        return "hour", utc_hour(F.col("event_timestamp"))
    if grain == "timestamp":
        return "hour_start", utc_hour_start(F.col("event_timestamp"))
    raise ValueError(f"grain must be 'hour_of_day' or 'timestamp', not {grain!r}")


def session_buckets(events: DataFrame, grain: str = "hour_of_day") -> DataFrame:
    """Per (session_id, bucket): added, completed and the exact value of its events."""
    name, bucket = bucket_column(grain)
    return (
        events.select(
            "session_id",
            bucket.alias(name),
            (F.col("event_type") == ADD).alias("_add"),
            (F.col("event_type") == COMPLETE).alias("_done"),
            line_amount(F.col("price"), F.col("quantity")).alias("_amount"),
        )
        .groupBy("session_id", name)
        .agg(
            F.bool_or("_add").alias("has_add"),
            F.bool_or("_done").alias("has_complete"),
            total(F.col("_amount")).alias("value_exact"),
        )
    )


def buckets_from_hours(hours: DataFrame) -> DataFrame:
    """`session_buckets` by hour of day from the rollup `session_hours`."""
    return hours.groupBy("session_id", "hour").agg(
        F.bool_or(F.col("add_count") > 0).alias("has_add"),
        F.bool_or(F.col("checkout_count") > 0).alias("has_complete"),
        total(F.col("value_exact")).alias("value_exact"),
    )


def hourly_from_buckets(buckets: DataFrame, name: str = "hour") -> DataFrame:
    """Roll session-buckets up into the hourly table, NULL bucket first.

    A session-bucket is abandoned with an add and no completion, converted
    with a completion. The NULL bucket (events without a time) reports its
    sessions but never an outcome.
    """
    timed = F.col(name).isNotNull()
    abandoned = timed & F.col("has_add") & ~F.col("has_complete")
    converted = timed & F.col("has_complete")
    hourly = buckets.groupBy(name).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(abandoned).alias("abandoned_sessions"),
        F.count_if(converted).alias("converted_sessions"),
        total(F.when(abandoned, F.col("value_exact"))).alias("_lost"),
    )
    return hourly.select(
        name,
        "total_sessions",
        "abandoned_sessions",
        "converted_sessions",
        percentage(F.col("abandoned_sessions"), F.col("total_sessions")).alias("abandonment_rate"),
        F.coalesce(money(F.col("_lost")), F.lit(0.0)).alias("revenue_lost"),
    ).orderBy(F.col(name).asc_nulls_first())


def hourly_stats(events: DataFrame, grain: str = "hour_of_day") -> DataFrame:
    """Sessions, abandoned and converted session-buckets, rate and revenue lost per hour.

    `grain="hour_of_day"` merges all dates into hours 0-23 (the published
    table); `grain="timestamp"` keeps calendar hours apart.
    """
    name, _ = bucket_column(grain)
    return hourly_from_buckets(session_buckets(events, grain), name)


def hourly_report(hourly: DataFrame) -> DataFrame:
    """The hourly table as analysts read it: without converted sessions, hours in order."""
    return hourly.select(
        "hour", "total_sessions", "abandoned_sessions", "abandonment_rate", "revenue_lost"
    ).orderBy(F.col("hour").asc_nulls_first())


def run_summary(totals: DataFrame) -> DataFrame:
    """Headline figures of a gold run, one row, from the per-session totals.

    abandoned_sessions counts the abandoned-cart rows (session and user);
    converted_sessions is total minus abandoned, so browse-only sessions
    count as converted; completed_sessions counts session ids with a
    checkout. The rate is rounded as its double is stored. With no events every figure is 0.
    """
    per_session = totals.groupBy("session_id").agg(
        F.count_if(is_abandoned()).alias("_abandoned"),
        F.bool_or(F.col("checkout_count") > 0).alias("_done"),
    )
    figures = per_session.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.coalesce(F.sum("_abandoned"), F.lit(0)).cast("bigint").alias("abandoned_sessions"),
        F.count_if(F.col("_done")).alias("completed_sessions"),
    )
    sessions, abandoned = F.col("total_sessions"), F.col("abandoned_sessions")
    return figures.select(
        sessions,
        abandoned,
        (sessions - abandoned).alias("converted_sessions"),
        summary_rate(abandoned, sessions).alias("abandonment_rate"),
        "completed_sessions",
    )


def funnel_counts(events: DataFrame) -> DataFrame:
    """Events, sessions and shoppers at each of the five funnel steps, always five rows."""
    spark = events.sparkSession
    steps = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(FUNNEL_STEPS)], "step int, event_type string"
    )
    counted = (
        events.filter(F.col("event_type").isin(FUNNEL_STEPS))
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("shoppers"),
        )
    )
    joined = steps.join(F.broadcast(counted), "event_type", "left")
    return joined.select(
        "step",
        "event_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "sessions", "shoppers")],
    ).orderBy("step")


def late_event_report(events: DataFrame) -> DataFrame:
    """Per broker date: records, missing event times, late and ahead records, max delay.

    `events` are parsed records with their broker time as `kafka_timestamp`,
    before deduplication.
    """
    delay = micros_between(F.col("event_timestamp"), F.col("kafka_timestamp"))
    delay_seconds = F.floor(delay / F.lit(MICROS_PER_SECOND)).cast("bigint")
    return (
        events.groupBy(utc_date(F.col("kafka_timestamp")).alias("broker_date"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("event_timestamp").isNull()).alias("no_event_time"),
            F.count_if(delay > F.lit(10 * MICROS_PER_MINUTE)).alias("late_records"),
            F.count_if(F.col("event_timestamp") > F.col("kafka_timestamp")).alias("ahead_records"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
        .orderBy("broker_date")
    )


def sessions_per_hour_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions per hour of day."""
    return (
        events.groupBy(utc_hour(F.col("event_timestamp")).alias("hour"))
        .agg(F.approx_count_distinct("session_id", rsd).alias("approx_sessions"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def shoppers_per_day_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct shoppers per UTC day."""
    return (
        events.filter(F.col("event_timestamp").isNotNull())
        .groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_shoppers"))
        .orderBy("event_date")
    )


QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def cart_value_quantiles_approx(carts: DataFrame, quantiles: list[float] = QUANTILES,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of cart values (Greenwald-Khanna sketch), one row per q.

    The rank error is at most 1/accuracy of the number of values.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = carts.filter(F.col("cart_value").isNotNull()).agg(
        F.percentile_approx("cart_value", qs, accuracy).alias("_v")
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))
    return (
        values.filter(F.col("_v").isNotNull())
        .select(F.inline(pairs))
        .select(F.col("q").cast("double"), F.col("value").cast("double"))
    )


def table_row_counts(silver: DataFrame, carts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Rows of the clean table and of both gold tables."""
    def count(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return count("silver", silver).unionByName(count("abandoned_carts", carts)).unionByName(
        count("hourly_stats", hourly)
    )
