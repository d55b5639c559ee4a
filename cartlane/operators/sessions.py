"""Shopping sessions and abandoned carts.

A session is the (session_id, user_id) group of clean events, text compared
exactly, so a session id shared by two users gives two groups. Everything
here is an aggregation (sum, count, min, max) that Spark combines map-side,
so a hot session costs one partial row per input partition, never a task
holding the whole session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlane.functions.money import line_amount, money, total
from cartlane.functions.timecols import (
    exact_span_minutes,
    micros_between,
    minutes_between_micros,
    span_minutes,
    utc_hour,
    MICROS_PER_MINUTE,
)
from cartlane.schemas import ABANDONED_CARTS

SESSION_KEY = ["session_id", "user_id"]

# The five funnel steps, in order.
FUNNEL_STEPS = ["page_view", "add_to_cart", "cart_view", "checkout_start", "checkout_complete"]
ADD = "add_to_cart"
COMPLETE = "checkout_complete"


def _is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def session_totals(events: DataFrame) -> DataFrame:
    """All per-session measures that the session reports need, in one aggregation.

    `value_exact` and `add_value_exact` are unrounded decimal sums of
    price x quantity over all events and over adds only.
    """
    return _measured(events.groupBy(*SESSION_KEY))


def session_hours(events: DataFrame) -> DataFrame:
    """`session_totals` split by UTC hour of day: one rollup from which both gold tables follow."""
    return _measured(events.groupBy(*SESSION_KEY, utc_hour(F.col("event_timestamp")).alias("hour")))


def totals_from_hours(hours: DataFrame) -> DataFrame:
    """`session_totals` from `session_hours`."""
    counts = ("event_count", "add_count", "cart_view_count", "checkout_start_count", "checkout_count", "add_quantity")
    merged = {name: F.sum(name) for name in counts} | {
        "value_exact": total(F.col("value_exact")), "add_value_exact": total(F.col("add_value_exact")),
        "first_event_time": F.min("first_event_time"), "last_event_time": F.max("last_event_time"),
        "first_add_event_time": F.min("first_add_event_time")}
    return hours.groupBy(*SESSION_KEY).agg(*[
        merged[name].alias(name) for name in hours.columns if name in merged])


def _measured(groups) -> DataFrame:
    amount = line_amount(F.col("price"), F.col("quantity"))
    adds = _is(ADD)
    return groups.agg(
        total(amount).alias("value_exact"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(adds).alias("add_count"),
        F.count_if(_is("cart_view")).alias("cart_view_count"),
        F.count_if(_is("checkout_start")).alias("checkout_start_count"),
        F.count_if(_is(COMPLETE)).alias("checkout_count"),
        F.min("event_timestamp").alias("first_event_time"),
        F.max("event_timestamp").alias("last_event_time"),
        total(F.when(adds, amount)).alias("add_value_exact"),
        F.coalesce(F.sum(F.when(adds, F.col("quantity").cast("bigint"))), F.lit(0))
        .alias("add_quantity"),
        F.min(F.when(adds, F.col("event_timestamp"))).alias("first_add_event_time"),
    )


def is_abandoned() -> Column:
    """At least one add to cart and no completed checkout, in any order."""
    return (F.col("add_count") > 0) & (F.col("checkout_count") == 0)


def session_rollup(events: DataFrame) -> DataFrame:
    """One summary row per session: value, counts by funnel step, first/last event."""
    return session_totals(events).select(
        *SESSION_KEY,
        money(F.col("value_exact")).alias("cart_value"),
        "event_count",
        "add_count",
        "cart_view_count",
        "checkout_start_count",
        "checkout_count",
        "first_event_time",
        "last_event_time",
        is_abandoned().alias("abandoned"),
    )


def abandoned_carts(events: DataFrame, basis: str = "events",
                    min_span_minutes: float = 0, extra: tuple[str, ...] = ()) -> DataFrame:
    """The abandoned-carts table.

    With the default basis every event counts: cart_value sums all events,
    item_count counts events and first_add_time is the first event of any
    type. With basis="adds" only add-to-cart events are valued: the value of
    the adds, their total quantity and the first add's time.

    minutes_inactive is last minus first time (each cut to whole seconds),
    in minutes to one decimal: the session's length. A positive
    `min_span_minutes` keeps sessions at least that long (unrounded); a NULL
    span is then dropped. `extra` names per-session totals (such as
    checkout_start_count) to carry along after the table's own columns.
    """
    return carts_from_totals(session_totals(events), basis, min_span_minutes, extra)


def carts_from_totals(totals: DataFrame, basis: str = "events", min_span_minutes: float = 0,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """The abandoned-carts table from already computed `session_totals`."""
    totals = totals.filter(is_abandoned())
    if basis == "events":
        value, items, first = F.col("value_exact"), F.col("event_count"), F.col("first_event_time")
    elif basis == "adds":
        value, items, first = (
            F.col("add_value_exact"), F.col("add_quantity"), F.col("first_add_event_time")
        )
    else:
        raise ValueError(f"basis must be 'events' or 'adds', not {basis!r}")
    last = F.col("last_event_time")
    carts = totals.select(
        *SESSION_KEY,
        money(value).alias("cart_value"),
        items.cast("bigint").alias("item_count"),
        first.alias("first_add_time"),
        last.alias("last_event_time"),
        span_minutes(first, last).alias("minutes_inactive"),
        F.lit(False).alias("recovery_sent"),
        last.alias("abandoned_at"),
        exact_span_minutes(first, last).alias("_span"),
        *extra,
    )
    if min_span_minutes > 0:
        carts = carts.filter(F.col("_span") >= F.lit(min_span_minutes))
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ABANDONED_CARTS.fields]
    return carts.select(*typed, *extra)


def idle_carts(carts: DataFrame, as_of: Column, minutes: float = 30) -> DataFrame:
    """Abandoned carts whose last event is at least `minutes` before `as_of`.

    `as_of` is a timestamp column (a literal, or a value joined in); idleness
    is counted to the microsecond.
    """
    idle_micros = micros_between(F.col("last_event_time"), as_of)
    return carts.filter(
        F.col("last_event_time").isNotNull()
        & (idle_micros >= F.lit(int(round(minutes * MICROS_PER_MINUTE))))
    ).select(
        *SESSION_KEY,
        "cart_value",
        "last_event_time",
        minutes_between_micros(F.col("last_event_time"), as_of).alias("idle_minutes"),
    )


def first_sessions(events: DataFrame) -> DataFrame:
    """Each user's first session: by start time (NULL last), then session id.

    Computed as a per-user minimum, which Spark pre-aggregates map-side, so
    a shopper with a huge number of sessions is never sorted in one task.
    """
    starts = events.groupBy(*SESSION_KEY).agg(F.min("event_timestamp").alias("_start"))
    first = starts.groupBy("user_id").agg(
        F.min(F.struct(F.col("_start").isNull().alias("_late"), "_start", "session_id"))
        .alias("_first")
    )
    return first.select("user_id", F.col("_first.session_id").alias("first_session_id"))


def returning_offers(carts: DataFrame, events: DataFrame, discount_above: float = 100.0,
                     urgency_below: float = 30.0) -> DataFrame:
    """Tiers that depend on whether the shopper is new or returning.

    A session is returning unless it is its user's first. Discounts go to
    returning shoppers with carts above `discount_above`, urgency pushes to
    new shoppers below `urgency_below`, everything else is standard.
    """
    first = first_sessions(events)
    tagged = carts.join(first, "user_id", "left").withColumn(
        "returning", F.col("session_id") != F.col("first_session_id")
    )
    value = F.col("cart_value")
    tier = (
        F.when(value.isNull(), "unpriced")
        .when((value > F.lit(discount_above)) & F.col("returning"), "discount")
        .when((value < F.lit(urgency_below)) & ~F.col("returning"), "urgency")
        .otherwise("standard")
    )
    return tagged.select(*SESSION_KEY, "cart_value", "returning", tier.alias("tier"))


def busiest_sessions(events: DataFrame, k: int = 20) -> DataFrame:
    """The k sessions with the most events, ties by session then user id."""
    top = (
        events.groupBy(*SESSION_KEY)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("event_type").alias("event_types"),
            F.min("event_timestamp").alias("first_event_time"),
            F.max("event_timestamp").alias("last_event_time"),
        )
        .orderBy(F.desc("events"), F.asc("session_id"), F.asc("user_id"))
        .limit(k)
    )
    return with_position(top, [F.desc("events"), F.asc("session_id"), F.asc("user_id")])


def with_position(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited top-k result 1..k in `order`."""
    position = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return top.withColumn("position", position.cast("int")).orderBy("position")


def shopper_summary(events: DataFrame) -> DataFrame:
    """One profile row per shopper, built from the per-session totals."""
    sessions = session_totals(events)
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(is_abandoned()).alias("abandoned_carts"),
        F.count_if(F.col("checkout_count") > 0).alias("completed_sessions"),
        F.sum("event_count").cast("bigint").alias("events"),
        F.min("first_event_time").alias("first_seen"),
        F.max("last_event_time").alias("last_seen"),
        money(total(F.col("value_exact"))).alias("total_value"),
    )
