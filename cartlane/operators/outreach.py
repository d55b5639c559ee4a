"""Whom recovery must leave alone, and whom a lower price may win back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlane.functions.money import difference, line_amount, money
from cartlane.operators.sessions import ADD, SESSION_KEY, is_abandoned, session_totals


def opt_outs(engagement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Unsubscribes and bounces with their shopper, NULL where nobody is known.

    A callback without a user belongs to every user the ledger has for its session and channel.
    """
    stops = engagement.filter(F.col("kind").isin("unsubscribe", "bounce")).select(
        "callback_id", "session_id", "channel", "user_id", "kind", "ts").distinct()
    reached = ledger.filter(F.col("user_id").isNotNull()).select(
        "session_id", "channel", F.col("user_id").alias("_reached")).distinct()
    anonymous = stops.filter(F.col("user_id").isNull()).join(reached, ["session_id", "channel"], "left")
    columns = ["callback_id", "channel", "kind", "ts"]
    return stops.filter(F.col("user_id").isNotNull()).select("user_id", *columns).union(
        anonymous.select("_reached", *columns))


def contact_suppression(stops: DataFrame, actions: DataFrame) -> DataFrame:
    """Per shopper and channel: why and since when to send nothing, and the pending carts held back.

    `stops` come from `opt_outs`, `actions` are the pending recovery actions.
    """
    left = F.col("kind") == "unsubscribe"
    held = stops.filter(F.col("user_id").isNotNull()).groupBy("user_id", "channel").agg(
        F.bool_or(left).alias("_left"), F.min(F.when(left, F.col("ts"))).alias("_left_at"),
        F.min(F.when(~left, F.col("ts"))).alias("_bounced_at"))
    pending = actions.groupBy("user_id", "channel").agg(F.count(F.lit(1)).alias("pending_carts"))
    return held.join(pending, ["user_id", "channel"], "left").select(
        "user_id", "channel", F.when(F.col("_left"), "unsubscribe").otherwise("bounce").alias("reason"),
        F.when(F.col("_left"), F.col("_left_at")).otherwise(F.col("_bounced_at")).alias("since"),
        F.coalesce("pending_carts", F.lit(0)).cast("bigint").alias("pending_carts"))


def price_drop_offers(events: DataFrame) -> DataFrame:
    """Items of abandoned carts whose product has become cheaper since it was added.

    The current price is that of the product's latest event; of several at that time, the lowest.
    """
    price = F.col("price")
    priced = events.filter(
        F.col("product_id").isNotNull() & F.col("event_timestamp").isNotNull()
        & (price > 0) & (price < F.lit(float("inf"))))  # NaN is above infinity
    items = priced.filter(F.col("event_type") == ADD).groupBy(*SESSION_KEY, "product_id").agg(
        F.max(F.struct("event_timestamp", "price"))["price"].alias("cart_price"))
    current = priced.groupBy("product_id").agg(
        (-F.max(F.struct("event_timestamp", (-price).alias("_p")))["_p"]).alias("current_price"))
    abandoned = session_totals(events).filter(is_abandoned()).select(*SESSION_KEY)
    saving = difference(line_amount(F.col("cart_price")), line_amount(F.col("current_price")))
    return items.join(abandoned, SESSION_KEY, "left_semi").join(current, "product_id").filter(
        F.col("current_price") < F.col("cart_price")).select(
        *SESSION_KEY, "product_id", "cart_price", "current_price", money(saving).alias("saving"))
