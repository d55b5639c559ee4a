"""What recovery wins back, and where carts leak by category.

Attribution: a message is won back when its shopper completes a checkout
(in any session) after the message was sent and within `window_days` days.
Matching every message with every later checkout of the same shopper would
emit all pairs of a busy shopper; instead each message only needs the first
checkout after it:

* inside the message's UTC day, a window over that shopper-day finds the
  next checkout after it;
* after that day, the first checkout of each later day is enough; each
  shopper-day's first checkout is offered to the `window_days` days before
  it, so the fan-out is bounded by the window, not by the number of events.

Every window holds one shopper-day, never a shopper's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlane.functions.money import line_amount, money, total
from cartlane.functions.timecols import MICROS_PER_DAY
from cartlane.operators.reports import percentage
from cartlane.operators.sessions import ADD, COMPLETE, SESSION_KEY, is_abandoned, session_totals

_MESSAGE, _CHECKOUT = 1, 0


def _day(micros):
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def won_back_messages(ledger: DataFrame, events: DataFrame, window_days: int = 7) -> DataFrame:
    """Distinct ledger messages with a `won_back` flag.

    A message without a user cannot be matched and is never won back.
    """
    messages = ledger.select(
        "session_id", "user_id", "tier", "channel", "run_id",
        F.unix_micros("sent_at").alias("_t"),
    ).distinct()
    checkouts = events.filter(
        (F.col("event_type") == COMPLETE) & F.col("event_timestamp").isNotNull()
    ).select("user_id", F.unix_micros("event_timestamp").alias("_t"))

    both = messages.filter(F.col("user_id").isNotNull()).select(
        "user_id", "_t", F.lit(_MESSAGE).alias("_kind"), "session_id", "tier", "channel", "run_id"
    ).unionByName(
        checkouts.select(
            "user_id", "_t", F.lit(_CHECKOUT).alias("_kind"),
            *[F.lit(None).cast("string").alias(c) for c in ("session_id", "tier", "channel",
                                                             "run_id")],
        )
    ).withColumn("_day", _day(F.col("_t")))

    # A checkout at the very instant of a message does not follow it: checkouts
    # sort first at equal times, so "later rows" are strictly later.
    shopper_day = Window.partitionBy("user_id", "_day").orderBy("_t", "_kind").rowsBetween(
        1, Window.unboundedFollowing
    )
    checkout_time = F.when(F.col("_kind") == _CHECKOUT, F.col("_t"))
    placed = both.withColumn("_next_same_day", F.min(checkout_time).over(shopper_day)).filter(
        F.col("_kind") == _MESSAGE
    )

    firsts = checkouts.groupBy("user_id", _day(F.col("_t")).alias("_cday")).agg(
        F.min("_t").alias("_first")
    )
    offsets = F.array(*[F.lit(k) for k in range(1, window_days + 1)])
    offered = (
        firsts.select("user_id", "_cday", "_first", F.explode(offsets).alias("_back"))
        .select("user_id", (F.col("_cday") - F.col("_back")).alias("_day"), "_first")
        .groupBy("user_id", "_day")
        .agg(F.min("_first").alias("_next_later_day"))
    )

    matched = placed.join(offered, ["user_id", "_day"], "left")
    next_checkout = F.coalesce(F.col("_next_same_day"), F.col("_next_later_day"))
    limit = F.col("_t") + F.lit(window_days * MICROS_PER_DAY)
    flagged = matched.select(
        "session_id", "user_id", "tier", "channel", "run_id",
        (next_checkout.isNotNull() & (next_checkout <= limit)).alias("won_back"),
    )
    unmatched = messages.filter(F.col("user_id").isNull()).select(
        "session_id", "user_id", "tier", "channel", "run_id", F.lit(False).alias("won_back")
    )
    return flagged.unionByName(unmatched)


def recovery_attribution(ledger: DataFrame, events: DataFrame, window_days: int = 7) -> DataFrame:
    """Per (tier, channel): messages, carts reached, carts won back and the win rate."""
    flagged = won_back_messages(ledger, events, window_days)
    per_cart = flagged.groupBy("tier", "channel", *SESSION_KEY).agg(
        F.count(F.lit(1)).alias("_messages"), F.bool_or("won_back").alias("_won")
    )
    counted = per_cart.groupBy("tier", "channel").agg(
        F.sum("_messages").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.col("_won")).alias("won_back"),
    )
    return counted.select(
        "tier", "channel", "messages", "carts", "won_back",
        percentage(F.col("won_back"), F.col("carts")).alias("win_rate"),
    ).orderBy("tier", "channel")


def category_abandonment(events: DataFrame) -> DataFrame:
    """Per product category of added items: carts, abandoned carts, rate and value left.

    A cart counts for every category it added an item of; value_left is the
    exact value of that category's adds in abandoned carts.
    """
    flags = session_totals(events).select(*SESSION_KEY, is_abandoned().alias("_abandoned"))
    adds = events.filter(F.col("event_type") == ADD).groupBy(*SESSION_KEY, "category").agg(
        total(line_amount(F.col("price"), F.col("quantity"))).alias("_value")
    )
    joined = adds.join(flags, SESSION_KEY, "inner")
    counted = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(F.col("_abandoned")).alias("abandoned_carts"),
        total(F.when(F.col("_abandoned"), F.col("_value"))).alias("_left"),
    )
    return counted.select(
        "category", "carts", "abandoned_carts",
        percentage(F.col("abandoned_carts"), F.col("carts")).alias("abandonment_rate"),
        F.coalesce(money(F.col("_left")), F.lit(0.0)).alias("value_left"),
    ).orderBy(F.desc("value_left"), F.col("category").asc_nulls_last())
