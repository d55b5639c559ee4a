"""Recovery of abandoned carts: what to send, to whom, and what was sent.

The ledger of sent messages (`recovery_log`) is append-only and outlives
every rebuild of the gold tables: a cart is pending while the ledger holds no
row for its (session_id, user_id), and its sent flag is derived from the
ledger rather than updated in place. Joins against the ledger are plain
equi-joins on the cart key; Spark broadcasts the ledger only while its
measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlane.functions.tiers import (
    DEFAULT_RULES,
    RecoveryRules,
    action_line,
    tier_channel,
    tier_message,
    value_tier,
)
from cartlane.schemas import ABANDONED_CARTS, RECOVERY_LEDGER, conform

CART_KEY = ["session_id", "user_id"]

PENDING_COLUMNS = ["session_id", "user_id", "cart_value", "minutes_inactive", "abandoned_at"]


def priority_order() -> list[Column]:
    """Most valuable first, NULL values last, then session and user ascending."""
    return [F.col("cart_value").desc_nulls_last(), F.asc("session_id"), F.asc("user_id")]


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Distinct cart keys that the ledger has a message for."""
    return ledger.select(*CART_KEY).distinct()


def pending_carts(carts: DataFrame, ledger: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Carts the ledger holds no message for, most valuable first.

    Keys compare as exact text; a ledger row without a user matches nothing.
    `keep` names further cart columns to carry along.
    """
    pending = carts.join(ledger.select(*CART_KEY), CART_KEY, "left_anti")
    return pending.select(*PENDING_COLUMNS, *keep).orderBy(*priority_order())


def choose_actions(carts: DataFrame, rules: RecoveryRules = DEFAULT_RULES) -> DataFrame:
    """Tier, channel and message for each cart."""
    with_tier = carts.withColumn("tier", value_tier(F.col("cart_value"), rules))
    return with_tier.select(
        "session_id",
        "user_id",
        "cart_value",
        "tier",
        tier_channel(F.col("tier")).alias("channel"),
        tier_message(F.col("tier"), rules).alias("message"),
    )


def assign_actions(pending: DataFrame, rules: RecoveryRules = DEFAULT_RULES) -> DataFrame:
    """Tier, channel, message and printable action line for each pending cart, most valuable first."""
    return choose_actions(pending, rules).withColumn(
        "action_line",
        action_line(F.col("cart_value"), F.col("channel"), F.col("message"), F.col("user_id")),
    ).orderBy(*priority_order())


def dispatchable(actions: DataFrame, run_id: str, sent_at) -> DataFrame:
    """The ledger rows of one run: every priced action, stamped with the run."""
    return conform(
        actions.filter(F.col("tier") != "unpriced").select(
            *CART_KEY,
            "cart_value",
            "tier",
            "channel",
            "message",
            F.lit(sent_at).cast("timestamp").alias("sent_at"),
            F.lit(run_id).alias("run_id"),
        ),
        RECOVERY_LEDGER,
    )


def with_sent_flag(carts: DataFrame, ledger: DataFrame) -> DataFrame:
    """The abandoned-carts table with recovery_sent derived from the ledger."""
    sent = ledger_keys(ledger).withColumn("_sent", F.lit(True))
    flagged = carts.drop("recovery_sent").join(sent, CART_KEY, "left")
    return conform(
        flagged.withColumn("recovery_sent", F.coalesce(F.col("_sent"), F.lit(False))),
        ABANDONED_CARTS,
    )


def recovery_summary(actions: DataFrame) -> DataFrame:
    """One row of counts: sent in total, by channel, by tier, and left unpriced."""
    tier, channel = F.col("tier"), F.col("channel")
    return actions.agg(
        F.count_if(tier != "unpriced").alias("total_actioned"),
        F.count_if((tier != "unpriced") & (channel == "email")).alias("email_count"),
        F.count_if((tier != "unpriced") & (channel == "push")).alias("push_count"),
        F.count_if(tier == "discount").alias("discount_count"),
        F.count_if(tier == "standard").alias("standard_count"),
        F.count_if(tier == "urgency").alias("urgency_count"),
        F.count_if(tier == "unpriced").alias("unpriced_count"),
    )


def checkout_dropoff(pending: DataFrame, rules: RecoveryRules = DEFAULT_RULES) -> DataFrame:
    """Pending carts whose shopper started checkout get a help email first.

    `pending` carries a boolean `checkout_started` per cart. Other carts keep
    their value tier.
    """
    joined = pending.withColumn(
        "checkout_started", F.coalesce(F.col("checkout_started"), F.lit(False))
    )
    tier = F.when(F.col("checkout_started"), F.lit("help")).otherwise(
        value_tier(F.col("cart_value"), rules)
    )
    return joined.withColumn("tier", tier).select(
        "session_id",
        "user_id",
        "cart_value",
        "checkout_started",
        "tier",
        tier_channel(F.col("tier")).alias("channel"),
    ).orderBy(*priority_order())


def channel_escalation(ledger: DataFrame, engagement: DataFrame) -> DataFrame:
    """Emailed sessions whose email was opened but nothing was ever clicked: follow up by push."""
    emailed = (
        ledger.filter(F.col("channel") == "email")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("user_id"), F.max("sent_at").alias("last_email_at"))
    )
    opened = (
        engagement.filter((F.col("kind") == "open") & (F.col("channel") == "email"))
        .groupBy("session_id")
        .agg(F.min("ts").alias("first_open_at"))
    )
    clicked = engagement.filter(F.col("kind") == "click").select("session_id")
    return (
        emailed.join(opened, "session_id", "inner")
        .join(clicked, "session_id", "left_anti")
        .select(
            "session_id",
            "user_id",
            "last_email_at",
            "first_open_at",
            F.lit("push").alias("follow_up_channel"),
        )
    )


ENGAGEMENT_KINDS = {"delivered": "delivered", "opened": "open", "clicked": "click",
                    "bounced": "bounce"}


def engagement_rates(ledger: DataFrame, engagement: DataFrame) -> DataFrame:
    """Per (tier, channel): sessions reached and how many were delivered, opened, clicked, bounced."""
    reached = ledger.select("tier", "channel", "session_id").distinct()
    flags = engagement.groupBy("session_id", "channel").agg(
        *[F.bool_or(F.col("kind") == kind).alias("_" + name) for name, kind in ENGAGEMENT_KINDS.items()]
    )
    joined = reached.join(flags, ["session_id", "channel"], "left")
    counted = joined.groupBy("tier", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col("_" + name)).alias(name) for name in ENGAGEMENT_KINDS],
    )
    return counted.select(
        "tier",
        "channel",
        "sessions",
        *ENGAGEMENT_KINDS,
        (F.col("opened") / F.col("sessions")).alias("open_rate"),
        (F.col("clicked") / F.col("sessions")).alias("click_rate"),
    ).orderBy("tier", "channel")


def send_history(daily: DataFrame, streamed: DataFrame) -> DataFrame:
    """The sends of both kinds of run in one ledger, copies once, numbered within each session.

    `other_source_before` marks sends to a session that the other kind of run had already
    messaged. A session has one row per run that messaged it, so its window stays small.
    """
    def rows(ledger: DataFrame, source: str) -> DataFrame:
        return conform(ledger, RECOVERY_LEDGER).distinct().withColumn("source", F.lit(source))

    sends = rows(daily, "daily").unionByName(rows(streamed, "stream"))
    order = Window.partitionBy("session_id").orderBy("sent_at", "source", "run_id", F.col("user_id").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    changed = (F.min("source").over(earlier) != F.col("source")) | (F.max("source").over(earlier) != F.col("source"))
    return sends.select(
        "source", "run_id", *CART_KEY, "cart_value", "tier", "channel", "message", "sent_at",
        F.row_number().over(order).cast("bigint").alias("send_number"),
        F.lag("sent_at").over(order).alias("previous_sent_at"),
        F.coalesce(changed, F.lit(False)).alias("other_source_before"),
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Per recovery run: ledger rows, carts, copies of rows and carts sent again.

    copies counts rows that repeat a (run, session, user) already written by
    the same run (a retried append); resent_carts counts carts that an
    earlier run (smaller run id) had already sent. A missing user is one key.
    """
    per_cart = ledger.groupBy("run_id", *CART_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    first_run = F.min("run_id").over(Window.partitionBy(*CART_KEY))
    marked = per_cart.withColumn("_resent", F.col("run_id") > first_run)
    return marked.groupBy("run_id").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("carts"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.count_if(F.col("_resent")).alias("resent_carts"),
    ).orderBy("run_id")
