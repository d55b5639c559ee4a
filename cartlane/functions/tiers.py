"""Recovery tiers: which channel and message a cart gets, by its value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RecoveryRules:
    """Thresholds and wording of the recovery messages.

    A cart worth more than `discount_above` gets a discount email, one worth
    less than `urgency_below` an urgency push, everything in between
    (both bounds included) a plain reminder email. A cart without a value is
    'unpriced' and gets nothing.
    """

    discount_above: float = 100.0
    urgency_below: float = 30.0
    # Message texts of the three value tiers and of the checkout help email.
    discount_message: str = "10% discount — complete your order"
    urgency_message: str = "Your cart is waiting — items selling fast!"
    standard_message: str = "You left something behind"
    help_message: str = "Having trouble checking out? We are here to help"


DEFAULT_RULES = RecoveryRules()


def value_tier(value: Column, rules: RecoveryRules = DEFAULT_RULES) -> Column:
    """'discount', 'urgency', 'standard' or 'unpriced' for a cart value."""
    return (
        F.when(value.isNull(), F.lit("unpriced"))
        .when(value > F.lit(rules.discount_above), F.lit("discount"))
        .when(value < F.lit(rules.urgency_below), F.lit("urgency"))
        .otherwise(F.lit("standard"))
    )


def tier_channel(tier: Column) -> Column:
    """Channel of a tier: pushes for urgency, emails otherwise, none when unpriced."""
    return (
        F.when(tier == "urgency", F.lit("push"))
        .when(tier.isin("discount", "standard", "help"), F.lit("email"))
    )


def tier_message(tier: Column, rules: RecoveryRules = DEFAULT_RULES) -> Column:
    """Message text of a tier; NULL when unpriced."""
    return (
        F.when(tier == "discount", F.lit(rules.discount_message))
        .when(tier == "urgency", F.lit(rules.urgency_message))
        .when(tier == "standard", F.lit(rules.standard_message))
        .when(tier == "help", F.lit(rules.help_message))
    )


def action_line(value: Column, channel: Column, message: Column, user_id: Column) -> Column:
    """Printable line of one action, e.g. `$120.00   → email  "..."  user=1a2b3c4d`.

    The amount has two decimals, left-justified to width 8; the channel is
    left-justified to width 5; the user is cut to its first 8 characters.
    NULL when the cart has no channel.
    """
    line = F.format_string(
        '$%-8.2f → %-5s  "%s"  user=%s', value, channel, message, F.substring(user_id, 1, 8)
    )
    return F.when(channel.isNotNull(), line)
