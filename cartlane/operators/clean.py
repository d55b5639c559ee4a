"""Bronze to silver: parse raw records, drop incomplete events, deduplicate.

The clean ("silver") table holds one row per distinct shopper event, keyed by
user, session, event type and event time. The rules:

* the payload is parsed by fixed rules (see `cartlane.functions.payload`);
* an event without a user, session or event type is dropped; empty strings
  and missing prices, quantities or times pass;
* duplicates of a key collapse to the row whose product id, product name,
  category, price and quantity are smallest, compared in that order with
  NULL lowest and NaN above every number. Two NULL times are equal.

Deduplication is an aggregation keyed by the full event key, so it is
combined map-side before the shuffle and a hot session spreads over many
keys; it never needs one task to see a whole session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlane.functions.payload import (
    as_text,
    event_time,
    full_price,
    is_json_object,
    payload_structs,
)
from cartlane.schemas import (
    DEDUP_KEY,
    EVENT_COLUMNS,
    REQUIRED_FIELDS,
    SILVER,
    SURVIVOR_ORDER,
    conform,
)


def raw_records(messages: DataFrame) -> DataFrame:
    """Broker records with the value decoded as text."""
    return messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        as_text(F.col("value")).alias("raw_event"),
    )


def parse_events(raw: DataFrame, raw_column: str = "raw_event") -> DataFrame:
    """Add the nine typed payload columns parsed from `raw_column`.

    Every input row is kept; records that fail to parse get NULL fields.
    The parsed struct is emitted through a generator so that filters on its
    fields stay above it: otherwise the optimizer would copy the JSON parse
    into every pushed-down predicate and parse each record several times.
    """
    parsed = raw.select(*raw.columns, F.inline(payload_structs(F.col(raw_column))))
    text = F.col(raw_column)
    checked = {"price": full_price(F.col("price"), text), "event_timestamp": event_time(F.col("timestamp"), text)}
    return parsed.select(*raw.columns, *[checked.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS])


def has_required_fields() -> Column:
    """True when user, session and event type are all present."""
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Keep events whose user, session and event type are all present."""
    return events.filter(has_required_fields())


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per (user, session, event type, event time), with a fixed survivor."""
    survivor = F.min(F.struct(*[F.col(c) for c in SURVIVOR_ORDER])).alias("_keep")
    deduped = events.groupBy(*DEDUP_KEY).agg(survivor)
    return deduped.select(
        *DEDUP_KEY, *[F.col("_keep." + c).alias(c) for c in SURVIVOR_ORDER]
    ).select(*EVENT_COLUMNS)


def silver_events(events: DataFrame, processed_at: dt.datetime | Column | None = None) -> DataFrame:
    """Clean events with the silver lineage columns.

    `processed_at` is the run's clock time, one value for every row; by
    default the time the plan is run.
    """
    if processed_at is None:
        stamp = F.current_timestamp()
    elif isinstance(processed_at, Column):
        stamp = processed_at
    else:
        stamp = F.lit(processed_at).cast("timestamp")
    return conform(
        events.withColumns({"pipeline_layer": F.lit("silver"), "processed_at": stamp}), SILVER
    )


def clean_events(messages: DataFrame, processed_at=None) -> DataFrame:
    """Broker records to the clean table: parse, drop incomplete, deduplicate."""
    parsed = parse_events(raw_records(messages))
    return silver_events(dedupe_events(drop_incomplete(parsed)), processed_at)


def cleaning_audit(messages: DataFrame) -> DataFrame:
    """One row counting the records that survive each cleaning stage.

    A single aggregation by (kept, event key) gives all counts in one scan and
    one shuffle: the records are the sum of the group sizes, the kept records
    the sum over kept groups, and the deduplicated rows the number of kept
    groups.
    """
    parsed = parse_events(raw_records(messages))
    groups = parsed.groupBy(has_required_fields().alias("_ok"), *DEDUP_KEY).agg(
        F.count(F.lit(1)).alias("_n")
    )
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("non_null_rows"),
        F.count_if(F.col("_ok")).alias("deduplicated_rows"),
    )
    return totals.select(
        "bronze_rows",
        F.col("bronze_rows").alias("parsed_rows"),
        "non_null_rows",
        "deduplicated_rows",
        (F.col("bronze_rows") - F.col("non_null_rows")).alias("dropped_null"),
        (F.col("non_null_rows") - F.col("deduplicated_rows")).alias("dropped_duplicates"),
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Records dropped for being unreadable or missing a required field, with why.

    reason is 'unreadable' when the value is not a JSON object, else
    'no_user_id', 'no_session_id' or 'no_event_type' for the first absent field.
    """
    parsed = parse_events(raw_records(messages))
    rejected = parsed.filter(~has_required_fields())
    reason = (
        F.when(F.col("raw_event").isNull() | ~is_json_object(F.col("raw_event")), "unreadable")
        .when(F.col("user_id").isNull(), "no_user_id")
        .when(F.col("session_id").isNull(), "no_session_id")
        .otherwise("no_event_type")
    )
    return rejected.select(
        "partition", "offset", "kafka_timestamp", "raw_event", reason.alias("reason")
    )
