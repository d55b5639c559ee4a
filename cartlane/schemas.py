"""Fixed schemas of every table the pipeline reads or writes.

Schemas are declared, never inferred: the payload schema is applied when raw
JSON is parsed, and every published table is conformed to its declared column
names, order and types before it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "binary": T.BinaryType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def struct_of(columns: str) -> T.StructType:
    """Build an all-nullable schema from "name type, name type, ..." text."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Records of the shopper-event topic as a broker hands them over.
BROKER_RECORD = struct_of(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestamp_type int"
)

# The JSON payload of one shopper event.
EVENT_PAYLOAD = struct_of(
    "user_id string, session_id string, product_id string, product_name string, "
    "category string, price double, quantity int, event_type string, timestamp timestamp"
)

PAYLOAD_FIELDS = [f.name for f in EVENT_PAYLOAD.fields]

# Columns of the typed event, with the payload's timestamp renamed.
EVENT_COLUMNS = PAYLOAD_FIELDS[:-1] + ["event_timestamp"]

# The fields that must be present for an event to reach the clean table.
REQUIRED_FIELDS = ["user_id", "session_id", "event_type"]

# One row per distinct event in the clean table.
DEDUP_KEY = ["user_id", "session_id", "event_type", "event_timestamp"]

# The rest of the payload, in the order that picks the surviving duplicate.
SURVIVOR_ORDER = ["product_id", "product_name", "category", "price", "quantity"]

BRONZE = struct_of(
    "raw_event string, offset bigint, partition int, kafka_timestamp timestamp, "
    "ingestion_timestamp timestamp, pipeline_layer string, ingestion_date date"
)

PARSED_EVENTS = struct_of(
    "partition int, offset bigint, kafka_timestamp timestamp, raw_event string, "
    "user_id string, session_id string, product_id string, product_name string, "
    "category string, price double, quantity int, event_type string, "
    "event_timestamp timestamp"
)

SILVER = struct_of(
    "user_id string, session_id string, product_id string, product_name string, "
    "category string, price double, quantity int, event_type string, "
    "event_timestamp timestamp, pipeline_layer string, processed_at timestamp"
)

ABANDONED_CARTS = struct_of(
    "session_id string, user_id string, cart_value double, item_count bigint, "
    "first_add_time timestamp, last_event_time timestamp, minutes_inactive double, "
    "recovery_sent boolean, abandoned_at timestamp"
)

HOURLY_STATS = struct_of(
    "hour int, total_sessions bigint, abandoned_sessions bigint, converted_sessions bigint, "
    "abandonment_rate double, revenue_lost double"
)

# The warehouse copy of the hourly table keeps the hour as a 64-bit integer.
HOURLY_STATS_WAREHOUSE = struct_of(
    "hour bigint, total_sessions bigint, abandoned_sessions bigint, converted_sessions bigint, "
    "abandonment_rate double, revenue_lost double"
)

RECOVERY_LEDGER = struct_of(
    "session_id string, user_id string, cart_value double, tier string, channel string, "
    "message string, sent_at timestamp, run_id string"
)

ENGAGEMENT = struct_of(
    "callback_id string, session_id string, user_id string, channel string, kind string, "
    "ts timestamp, user_agent string, link_url string"
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select `schema`'s columns from `df` in its order, cast to its types.

    Used before every publish and after every read of a partitioned table,
    whose partition columns come back last.
    """
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)
