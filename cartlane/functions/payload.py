"""Decoding and encoding of shopper-event JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlane.schemas import PAYLOAD_FIELDS

# Only standard JSON counts: no single quotes and no bare NaN.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A price or quantity of another JSON type is NULL; a time is text until it has been checked.
_FIELDS = ", ".join(f"`{name}`: {({'price': 'double', 'quantity': 'int'}).get(name, 'string')}" for name in PAYLOAD_FIELDS)

# A date and a time of day, with optional seconds, fraction and zone.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"

# Encode options: ISO-8601 in UTC with six fractional digits and "+00:00",
# so that a message parsed back gives the same microseconds.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def as_text(value: Column) -> Column:
    """A record value decoded as UTF-8 text; NULL stays NULL."""
    return value.cast("string")


def _objects(raw: Column, fields: str) -> Column:
    """`raw` as an array of one struct, which is NULL unless all of `raw` is one JSON object.

    Spark reads the first JSON value of a text and ignores what follows. Inside an array that
    ends with a marker, anything that follows moves the marker or breaks the array.
    """
    marked = F.from_json(F.concat(F.lit("["), raw, F.lit(', {"_end": true}]')),
                         f"array<struct<{fields}, _end: boolean>>", PARSE_OPTIONS)
    # The lambda reads the parsed array several times but parses once.
    return F.transform(F.array(marked), lambda found: F.when(
        (F.size(found) == 2) & F.get(found, F.lit(1))["_end"], F.get(found, F.lit(0))))


def payload_structs(raw: Column) -> Column:
    """An array of one struct with the payload's fields; price and timestamp are not yet finished."""
    return _objects(raw, _FIELDS)


def is_json_object(raw: Column) -> Column:
    """True when `raw` is one readable JSON object and nothing else."""
    return F.get(_objects(raw, "_any: string"), F.lit(0)).isNotNull()


def _field(raw: Column, name: str) -> Column:
    """One field of a JSON object with its JSON type, for the few records that need a second look."""
    return F.get(_objects(raw, f"`{name}`: variant"), F.lit(0))[name]


def full_price(price: Column, raw: Column) -> Column:
    """The parsed price; the string "NaN", which standard JSON has no number for, counts too."""
    nan = price.isNull() & raw.contains('"NaN"')
    text = F.try_variant_get(_field(raw, "price"), "$", "string")
    return F.when(nan, F.when(text == "NaN", F.lit(float("nan")))).when(F.abs(price) < F.lit(float("inf")), price)


def event_time(text: Column, raw: Column) -> Column:
    """ISO-8601 text, in UTC where it names no zone, or a JSON number of epoch seconds."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    iso = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")
    number = _field(raw, "timestamp")
    seconds = F.when(F.schema_of_variant(number) != "STRING", F.try_variant_get(number, "$", "decimal(18,6)"))
    # Digits may come from a number or from a string, which is no time.
    epoch = F.when(text.rlike("^-?[0-9]"), F.timestamp_micros((seconds * F.lit(1_000_000)).cast("bigint")))
    return F.when(text.rlike(_ISO_TIME), iso).otherwise(epoch)


def encode_payload(*, timestamp: Column, **fields: Column) -> Column:
    """JSON text of one event; NULL fields are left out, NaN is written "NaN"."""
    ordered = [fields[name].alias(name) for name in PAYLOAD_FIELDS[:-1]]
    return F.to_json(F.struct(*ordered, timestamp.alias("timestamp")), ENCODE_OPTIONS)
