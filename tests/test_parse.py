"""Parsing and cleaning rules, one change at a time."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from builders import records
from cartlane.operators import clean
from cartlane.schemas import EVENT_COLUMNS

BASE = ('"user_id": "u", "session_id": "s", "price": 1.5, "quantity": 2, '
        '"event_type": "add_to_cart", "timestamp": "2024-03-01T10:00:00.123456+00:00"')


def parse_one(spark, payload):
    return clean.parse_events(clean.raw_records(records(spark, [payload]))).first()


def with_field(name, raw):
    fields = dict(part.split(": ", 1) for part in BASE.split(", "))
    fields[f'"{name}"'] = raw
    return "{" + ", ".join(f"{k}: {v}" for k, v in fields.items()) + "}"


def test_clean_record_keeps_microseconds(spark):
    row = parse_one(spark, "{" + BASE + ', "device": "web"}')
    assert row.event_timestamp == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert (row.user_id, row.price, row.quantity) == ("u", 1.5, 2)


def test_timestamp_forms(spark):
    ten = dt.datetime(2024, 3, 1, 10, 0, 0)
    assert parse_one(spark, with_field("timestamp", '"2024-03-01T10:00:00"')).event_timestamp == ten
    assert parse_one(spark, with_field("timestamp", "1709287200")).event_timestamp == ten
    assert parse_one(spark, with_field("timestamp", '"2024-03-01T10:00:00Z"')).event_timestamp == ten
    shifted = parse_one(spark, with_field("timestamp", '"2024-03-01T10:00:00+02:00"'))
    assert shifted.event_timestamp == dt.datetime(2024, 3, 1, 8, 0, 0)
    bad = parse_one(spark, with_field("timestamp", '"soon"'))
    assert bad.event_timestamp is None and bad.user_id == "u" and bad.price == 1.5


def test_wrong_types_null_only_that_field(spark):
    quoted = parse_one(spark, with_field("price", '"1.5"'))
    assert quoted.price is None and quoted.quantity == 2 and quoted.event_type == "add_to_cart"
    nan = parse_one(spark, with_field("price", '"NaN"'))
    assert math.isnan(nan.price)
    assert parse_one(spark, with_field("quantity", "2.5")).quantity is None
    assert parse_one(spark, with_field("quantity", str(2 ** 40))).quantity is None
    assert parse_one(spark, with_field("user_id", "7")).user_id == "7"
    assert parse_one(spark, with_field("user_id", '""')).user_id == ""
    assert parse_one(spark, with_field("event_type", '"wish"')).event_type == "wish"


def test_only_whole_timestamps_count(spark):
    half = parse_one(spark, with_field("timestamp", "1709287200.5"))
    assert half.event_timestamp == dt.datetime(2024, 3, 1, 10, 0, 0, 500000)
    for text in ('"12:30:00"', '"2024"', '"1709287200"', "true", '"2024-02-31T10:00:00"', '""', "1e300"):
        assert parse_one(spark, with_field("timestamp", text)).event_timestamp is None, text


def test_prices_are_json_numbers(spark):
    for text in ('"Infinity"', '"-Infinity"', "true", '"1e3"', "[1]", "1e999"):
        assert parse_one(spark, with_field("price", text)).price is None, text
    assert parse_one(spark, with_field("price", "1e3")).price == 1000.0
    assert parse_one(spark, with_field("price", "7")).price == 7.0


def test_other_values_of_text_fields_keep_their_json_text(spark):
    assert parse_one(spark, with_field("user_id", "true")).user_id == "true"
    assert parse_one(spark, with_field("user_id", '{"a":[1]}')).user_id == '{"a":[1]}'


def test_case_of_names_matters(spark):
    row = parse_one(spark, "{" + BASE.replace('"user_id"', '"USER_ID"') + "}")
    assert row.user_id is None and row.session_id == "s"


def test_unreadable_values_give_null_fields(spark):
    # Made-up junk payloads: truncated JSON, plain text, an array, empty and missing values.
    whole = "{" + BASE + "}"
    junk = ['{"user_id": "u", "sess', "healthcheck ok", f"[{whole}]", "", None, whole + " and more", whole + whole,
            f"{whole}, {whole}", whole + "]", whole + ",", whole.replace('"', "'"), whole.replace("1.5", "NaN"), "null", "7"]
    rows = clean.parse_events(clean.raw_records(records(spark, junk))).collect()
    assert len(rows) == len(junk)
    assert all(row[c] is None for row in rows for c in EVENT_COLUMNS)
    assert {r.reason for r in clean.rejected_messages(records(spark, junk)).collect()} == {"unreadable"}
    assert parse_one(spark, f" {whole}\n").user_id == "u"


def test_required_fields_and_reasons(spark):
    payloads = [
        "{" + BASE + "}",
        "{" + BASE.replace('"user_id": "u"', '"user_id": null') + "}",
        "{" + BASE.replace('"session_id": "s", ', "") + "}",
        "{" + BASE.replace('"event_type": "add_to_cart", ', "") + "}",
        "not json",
        "{}",
    ]
    reasons = [r.reason for r in clean.rejected_messages(records(spark, payloads))
               .orderBy("offset").collect()]
    assert reasons == ["no_user_id", "no_session_id", "no_event_type", "unreadable", "no_user_id"]
    audit = clean.cleaning_audit(records(spark, payloads)).first()
    assert (audit.bronze_rows, audit.non_null_rows, audit.deduplicated_rows) == (6, 1, 1)


def test_duplicates_collapse_with_fixed_survivor(spark):
    a = "{" + BASE + ', "product_id": "P2"}'
    b = "{" + BASE + ', "product_id": "P1"}'
    c = "{" + BASE + "}"
    rows = clean.clean_events(records(spark, [a, b, a])).collect()
    assert len(rows) == 1 and rows[0].product_id == "P1"
    rows = clean.clean_events(records(spark, [a, c])).collect()
    assert len(rows) == 1 and rows[0].product_id is None
    no_time = "{" + BASE.replace(', "timestamp": "2024-03-01T10:00:00.123456+00:00"', "") + "}"
    assert clean.clean_events(records(spark, [no_time, no_time])).count() == 1
    later = "{" + BASE.replace(".123456", ".123457") + "}"
    assert clean.clean_events(records(spark, [c, later])).count() == 2


def test_cleaning_ignores_order_and_repeats(spark):
    payloads = [
        "{" + BASE + ', "product_id": "P%d"}' % i for i in range(5)
    ] + ["{" + BASE.replace("add_to_cart", "page_view") + "}"]
    stamp = dt.datetime(2024, 1, 1)
    once = Counter(map(tuple, clean.clean_events(records(spark, payloads), stamp).collect()))
    again = Counter(map(tuple, clean.clean_events(records(spark, payloads[::-1] * 2), stamp)
                        .collect()))
    assert once == again and sum(once.values()) == 2
