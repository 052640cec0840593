"""Tests for strict JSON parsing against Python's parser. Corrupted payloads are synthetic."""

import json
from random import Random

from pyspark.sql.functions import col

from cartlake.functions import strict_json
from cartlake.operators.events import decode
from cartlake.schemas import ORDERS_TOPIC, USERS_TOPIC
from tests.brute_force import parse_json_object
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import make_messages_df

PAYLOADS = [
    '{"user_id": "a", "order_amount": 1.5, "other": "b\\"", "ok": true}',
    '{"user_id":{"a":[1,{}]},"list":["}",null,-2e3],"schema_version":1}',
]


def mutate_text(text: str, rng: Random) -> str:
    for _ in range(rng.randint(1, 2)):
        position = rng.randint(0, len(text))
        insertion = rng.choice([*"{}[]\",:\\ 0.-e\t'", "", "", text])
        text = text[:position] + insertion + text[position + rng.randint(0, 1) :]
    return text


def test_validation_matches_python_parser_on_fuzzed_payloads(spark):
    rng = Random(5)
    payloads = {mutate_text(rng.choice(PAYLOADS), rng) for _ in range(4000)}
    decoded_df = decode(
        make_messages_df(spark, *[(ORDERS_TOPIC, payload) for payload in payloads])
    )
    parses_as_map = strict_json.parse_variant_map(col("payload")).isNotNull()
    expected = [
        (payload, parse_json_object(payload) is not None) for payload in payloads
    ]
    assert 200 < sum(is_valid for _, is_valid in expected) < len(payloads) - 200
    assert_same_rows(decoded_df.select("payload", "is_object"), expected)
    assert_same_rows(decoded_df.select("payload", parses_as_map), expected)


def test_mistyped_number_becomes_null_without_affecting_other_fields(spark):
    expected = [
        ('"order_amount": 12', 12.0, None, False),
        ('"order_amount": 1e2', 100.0, None, False),
        ('"order_amount": null', None, None, False),
        ('"order_amount": "12.5"', None, None, True),
        ('"order_amount": "NaN"', None, None, True),
        ('"order_amount": {"user_id": "inner"}', None, None, True),
        ('"order_items_count": 9223372036854775807', None, 2**63 - 1, False),
        ('"order_items_count": 9223372036854775808', None, None, True),
        ('"order_items_count": 2.0', None, None, True),
        ('"order_items_count": true', None, None, True),
        ('"ORDER_AMOUNT": "ignored"', None, None, False),
    ]
    messages = [
        (ORDERS_TOPIC, f'{{{member}, "user_id": {json.dumps(member)}}}')
        for member, *_ in expected
    ]
    decoded_df = decode(make_messages_df(spark, *messages))
    actual_df = decoded_df.select(
        "user_id", "order_amount", "order_items_count", "is_mistyped"
    )
    assert_same_rows(actual_df, expected)


def test_decode_ignores_fields_from_other_topics(spark):
    payload = '{"user_id": 42, "order_id": "ORD-1", "order_amount": "x"}'
    decoded_df = decode(make_messages_df(spark, (USERS_TOPIC, payload)))
    assert to_sorted_rows(decoded_df.select("user_id", "order_id", "is_mistyped")) == [
        ("42", None, False)
    ]


def test_infers_type_of_each_json_value(spark):
    types_by_value = {
        '"1"': "string",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        "1.0": "double",
        "1e2": "double",
        "false": "boolean",
        "[]": "array",
        "{}": "struct",
        "null": None,
    }
    expected = [
        (f'{{"a": {value}}}', type_name) for value, type_name in types_by_value.items()
    ]
    messages_df = make_messages_df(
        spark, *[(USERS_TOPIC, payload) for payload, _ in expected]
    )
    type_name = strict_json.get_variant_type(
        strict_json.parse_variant_map(col("payload"))["a"]
    )
    assert_same_rows(messages_df.select("payload", type_name), expected)
