"""Test that JSON numbers read as strings keep their exact source text. The IDs are synthetic."""

from cartlake.operators import bronze, templates
from cartlake.operators.silver import parse_valid_events
from cartlake.schemas import ORDERS_TOPIC
from cartlake.streaming import layers
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import make_df, iso_at, make_messages_df
from tests.test_streaming import StreamHarness

VALUES = [
    "12345678.5",
    "1.5",
    "1.50",
    "1e3",
    "12345678901234567.89",
    "1e400",
    "-0",
    '{"a":[2.50]}',
]
PAYLOADS = [
    f'{{"note": "1.50 \\" 2e1", "event_id": {value}, "user_id" : {value}, '
    f'"event_time": "{iso_at()}", "order_amount": 7.50}}'
    for value in VALUES
]
MESSAGES = [(ORDERS_TOPIC, payload) for payload in PAYLOADS]
EXPECTED = [(value, 7.5) for value in VALUES]


def test_bronze_and_silver_parsers_preserve_numeric_literals(spark):
    for parse in (bronze.parse_lines, parse_valid_events):
        events_df = parse(make_messages_df(spark, *MESSAGES))
        assert_same_rows(events_df.select("user_id", "order_amount"), EXPECTED)


def test_preserves_numeric_literal_with_escaped_key_after_long_string(spark):
    payload = '{"note": "' + 50_000 * '\\"1.5' + '", "\\u0075ser_id": 1.50}'
    events_df = bronze.parse_lines(make_messages_df(spark, (ORDERS_TOPIC, payload)))
    assert to_sorted_rows(events_df.select("user_id")) == [("1.50",)]


def test_deduplication_compares_numeric_event_ids_as_strings(lake):
    StreamHarness(lake, layers.deduplicate, make_messages_df).deliver(
        *MESSAGES, *MESSAGES
    )
    deduplicated_df = layers.unique_events_table(lake).read().select("event_id")
    assert_same_rows(deduplicated_df, [(value,) for value in VALUES])


def test_template_flatten_and_replay_preserve_numeric_literals(spark):
    body = f'{{"{ORDERS_TOPIC}": [\n{",\n".join(PAYLOADS)}]}}'
    documents_df = make_df(
        spark, {"template_id": "bigint", "body": "string"}, [(1, body)]
    )
    events_df = templates.explode_templates(documents_df)
    assert_same_rows(
        templates.extract_event_fields(events_df).select("user_id", "order_amount"),
        EXPECTED,
    )
    messages = templates.generate_events(events_df, 1).orderBy("position").collect()
    for message, value in zip(messages, VALUES, strict=True):
        assert (
            f'"note":"1.50 \\" 2e1","user_id":{value},"order_amount":7.50}}'
            in message.payload
        )
