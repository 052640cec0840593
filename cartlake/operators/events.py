"""Conversion between JSON messages and typed events, and event timestamp parsing."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    lit,
    struct,
    to_date,
    to_json,
    when,
)

from cartlake.functions.columns import evaluate_once
from cartlake.functions.strict_json import (
    CORRUPT_RECORD_COLUMN,
    is_parsed_object,
    parse_fields,
    extract_raw_values,
)
from cartlake.functions.times import parse_instant
from cartlake.schemas import (
    EVENT_FIELDS,
    TOPIC_FIELDS,
    TOPICS,
    Columns,
    quote_identifier,
)


def filter_subscribed(messages: DataFrame) -> DataFrame:
    """Keep only messages from the three event topics."""
    return messages.where(col("topic").isin(*TOPICS))


def decode(
    messages: DataFrame, fields: Collection[str] = tuple(EVENT_FIELDS)
) -> DataFrame:
    """Parse each payload with its topic's declared schema and add ``fields`` as typed columns.

    Malformed payloads never fail the job. ``is_object`` is true if the payload is exactly one
    strict JSON object; otherwise all fields are null. ``is_mistyped`` flags a type mismatch in one
    of the numeric ``fields``; that field is null and the others are kept. A non-string value in a
    string field is returned as its JSON text.
    """
    schemas = {
        topic: {
            name: data_type
            for name, data_type in declared_fields.items()
            if name in fields
        }
        for topic, declared_fields in TOPIC_FIELDS.items()
    }
    parsed_by_topic = [
        when(col("topic") == topic, parse_fields(col("payload"), schema)).alias(topic)
        for topic, schema in schemas.items()
    ]

    def build_field_sql(name: str) -> str:
        topics = [
            topic
            for topic in TOPICS
            if name == CORRUPT_RECORD_COLUMN or name in schemas[topic]
        ]
        return f"coalesce({', '.join(f'parsed.{quote_identifier(topic)}.{name}' for topic in topics)})"

    def build_value_sql(name: str) -> str:
        parsed = f"if(is_object, {build_field_sql(name)}, NULL)"
        if name not in string_fields:
            return parsed
        return f"if(parsed.written IS NULL OR {parsed} IS NULL, {parsed}, parsed.written.{name})"

    string_fields = [name for name in fields if EVENT_FIELDS[name] == "string"]
    raw_values = extract_raw_values(col("payload"), string_fields).alias("written")
    not_corrupt = f"{build_field_sql(CORRUPT_RECORD_COLUMN)} IS NULL"
    return (
        messages.withColumn(
            "parsed", evaluate_once(struct(*parsed_by_topic, raw_values))
        )
        .withColumn(
            "is_object",
            evaluate_once(is_parsed_object(col("payload"), expr(not_corrupt))),
        )
        .selectExpr(
            *map(quote_identifier, messages.columns),
            *[f"{build_value_sql(name)} AS {name}" for name in fields],
            "is_object",
            f"is_object AND NOT {not_corrupt} AS is_mistyped",
        )
    )


def with_fields(messages: DataFrame, fields: Columns) -> DataFrame:
    """Add top-level ``fields`` from well-formed payloads, regardless of topic."""
    string_fields = [
        name for name, data_type in fields.items() if data_type == "string"
    ]
    columns = {name: col(f"parsed.{name}") for name in fields}
    columns |= {
        name: coalesce(col("written")[name], columns[name]) for name in string_fields
    }
    return (
        messages.withColumn(
            "parsed", evaluate_once(parse_fields(col("payload"), fields))
        )
        .withColumn(
            "written", evaluate_once(extract_raw_values(col("payload"), string_fields))
        )
        .withColumns(columns)
        .drop("parsed", "written")
    )


def serialize_event() -> Column:
    """Serialize the row's declared fields as a single-line JSON object, including null fields."""
    return coalesce(
        *[
            when(
                col("topic") == topic,
                to_json(struct(*fields), {"ignoreNullFields": "false"}),
            )
            for topic, fields in TOPIC_FIELDS.items()
        ]
    )


def encode(events: DataFrame) -> DataFrame:
    """Serialize typed events into messages for publishing. ``decode`` is the inverse."""
    null_key = lit(None).cast("string")
    return events.select(
        "topic", serialize_event().alias("payload"), null_key.alias("key")
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the ``event_at`` timestamp and its UTC ``date`` and ``hour``; null if unparseable."""
    return events.withColumn(
        "event_at", evaluate_once(parse_instant(col("event_time")))
    ).withColumns({"date": to_date("event_at"), "hour": hour("event_at")})


def filter_timestamped_events(events: DataFrame, *topics: str) -> DataFrame:
    """Apply ``with_event_time`` and keep events with a valid timestamp, in ``topics`` if given."""
    if topics:
        events = events.where(col("topic").isin(*topics))
    return with_event_time(events).where(col("event_at").isNotNull())


def prune_date_partitions(
    events: DataFrame, day: date, days_before: int, days_after: int
) -> DataFrame:
    """Prune partitions outside the date range around ``day``. No-op without a ``date`` column."""
    if "date" not in events.columns:
        return events
    return events.where(
        col("date").between(day - timedelta(days_before), day + timedelta(days_after))
    )


def event_amount() -> Column:
    """Return the amount of an order or payment event, or null for a user event."""
    return coalesce("order_amount", "payment_amount")
