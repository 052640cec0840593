"""Parse scenario templates and generate synthetic events from them for load tests and demos.

A template document is a JSON object mapping each topic to an array of events. The ``documents``
DataFrame has the columns ``template_id`` and ``body``.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    create_map,
    current_timestamp,
    explode,
    from_json,
    json_object_keys,
    lit,
    map_concat,
    map_filter,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    when,
)

from cartlake.functions import strict_json
from cartlake.functions.columns import evaluate_once
from cartlake.functions.times import format_instant
from cartlake.operators.events import with_fields
from cartlake.schemas import Columns

# Timestamp fields that are also set to the new event time, but only when present in the event.
OPTIONAL_TIME_FIELDS = ("created_at", "processed_at", "registered_at")
# Together with the topic, these identify a message's template event and replay cycle.
REPLAY_KEY_COLUMNS: Columns = {
    "template_id": "bigint",
    "position": "int",
    "cycle": "int",
}


def explode_templates(documents: DataFrame) -> DataFrame:
    """Return one row per event: ``template_id``, ``topic``, 1-based ``position``, ``payload``."""
    # The raw JSON strings preserve the original values; the variants provide their types.
    parsed = col("members")[col("topic")].try_cast("array<struct<event_id: string>>")
    payloads = transform(
        from_json("text", "array<string>"), strict_json.unquote_numbers
    )
    topics = from_json(strict_json.quote_numbers(col("body")), "map<string, string>")
    events = arrays_zip(payloads.alias("text"), parsed.alias("parsed"))
    return (
        # Documents are highly compressed, so one file split expands to too much data for a task.
        documents.repartition("template_id")
        .withColumn(
            "members", evaluate_once(strict_json.parse_variant_map(col("body")))
        )
        .where(col("members").isNotNull())
        .select("*", explode(topics).alias("topic", "text"))
        .select("template_id", "topic", posexplode(events).alias("index", "event"))
        .where(col("event.parsed").isNotNull())
        .selectExpr(
            "template_id", "topic", "index + 1 AS position", "event.text AS payload"
        )
    )


def filter_malformed_documents(documents: DataFrame) -> DataFrame:
    """Return documents that produce no events because they are not exactly one JSON object."""
    return documents.where(~strict_json.is_object(col("body")))


def extract_event_fields(events: DataFrame) -> DataFrame:
    """Replace each template event's payload with its main fields and key count."""
    string_fields = ("event_id", "event_type", "event_time", "user_id", "order_id")
    fields = dict.fromkeys(string_fields, "string") | {
        "order_amount": "double",
        "payment_amount": "double",
    }
    key_count = size(json_object_keys("payload"))
    return (
        with_fields(events, fields).withColumn("key_count", key_count).drop("payload")
    )


def generate_events(
    events: DataFrame,
    cycles: int,
    event_time: str | None = None,
    seed: str | None = None,
) -> DataFrame:
    """Copy each template event once per ``cycle``, with new ids and the given ``event_time``.

    All other fields keep their values and JSON types. ``event_time`` defaults to now. Ids are
    derived from ``seed`` (random by default), the topic and the replay key, so a retried task
    produces the same ids. The message ``key`` holds the replay key as JSON.
    """
    if cycles < 1:
        raise ValueError("A replay needs at least one cycle.")
    seed = seed or uuid.uuid4().hex
    time_json = strict_json.to_json_string(
        lit(event_time) if event_time else format_instant(current_timestamp())
    )
    retained_fields = map_filter(
        strict_json.parse_json_text_map(col("payload")),
        lambda key, _: ~key.isin("event_id", "trace_id", "event_time"),
    )
    updated_fields = map_concat(
        create_map(lit("event_time"), time_json),
        transform_values(
            retained_fields,
            lambda key, value: when(
                key.isin(*OPTIONAL_TIME_FIELDS), time_json
            ).otherwise(value),
        ),
    )
    ids = struct(
        concat_ws(
            "-", substring("topic", 1, 3), _deterministic_uuid(f"{seed}/event")
        ).alias("event_id"),
        concat_ws("-", lit("trace"), _deterministic_uuid(f"{seed}/trace")).alias(
            "trace_id"
        ),
    )
    # Serialize the shared fields once per template event; each copy only adds its ids.
    return (
        events.withColumn("payload", strict_json.to_json_object(updated_fields))
        .withColumn("cycle", explode(sequence(lit(1), lit(cycles))))
        .withColumn(
            "payload", strict_json.merge_json_objects(to_json(ids), col("payload"))
        )
        .withColumn("key", to_json(struct(*REPLAY_KEY_COLUMNS)))
    )


def _deterministic_uuid(namespace: str) -> Column:
    """Build a UUID in version 4 format from a hash of ``namespace``, the replay key and topic."""
    hash_input = concat_ws("/", lit(namespace), *REPLAY_KEY_COLUMNS, "topic")
    return regexp_replace(
        sha2(hash_input, 256), "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-4$3-a$4-$5"
    )
