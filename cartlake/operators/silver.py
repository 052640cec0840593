"""Validation, deduplication and repair of events for the wide silver table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    raise_error,
    struct,
    try_variant_get,
    unix_micros,
    when,
)

from cartlake.functions.columns import (
    extract_struct_fields,
    is_blank,
    nulls_last_sort_key,
    evaluate_once,
)
from cartlake.functions.strict_json import parse_variant_map, extract_typed_value
from cartlake.functions.times import format_instant, parse_instant, repair_instant
from cartlake.operators.events import (
    event_amount,
    decode,
    serialize_event,
    filter_subscribed,
    filter_timestamped_events,
    with_event_time,
)
from cartlake.schemas import EVENT_FIELDS, SILVER_COLUMNS, Columns

MALFORMED_TIME_PREFIX = "Malformed event_time: "

# Columns added in schema version 2, mapped to their data types and payload paths.
VERSION_2_FIELDS = {
    "coupon_code": ("string", "coupon_code"),
    "app_version": ("string", "app_version"),
    "discount_amount": ("double", "discount_amount"),
    "saved_method": ("boolean", "saved_method"),
    "gateway_name": ("string", "gateway.name"),
}

MERGED_COLUMNS: Columns = {
    "landed_at": "timestamp",
    "first_load": "int",
    "last_load": "int",
} | SILVER_COLUMNS

_VALIDATED_FIELDS = [
    "event_time",
    *[n for n, dtype in EVENT_FIELDS.items() if dtype != "string"],
]
_TIE_BREAKERS = ("topic", "event_time", "user_id", "amount", "device_type")


class ValidationResult(NamedTuple):
    """Input rows split into accepted and rejected. Rejects have a ``reason`` and a ``payload``."""

    accepted: DataFrame
    rejected: DataFrame


def validate_events(events: DataFrame) -> ValidationResult:
    """Split typed events by timestamp validity. Rejected events are serialized as JSON."""
    return ValidationResult(
        filter_timestamped_events(events),
        _get_rejected_rows(events, _time_rejection_reason()),
    )


def validate_messages(
    messages: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> ValidationResult:
    """Split messages from the event topics into typed events and unmodified rejected messages.

    Each output scans and parses the messages separately unless ``materialize`` is provided. It
    receives the decoded rows, including rejects with their ``reason``, and returns a stored copy.
    """
    fields = tuple(EVENT_FIELDS) if materialize else _VALIDATED_FIELDS
    validated = _with_rejection_reason(decode(filter_subscribed(messages), fields))
    if materialize:
        validated = materialize(validated)
    return ValidationResult(
        parse_valid_events(validated if materialize else messages),
        validated.where(col("reason").isNotNull()).select(*messages.columns, "reason"),
    )


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Return typed events for payloads that are strict, well-typed JSON with a valid timestamp.

    Messages that are already decoded are not parsed again.
    """
    decoded = (
        messages
        if "is_mistyped" in messages.columns
        else decode(filter_subscribed(messages))
    )
    return filter_timestamped_events(decoded.where(~col("is_mistyped")))


def has_malformed_time() -> Column:
    """Check whether ``event_time`` is non-null but invalid. An empty string counts as malformed."""
    return col("event_time").isNotNull() & parse_instant(col("event_time")).isNull()


def validate_events_strict(events: DataFrame) -> ValidationResult:
    """Fail the job on a malformed timestamp instead of rejecting rows.

    Events with a missing timestamp are accepted with a null date and hour.
    """
    error = raise_error(concat(lit(MALFORMED_TIME_PREFIX), "event_time"))
    date = coalesce("date", when(has_malformed_time(), error))
    return ValidationResult(
        with_event_time(events).withColumn("date", date),
        validate_events(events).rejected.limit(0),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest landed row per event id, with its occurrence count in ``copies``.

    Rows without an id cannot be deduplicated, so they are all retained and skip the shuffle.
    """
    df = filter_timestamped_events(events).select(*SILVER_COLUMNS, "landed_at")
    deduplicated = _deduplicate_by_rank(
        df.where(~is_blank("event_id")), col("landed_at"), count("*").alias("copies")
    )
    without_id = df.where(is_blank("event_id")).withColumn(
        "copies", lit(1).cast("bigint")
    )
    return deduplicated.unionByName(without_id)


def validate_for_merge(events: DataFrame) -> ValidationResult:
    """Validate like ``validate_events``, also rejecting rows without the ``event_id`` merge key."""
    reason = _time_rejection_reason().when(is_blank("event_id"), "missing_id")
    return ValidationResult(
        filter_timestamped_events(events).where(~is_blank("event_id")),
        _get_rejected_rows(events, reason),
    )


def get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest landed version of each event id from rows with ``MERGED_COLUMNS``."""
    return _deduplicate_by_rank(
        rows,
        -unix_micros("landed_at"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )


def with_payload_fields(
    messages: DataFrame, fields: dict[str, tuple[str, str]]
) -> DataFrame:
    """Add payload fields given as ``name: (type, dotted path)``; null if missing or mistyped."""
    columns = {}
    for name, (dtype, path) in fields.items():
        key, dot, subpath = path.partition(".")
        value = try_variant_get(col("members")[key], f"${dot}{subpath}", "variant")
        columns[name] = extract_typed_value(value, dtype)
    parsed = messages.withColumn(
        "members", evaluate_once(parse_variant_map(col("payload")))
    )
    return parsed.withColumns(columns).drop("members")


def with_repair(quarantined: DataFrame) -> DataFrame:
    """Decode quarantined rows and add ``repair`` and ``repaired_time``.

    Only rows rejected solely for a malformed timestamp can be repaired.
    """
    bad_time = when(col("reason") == "bad_time", col("event_time"))
    decoded = decode(quarantined).withColumn(
        "outcome", evaluate_once(repair_instant(bad_time))
    )
    return decoded.select("*", "outcome.*").drop("outcome")


def get_repaired_events(quarantined: DataFrame) -> DataFrame:
    """Return repairable rows as silver rows, with ``event_time`` in the standard format."""
    return filter_timestamped_events(
        with_repair(quarantined).withColumn(
            "event_time", format_instant(col("repaired_time"))
        )
    )


def _time_rejection_reason() -> Column:
    return when(col("event_time").isNull(), "missing_time").when(
        col("event_at").isNull(), "bad_time"
    )


def _get_rejected_rows(events: DataFrame, reason: Column) -> DataFrame:
    rejected = (
        with_event_time(events).withColumn("reason", reason).where(isnotnull("reason"))
    )
    return rejected.withColumn("payload", serialize_event())


def _with_rejection_reason(decoded: DataFrame) -> DataFrame:
    reason = (
        when(is_blank("payload"), "empty")
        .when(~col("is_object"), "bad_json")
        .when(col("is_mistyped"), "bad_type")
        .otherwise(_time_rejection_reason())
    )
    return with_event_time(decoded).withColumn("reason", reason)


def _deduplicate_by_rank(rows: DataFrame, rank: Column, *aggs: Column) -> DataFrame:
    """Keep the row with the lowest ``rank`` per event id, breaking all ties by column values."""
    other_columns = [
        n
        for n in (*SILVER_COLUMNS, "landed_at")
        if n not in (*_TIE_BREAKERS, "event_id")
    ]
    candidate = struct(
        rank.alias("rank"),
        nulls_last_sort_key(*_TIE_BREAKERS).alias("ties"),
        *other_columns,
    )
    return (
        rows.withColumn("amount", event_amount())
        .groupBy("event_id")
        .agg(F.min(candidate).alias("best"), *aggs)
        .select(
            "*",
            *extract_struct_fields("best.ties", *_TIE_BREAKERS),
            *extract_struct_fields("best", *other_columns),
        )
        .drop("best", "amount")
    )
