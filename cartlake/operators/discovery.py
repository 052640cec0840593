"""Schema inference and schema drift detection for JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_zip_with,
    size,
    sort_array,
    struct,
    when,
)

from cartlake.functions.columns import evaluate_once
from cartlake.functions.strict_json import (
    is_type_compatible,
    get_variant_type,
    parse_variant_map,
    extract_typed_value,
)
from cartlake.operators.events import filter_subscribed
from cartlake.schemas import TOPIC_FIELDS

PARTITION_COLUMNS = ("date", "hour")
OBSERVED_TYPE_COLUMNS = {
    "topic": "string",
    "column_name": "string",
    "kind": "string",
    "lines": "bigint",
}


def extract_observed_types(lines: DataFrame) -> DataFrame:
    """Return an ``OBSERVED_TYPE_COLUMNS`` row per top-level key and partition column of each line."""
    partition_entries = [
        struct(lit(name).alias("key"), lit("").cast("variant").alias("value"))
        for name in PARTITION_COLUMNS
    ]
    return (
        _parse_json_objects(lines)
        .select(
            "topic", inline(concat(map_entries("members"), array(*partition_entries)))
        )
        .select("topic", "key", get_variant_type(col("value")), lit(1))
        .toDF(*OBSERVED_TYPE_COLUMNS)
    )


def aggregate_type_counts(seen: DataFrame) -> DataFrame:
    return seen.groupBy("topic", "column_name", "kind").agg(
        F.sum("lines").alias("lines")
    )


def infer_column_types(seen: DataFrame) -> DataFrame:
    """Infer the narrowest ``data_type`` per topic and key that fits all types in ``seen``.

    The partition columns ``date`` and ``hour`` shadow payload keys with the same names.
    """
    observed_types = sort_array(collect_set("kind"))
    data_type = (
        when(size(observed_types) == 1, observed_types[0])
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        seen.groupBy("topic", "column_name")
        .agg(data_type.alias("data_type"), F.sum("lines").alias("lines"))
        .withColumn("is_partition", col("column_name").isin(*PARTITION_COLUMNS))
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count missing, extra and retyped keys per topic and schema version, with first-seen times.

    A declared key with an explicit null value does not count as drift.
    """

    def classify_drift(_: Column, value: Column, declared_type: Column) -> Column:
        return (
            when(declared_type.isNull(), "extra")
            .when(value.isNull(), "missing")
            .when(
                ~is_type_compatible(get_variant_type(value), declared_type),
                "type_changed",
            )
        )

    drift_by_field = map_filter(
        map_zip_with("members", _declared_types(), classify_drift),
        lambda _, drift: drift.isNotNull(),
    )
    return (
        _parse_json_objects(filter_subscribed(messages))
        .select(
            "topic",
            extract_typed_value(col("members")["schema_version"], "bigint").alias(
                "schema_version"
            ),
            "arrived_at",
            explode(drift_by_field).alias("field", "drift"),
        )
        .groupBy("topic", "schema_version", "field", "drift")
        .agg(count("*").alias("messages"), F.min("arrived_at").alias("first_seen"))
    )


def _parse_json_objects(messages: DataFrame) -> DataFrame:
    parsed = messages.withColumn(
        "members", evaluate_once(parse_variant_map(col("payload")))
    )
    return parsed.where(col("members").isNotNull())


def _declared_types() -> Column:
    """Return a map from field name to declared type for the row's topic."""
    return coalesce(
        *[
            when(
                col("topic") == topic,
                map_from_arrays(lit(list(fields)), lit(list(fields.values()))),
            )
            for topic, fields in TOPIC_FIELDS.items()
        ]
    )
