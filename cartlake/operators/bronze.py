"""Partitioning of messages for the raw layer, and inspection of raw files.

An ``objects`` argument has one row per raw file: ``object_key``, ``written_at``, ``body``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    crc32,
    explode,
    expr,
    format_string,
    input_file_name,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    size,
    split,
    when,
)

from cartlake.functions.columns import is_blank
from cartlake.operators.events import decode, filter_subscribed, with_event_time
from cartlake.sources.raw import FOLDER_COLUMNS

UNKNOWN = "unknown"


def filter_ingestible(messages: DataFrame) -> DataFrame:
    """Return the messages to ingest into the raw layer: subscribed, with a non-blank payload."""
    return filter_subscribed(messages).where(~is_blank("payload"))


def assign_partitions(messages: DataFrame) -> DataFrame:
    """Add string ``date`` and ``hour`` partition columns to each ingestible message.

    Messages are partitioned by their own event time, regardless of batch boundaries. Those without
    a parseable timestamp go to the ``unknown`` partition instead of being dropped.
    """
    timestamped = with_event_time(decode(filter_ingestible(messages), ["event_time"]))
    return timestamped.select(
        *[name for name in messages.columns if name not in ("date", "hour")],
        coalesce(col("date").cast("string"), lit(UNKNOWN)).alias("date"),
        coalesce(lpad(col("hour").cast("string"), 2, "0"), lit(UNKNOWN)).alias("hour"),
    )


def partition_path() -> Column:
    """Build a row's partition path, relative to the raw layer root."""
    return format_string("topic=%s/date=%s/hour=%s/", *FOLDER_COLUMNS)


def with_partition_columns(objects: DataFrame) -> DataFrame:
    """Add string ``topic``, ``date`` and ``hour`` columns parsed from each object key."""
    return objects.withColumns(
        {
            name: regexp_extract("object_key", f"{name}=([^/]*)/", 1)
            for name in FOLDER_COLUMNS
        }
    )


def explode_lines(objects: DataFrame) -> DataFrame:
    """Return one row per non-empty line, as ``payload``, with its file's partition columns."""
    return with_partition_columns(objects).select(
        *FOLDER_COLUMNS, explode(_non_empty_lines()).alias("payload")
    )


def partition_inventory(objects: DataFrame) -> DataFrame:
    """Return file, line and byte counts and the first and last write time for each partition."""
    return (
        with_partition_columns(objects)
        .groupBy(*FOLDER_COLUMNS)
        .agg(
            count("*").alias("objects"),
            F.sum(size(_non_empty_lines())).alias("lines"),
            F.sum(octet_length("body")).alias("bytes"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
    )


def partition_fingerprints(lines: DataFrame) -> DataFrame:
    """Return file, line and byte counts and an order-independent checksum for each partition."""
    return (
        lines.withColumn("file", input_file_name())
        .groupBy(*FOLDER_COLUMNS)
        .agg(
            count_distinct("file").alias("files"),
            count("*").alias("lines"),
            F.sum(octet_length("payload")).alias("bytes"),
            _wrapping_sum(crc32(col("payload").cast("binary"))).alias("checksum"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its schema fields, preserving malformed lines in ``corrupt_record``."""
    is_malformed = ~col("is_object") | col("is_mistyped")
    return (
        decode(lines)
        .withColumn("corrupt_record", when(is_malformed, col("payload")))
        .drop("payload", "is_object", "is_mistyped")
    )


def audit_delivery(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile the message log with the raw layer, returning payloads whose counts differ.

    Both sides are counted in one aggregation, which avoids join skew on heavily repeated payloads.
    """
    sent = filter_ingestible(messages).select(
        "topic", "payload", "message_id", lit(True).alias("in_log")
    )
    stored = lines.select("topic", "payload", lit(False).alias("in_log"))
    finding = (
        when(col("stored") < col("sent"), "lost")
        .when(col("sent") == 0, "unexpected")
        .otherwise("duplicated")
    )
    return (
        sent.unionByName(stored, allowMissingColumns=True)
        .groupBy("topic", col("payload").alias("line"))
        .agg(
            count_if("in_log").alias("sent"),
            count_if(~col("in_log")).alias("stored"),
            F.min("message_id").alias("first_message_id"),
        )
        .where(col("sent") != col("stored"))
        .select(
            "topic",
            "line",
            "sent",
            "stored",
            finding.alias("finding"),
            "first_message_id",
        )
    )


def _non_empty_lines() -> Column:
    return array_remove(split("body", "\n"), "")


def _wrapping_sum(value: Column) -> Column:
    """Sum modulo 2**63, since the checksums of a few billion lines would overflow a bigint."""
    return (F.sum(value.cast("decimal(10, 0)")) % expr(f"{2**63}BD")).cast("bigint")
