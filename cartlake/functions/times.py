"""Parse, repair and format event timestamps. The session time zone must be UTC."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    pmod,
    regexp_replace,
    struct,
    timestamp_micros,
    timestamp_millis,
    trim,
    unix_micros,
    when,
)

# Durations, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Matches an ISO-8601 instant with seconds and a time zone.
_ISO_INSTANT_PATTERN = (
    r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_instant(text: Column) -> Column:
    """Parse a valid, complete ISO-8601 instant, returning null for any other input.

    A plain cast is too lenient: it parses ``10:00:00`` as a time on the current date. The regex
    validates the format, and the cast validates the calendar values and the offset.
    """
    return when(text.rlike(_ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def register_parse_instant(spark: SparkSession) -> None:
    """Register the SQL equivalent of ``parse_instant`` as ``from_iso8601_timestamp``."""
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION from_iso8601_timestamp(text string)
        RETURN CASE WHEN text RLIKE r'{_ISO_INSTANT_PATTERN}' THEN try_cast(text AS timestamp) END"""
    )


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 with microseconds and a ``Z`` suffix."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def repair_instant(text: Column) -> Column:
    """Repair a malformed timestamp, returning a struct of ``repair`` and ``repaired_time``.

    After trimming spaces, 13 digits are parsed as epoch milliseconds (``epoch_ms``). A space is
    accepted in place of the ``T``, and a missing time zone defaults to UTC (``reformatted``).
    Anything else is ambiguous and is not repaired (``none``).
    """
    trimmed = trim(text)
    is_epoch = trimmed.rlike(r"\A\d{13}\z")
    normalized = regexp_replace(trimmed, r"\A(.{10}) ", "$1T")
    timestamp = when(is_epoch, timestamp_millis(trimmed.try_cast("bigint"))).otherwise(
        coalesce(parse_instant(normalized), parse_instant(concat(normalized, lit("Z"))))
    )
    repair_type = (
        when(is_epoch, "epoch_ms")
        .when(timestamp.isNotNull(), "reformatted")
        .otherwise("none")
    )
    return struct(repair_type.alias("repair"), timestamp.alias("repaired_time"))


def utc_literal(timestamp: str) -> Column:
    """Create a timestamp literal. A date without a time defaults to midnight."""
    return lit(timestamp).cast("timestamp")


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add a number of microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / SECOND


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the start of the fixed-width bucket containing ``timestamp``, in epoch microseconds."""
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(width_micros))
