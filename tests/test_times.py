"""Tests for timestamp parsing, formatting, repair and bucketing."""

from datetime import datetime

from pyspark.sql.functions import col

from cartlake.functions.times import (
    HOUR,
    format_instant,
    parse_instant,
    repair_instant,
    time_bucket,
)
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import START, make_df

VALID_TIMESTAMPS = {
    "2026-01-05T10:00:00Z": START,
    "2026-01-05T10:00:00-00:00": START,
    "2026-01-05T15:30:00+05:30": START,
    "2026-01-06T04:00:00+18:00": START,
    "2026-01-05T10:00:00.5Z": START.replace(microsecond=500_000),
    "2026-01-05T10:00:00.999999999Z": START.replace(microsecond=999_999),
    "2026-01-03T22:15:00-05:00": datetime(2026, 1, 4, 3, 15),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2026",
    "10:00:00",
    "T10:00",
    "2026-01-05",
    "2026-01-05T10:00Z",
    "2026-01-05T10:00:00",
    "2026-01-05 10:00:00Z",
    "2026-01-05t10:00:00z",
    " 2026-01-05T10:00:00Z",
    "2026-01-05T10:00:00Z\n",
    "2026-01-05T10:00:00.Z",
    "2026-01-05T10:00:00.1234567890Z",
    "2026-01-05T10:00:00+0530",
    "2026-01-05T10:00:00+05:60",
    "2026-01-05T10:00:00+18:01",
    "2026-01-05T24:00:00Z",
    "2026-01-05T23:59:60Z",
    "2026-02-29T10:00:00Z",
    "2026-13-01T10:00:00Z",
    "２０２６-01-05T10:00:00Z",
]


def texts(spark, values):
    return make_df(spark, {"text": "string"}, [(value,) for value in values])


def test_parses_only_valid_and_complete_timestamps(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    parsed_df = texts(spark, expected).select("text", parse_instant(col("text")))
    assert_same_rows(parsed_df, expected.items())


def test_format_and_parse_round_trip(spark):
    round_tripped = parse_instant(format_instant(parse_instant(col("text"))))
    assert_same_rows(
        texts(spark, VALID_TIMESTAMPS).select("text", round_tripped),
        VALID_TIMESTAMPS.items(),
    )


def test_repairs_only_unambiguous_timestamps(spark):
    expected = [
        (" 1767607200000 ", "epoch_ms", START),
        ("2026-01-05 10:00:00", "reformatted", START),
        ("  2026-01-05 15:30:00+05:30", "reformatted", START),
        ("\t2026-01-05T10:00:00Z", "none", None),
        ("1767607200", "none", None),
        ("2026-01-05", "none", None),
        ("2026-02-30 10:00:00", "none", None),
        (None, "none", None),
    ]
    input_df = texts(spark, [text for text, *_ in expected])
    repaired_df = input_df.withColumn("outcome", repair_instant(col("text")))
    assert_same_rows(repaired_df.select("text", "outcome.*"), expected)


def test_time_bucket_rounds_down_before_and_after_epoch(spark):
    timestamp_col = parse_instant(col("text"))
    input_df = texts(spark, ["1969-12-31T23:59:59Z", "1970-01-01T00:59:59Z"])
    assert to_sorted_rows(input_df.select(time_bucket(timestamp_col, HOUR))) == [
        (-HOUR,),
        (0,),
    ]
