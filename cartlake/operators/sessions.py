"""Sessionization: group each user's events into sessions separated by an inactivity gap.

A time bucket as wide as the gap cannot contain a session boundary. Events are therefore
pre-aggregated into one partial session per user and bucket, and only those are sorted. With the
default gap, even the most active account has at most 48 partial sessions per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, to_date

from cartlake.functions.columns import count_equal
from cartlake.functions.times import MINUTE, micros_between, add_micros, time_bucket
from cartlake.operators.users import filter_user_events
from cartlake.schemas import ORDERS_TOPIC, USERS_TOPIC

SESSION_GAP = 30 * MINUTE


def build_shopping_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Build sessions across all topics, numbered per user, with an order count and a paid flag."""
    paid = bool_or(col("payment_status").eqNullSafe("SUCCESS")).alias("paid")
    session_window = Window.partitionBy("user_id", "session_number")
    session_aggs = {
        "session_start": F.min("session_start").over(session_window),
        "session_end": F.max("session_end").over(session_window),
        "events": F.sum("events").over(session_window),
        "paid": bool_or("paid").over(session_window),
    }
    created_orders = (
        filter_user_events(events, ORDERS_TOPIC)
        .where(col("order_status") == "CREATED")
        .select("user_id", time_bucket("event_at", gap).alias("slice"), "order_id")
        .distinct()
    )
    session_columns = (
        "user_id",
        "session_number",
        "session_start",
        "session_end",
        "events",
    )
    return (
        _with_session_number(
            _aggregate_time_buckets(filter_user_events(events), gap, paid),
            gap,
            "user_id",
        )
        .withColumns(session_aggs)
        .join(created_orders, ["user_id", "slice"], "left")
        .groupBy(*session_columns, "paid")
        .agg(count_distinct("order_id").alias("orders"))
        .select(*session_columns, "orders", "paid")
    )


def build_partial_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Build partial sessions from the user topic. If ``gap`` divides a day, none spans midnight."""
    logins = count_equal("event_type", "USER_LOGIN").alias("logins")
    partial_sessions = _aggregate_time_buckets(
        filter_user_events(events, USERS_TOPIC), gap, logins
    )
    return partial_sessions.withColumn("date", to_date("session_start")).drop("slice")


def merge_sessions_within_dates(
    partial_sessions: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Merge each date's partial or existing sessions that overlap or are at most ``gap`` apart."""
    return _merge_partial_sessions(partial_sessions, gap, "user_id", "date")


def merge_sessions_across_midnight(
    daily_sessions: DataFrame, gap: int = SESSION_GAP
) -> DataFrame:
    """Merge the output of ``merge_sessions_within_dates`` into complete sessions.

    Only the few sessions near midnight are shuffled.
    """
    earliest = add_micros("session_start", -gap)
    latest = add_micros("session_end", gap)
    near_midnight = to_date(earliest) != to_date(latest)
    sessions = daily_sessions.drop("date")
    merged = _merge_partial_sessions(sessions.where(near_midnight), gap, "user_id")
    return sessions.where(~near_midnight).unionByName(merged)


def find_bursts(events: DataFrame, gap: int, **conditions: Column) -> DataFrame:
    """Find each user's bursts of events at most ``gap`` apart and count matches per condition."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return (
        _with_session_number(
            _aggregate_time_buckets(events, gap, *counts), gap, "user_id"
        )
        .groupBy("user_id", "session_number")
        .agg(
            F.min("session_start").alias("started_at"),
            F.max("session_end").alias("ended_at"),
            *[F.sum(name).alias(name) for name in conditions],
        )
        .drop("session_number")
    )


def _merge_partial_sessions(
    partial_sessions: DataFrame, gap: int, *keys: str
) -> DataFrame:
    return (
        _with_session_number(partial_sessions, gap, *keys)
        .groupBy(*keys, "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("logins").alias("logins"),
        )
        .drop("session_number")
    )


def _aggregate_time_buckets(events: DataFrame, gap: int, *aggs: Column) -> DataFrame:
    return events.groupBy("user_id", time_bucket("event_at", gap).alias("slice")).agg(
        F.min("event_at").alias("session_start"),
        F.max("event_at").alias("session_end"),
        count("*").alias("events"),
        *aggs,
    )


def _with_session_number(sessions: DataFrame, gap: int, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("session_start")
    prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "after_pause", micros_between(prev_end, "session_start") > gap
    )
    session_number = count_if("after_pause").over(window) + 1
    return flagged.withColumn("session_number", session_number.cast("int")).drop(
        "after_pause"
    )
