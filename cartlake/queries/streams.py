"""Streaming jobs that replay the dataset in micro-batches, with a restart partway through."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import HOUR
from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.gold import ORDER_SUMMARY, PAYMENT_SUMMARY
from cartlake.operators.silver import parse_valid_events
from cartlake.operators.users import USER_ATTRIBUTES
from cartlake.plans.layers import gold_table
from cartlake.queries.sql_inputs import (
    SILVER_SELECT_LIST,
    WITH_EVENTS,
    WITH_MESSAGES,
    WITH_USER_ROWS,
    session_numbers_sql,
)
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, TOPICS, USERS_TOPIC
from cartlake.sources.dataset import read_events, read_table
from cartlake.sources.lake import MESSAGE_LINEAGE, Lake
from cartlake.streaming import layers, payments, summaries, users
from cartlake.streaming.replay import Replay, run_replays


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into silver, with a dead-letter sink, and return the silver table."""
    lake = Lake.scratch(spark, MESSAGE_LINEAGE)
    replay = _replay_messages(spark, data_dir)
    run_replays([replay], partial(layers.ingest_silver, replay.stream, lake))
    return lake.silver.read()


SILVER_FROM_MESSAGES_SQL = (
    f"{WITH_MESSAGES} SELECT message_id, {SILVER_SELECT_LIST} FROM silver"
)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream and return the unique events."""
    lake = Lake.scratch(spark)
    replay = _replay_messages(spark, data_dir)
    run_replays([replay], partial(layers.deduplicate, replay.stream, lake))
    return layers.unique_events_table(lake).read().drop("date")


def stream_gold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily order summary from the order stream and return it."""
    lake = Lake.scratch(spark)
    replay = _replay_events(spark, data_dir, ORDERS_TOPIC)
    run_replays(
        [replay],
        partial(
            summaries.maintain_order_summary,
            filter_timestamped_events(replay.stream),
            lake,
        ),
    )
    return gold_table(lake, ORDER_SUMMARY).read()


def stream_gold_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily payment summary directly from the raw topic and return it."""
    lake = Lake.scratch(spark)
    replay = _replay_messages(spark, data_dir, [PAYMENTS_TOPIC])
    run_replays(
        [replay],
        partial(
            summaries.maintain_payment_summary, parse_valid_events(replay.stream), lake
        ),
    )
    return gold_table(lake, PAYMENT_SUMMARY).read()


PAYMENT_SUMMARY_FROM_MESSAGES_SQL = f"{WITH_MESSAGES} SELECT * FROM gold_payments"


def stream_gold_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-user daily summary from the activity stream and return it."""
    lake = Lake.scratch(spark)
    replay = _replay_events(spark, data_dir, USERS_TOPIC)
    run_replays(
        [replay],
        partial(
            summaries.maintain_user_summary,
            filter_timestamped_events(replay.stream),
            lake,
        ),
    )
    return summaries.read_user_summary(lake)


def stream_payment_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-method failure ratios in 1-hour sliding windows; quarantine early or late events."""
    lake = Lake.scratch(spark)
    replay = _replay_events(spark, data_dir, PAYMENTS_TOPIC, without=())
    # The replay preserves arrival order, which the watermark relies on.
    start_monitor = partial(
        payments.monitor_payment_failures, replay.stream, lake, disorder=HOUR
    )
    run_replays([replay], start_monitor)
    payments.quarantine_untimely_payments(
        replay.stream, lake, interval=None
    ).awaitTermination()
    return payments.failure_windows_table(lake).read().drop("date")


FAILURE_WINDOWS_SQL = f"""{WITH_EVENTS}
SELECT time_bucket(INTERVAL 15 MINUTES, event_at) - to_minutes(15 * back) AS window_start,
    payment_method, count(*) AS events, count(*) FILTER (payment_status = 'SUCCESS') AS succeeded,
    count(*) FILTER (payment_status = 'FAILED') AS failed, failed / count(*) AS failure_ratio
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM silver)
WHERE topic = 'payment-events'
    AND event_at BETWEEN landed_at - INTERVAL 2 HOURS AND landed_at + INTERVAL 2 HOURS
GROUP BY 1, 2
"""


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the order and payment streams to report whether each order was paid within 30 minutes."""
    lake = Lake.scratch(spark)
    order_replay = _replay_events(spark, data_dir, ORDERS_TOPIC)
    payment_replay = _replay_events(spark, data_dir, PAYMENTS_TOPIC)
    combined_stream = order_replay.stream.unionByName(payment_replay.stream)
    run_replays(
        [order_replay, payment_replay],
        partial(payments.match_orders_to_payments, combined_stream, lake),
    )
    return payments.order_matches_table(lake).read().drop("date")


ORDER_MATCHES_SQL = f"""{WITH_EVENTS}
SELECT created.order_id, created.event_at AS ordered_at, min(success.event_at) AS paid_at,
    if(paid_at IS NULL, 'timed_out', 'paid') AS outcome
FROM silver created LEFT JOIN (FROM silver WHERE payment_status = 'SUCCESS') success
    ON success.order_id = created.order_id
    AND success.event_at BETWEEN created.event_at AND created.event_at + INTERVAL 30 MINUTES
WHERE created.order_status = 'CREATED' AND created.order_id IS NOT NULL GROUP BY 1, 2
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the activity stream, merging sessions as late events arrive."""
    lake = Lake.scratch(spark)
    replay = _replay_events(spark, data_dir, USERS_TOPIC)
    run_replays([replay], partial(users.maintain_sessions, replay.stream, lake))
    return users.read_sessions(lake)


ACTIVITY_SESSIONS_SQL = f"""{WITH_USER_ROWS}
SELECT user_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS events,
    count(*) FILTER (event_type = 'USER_LOGIN') AS logins
FROM {session_numbers_sql("activity")} GROUP BY user_id, session_number
"""


def stream_user_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's last known device, platform, country and login from the stream."""
    lake = Lake.scratch(spark)
    replay = _replay_events(spark, data_dir, USERS_TOPIC)
    run_replays([replay], partial(users.maintain_latest_state, replay.stream, lake))
    state_df = users.user_state_table(lake).read()
    return state_df.select("user_id", "last_seen", "last_login", *USER_ATTRIBUTES)


USER_STATES_SQL = f"""{WITH_USER_ROWS}
SELECT user_id, max(event_at) AS last_seen,
    max(event_at) FILTER (event_type = 'USER_LOGIN') AS last_login,
    any_value(device_type ORDER BY event_at DESC, device_type DESC) AS device_type,
    any_value(platform ORDER BY event_at DESC, platform DESC) AS platform,
    any_value(location_country ORDER BY event_at DESC, location_country DESC) AS location_country
FROM activity GROUP BY user_id
"""


def _replay_messages(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = TOPICS
) -> Replay:
    messages_df = read_table(spark, data_dir, "topic_messages")
    return Replay(messages_df.where(messages_df["topic"].isin(*topics)), "arrived_at")


def _replay_events(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    without: tuple = ("event_id", "trace_id"),
) -> Replay:
    """Build a replay of a topic, by default dropping the two ID columns that dominate row size."""
    return Replay(read_events(spark, data_dir, topic).drop(*without), "landed_at")
