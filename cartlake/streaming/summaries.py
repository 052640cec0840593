"""Streaming jobs that maintain the gold summaries, updating past dates when events arrive late.

Each job consumes a silver stream from the beginning and is the only writer of its target table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.operators.gold import (
    ACTIVITY_COUNTS,
    ORDER_SUMMARY,
    PAYMENT_SUMMARY,
    USER_SUMMARY,
    SummaryTable,
    device_activity,
)
from cartlake.plans.layers import gold_table
from cartlake.sources.lake import Lake
from cartlake.sources.upserted import UpsertTable
from cartlake.streaming.runner import FLUSH_INTERVAL, MERGE_INTERVAL, start

_DEVICE_KEYS = {"user_id": "string", "device_type": "string", "date": "date"}


def maintain_order_summary(
    silver: DataFrame, lake: Lake, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Incrementally update the daily order summary."""
    return _maintain_daily_summary(ORDER_SUMMARY, silver, lake, interval)


def maintain_payment_summary(
    silver: DataFrame, lake: Lake, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Incrementally update the daily payment summary."""
    return _maintain_daily_summary(PAYMENT_SUMMARY, silver, lake, interval)


def maintain_user_summary(
    silver: DataFrame, lake: Lake, interval: str | None = MERGE_INTERVAL
) -> StreamingQuery:
    """Incrementally update the per-user summary, with exact distinct device counts.

    Streaming aggregations do not support exact distinct counts, and state keyed by user and date
    would never expire. Instead, each micro-batch merges its per-device counts into a table, and
    the summary is a view over that table.
    """
    activity_table = device_activity_table(lake)
    read_user_summary(lake)

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        activity_table.merge(device_activity(batch_df), load_id)

    projected_df = silver.select("topic", "event_type", *_DEVICE_KEYS)
    return start(
        projected_df, lake, USER_SUMMARY.table, upsert_batch, interval, cache=False
    )


def device_activity_table(lake: Lake) -> UpsertTable:
    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_DEVICE_KEYS).agg(
            *[F.sum(c).alias(c) for c in ACTIVITY_COUNTS]
        )

    columns = dict.fromkeys(ACTIVITY_COUNTS, "bigint") | _DEVICE_KEYS
    return lake.upserted_table("user_daily_device_activity", columns, sum_counts)


def read_user_summary(lake: Lake) -> DataFrame:
    """Register and return the summary view that ``maintain_user_summary`` keeps up to date."""
    view_name = gold_table(lake, USER_SUMMARY).name
    parts = device_activity_table(lake).parts
    parts.register()
    sum_exprs = ", ".join(f"sum({column}) AS {column}" for column in ACTIVITY_COUNTS)
    lake.spark.sql(f"""
        CREATE OR REPLACE VIEW {view_name} AS
        SELECT user_id, {sum_exprs}, count(DISTINCT device_type) AS device_count, date
        FROM {parts.name} GROUP BY user_id, date""")
    return lake.spark.table(view_name)


def _maintain_daily_summary(
    summary: SummaryTable, silver: DataFrame, lake: Lake, interval: str | None
) -> StreamingQuery:
    """Run the summary's batch aggregation as a streaming query.

    The state holds one row per date, so no watermark is needed and late events are never dropped.
    """
    table = gold_table(lake, summary)

    def write_batch(updates_df: DataFrame, load_id: str) -> None:
        # Write replayed batches too: Spark only commits a batch's state if the batch is consumed.
        table.replace(updates_df)

    return start(
        summary.build(silver), lake, summary.table, write_batch, interval, cache=False
    )
