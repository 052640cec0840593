"""Streaming jobs that monitor payment failure ratios and unpaid orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    struct,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.columns import count_equal
from cartlake.functions.times import HOUR, micros_between, add_micros, time_bucket
from cartlake.operators.events import filter_timestamped_events, with_event_time
from cartlake.operators.orders import PAYMENT_DEADLINE, match_payments
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, TOPIC_FIELDS
from cartlake.session import checkpointed
from cartlake.sources.lake import Lake
from cartlake.sources.partitions import get_date_partitions
from cartlake.sources.revised import SnapshotTable
from cartlake.sources.tables import AppendTable
from cartlake.sources.upserted import UpsertTable
from cartlake.streaming.runner import FLUSH_INTERVAL, MERGE_INTERVAL, start

EVENT_TIME_TOLERANCE = 2 * HOUR

_WINDOW_COUNT_COLUMNS = ("events", "succeeded", "failed")
_WINDOW_COLUMNS = {
    "window_start": "timestamp",
    "payment_method": "string",
    **dict.fromkeys(_WINDOW_COUNT_COLUMNS, "bigint"),
    "failure_ratio": "double",
    "date": "date",
}
_MATCH_COLUMNS = {
    "order_id": "string",
    "ordered_at": "timestamp",
    "paid_at": "timestamp",
    "outcome": "string",
    "date": "date",
}
_MATCH_EVENT_COLUMNS = {
    "topic": "string",
    "order_id": "string",
    "event_at": "timestamp",
    "date": "date",
}


def failure_windows_table(lake: Lake) -> SnapshotTable:
    return lake.revised_table("payment_failure_windows", _WINDOW_COLUMNS)


def untimely_payments_table(lake: Lake) -> AppendTable:
    columns = TOPIC_FIELDS[PAYMENTS_TOPIC] | {
        "landed_at": "timestamp",
        "landed_date": "date",
    }
    return lake.append_table("untimely_payments", columns, ["landed_date"])


def order_matches_table(lake: Lake) -> UpsertTable:
    def keep_earliest_payment(df: DataFrame) -> DataFrame:
        outcome = when(isnull("paid_at"), "timed_out").otherwise("paid")
        orders_df = df.groupBy("order_id", "ordered_at").agg(
            F.min("paid_at").alias("paid_at")
        )
        return orders_df.withColumns(
            {"outcome": outcome, "date": to_date("ordered_at")}
        )

    return lake.upserted_table(
        "order_payment_matches", _MATCH_COLUMNS, keep_earliest_payment
    )


def monitor_payment_failures(
    events: DataFrame,
    lake: Lake,
    interval: str | None = FLUSH_INTERVAL,
    disorder: int | None = None,
) -> StreamingQuery:
    """Count timely events per payment method over one-hour windows sliding every 15 minutes.

    An event is timely if its event time is within ``EVENT_TIME_TOLERANCE`` of its ``landed_at``. By
    default every window stays open, at 96 state rows per method per day, so rows may arrive in any
    order. If the stream is ordered by ``landed_at`` to within ``disorder`` microseconds, a
    watermark evicts old window state without dropping any timely event.
    """
    table = failure_windows_table(lake)
    df = filter_timestamped_events(events, PAYMENTS_TOPIC).where(_is_timely())
    if disorder is not None:
        df = df.withWatermark(
            "event_at", f"{2 * EVENT_TIME_TOLERANCE + disorder} microseconds"
        )
    counts_df = (
        df.groupBy(window("event_at", "1 hour", "15 minutes"), "payment_method")
        .agg(
            count("*").alias("events"),
            count_equal("payment_status", "SUCCESS").alias("succeeded"),
            count_equal("payment_status", "FAILED").alias("failed"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "failure_ratio": col("failed") / col("events"),
                "date": to_date("window.start"),
            }
        )
    )

    def keep_max_counts(versions_df: DataFrame) -> DataFrame:
        measures = F.max(struct(*_WINDOW_COUNT_COLUMNS, "failure_ratio")).alias(
            "measures"
        )
        windows_df = versions_df.groupBy("window_start", "payment_method", "date").agg(
            measures
        )
        return windows_df.select("*", "measures.*")

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        # Merge replayed batches too: a batch must be consumed for its state to be committed.
        existing_df = table.read(get_date_partitions(batch_df))
        table.replace(
            keep_max_counts(existing_df.unionByName(batch_df.select(*table.columns)))
        )

    return start(counts_df, lake, "failure_windows", write_batch, interval)


def quarantine_untimely_payments(
    events: DataFrame, lake: Lake, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Quarantine payment events whose event time excludes them from the failure windows."""
    payments_df = with_event_time(events.where(col("topic") == PAYMENTS_TOPIC))
    untimely_df = payments_df.where(~_is_timely()).withColumn(
        "landed_date", to_date("landed_at")
    )
    write_batch = untimely_payments_table(lake).append
    return start(
        untimely_df, lake, "untimely_payments", write_batch, interval, cache=False
    )


def match_orders_to_payments(
    events: DataFrame, lake: Lake, interval: str | None = MERGE_INTERVAL
) -> StreamingQuery:
    """Maintain a table recording whether each created order was paid within the deadline.

    ``events`` is the union of the order and payment streams. A stream-stream join would have to
    drop late rows, and would explode on a heavily duplicated order id. Instead both sides are
    stored by date, and each batch rematches only its own order ids in the same and adjacent time
    buckets. An order and a payment match once both have arrived, and the earliest match is kept.
    """
    matches_table = order_matches_table(lake)
    events_table = lake.append_table(
        "orders_and_payments", _MATCH_EVENT_COLUMNS, ["date"]
    )
    bucket = time_bucket("event_at", PAYMENT_DEADLINE).alias("slice")
    lookup_times = array(
        *[add_micros("event_at", step * PAYMENT_DEADLINE) for step in (-1, 0, 1)]
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        events_table.append(batch_df, load_id)
        lookup_df = batch_df.select("order_id", explode(lookup_times).alias("event_at"))
        related_df = checkpointed(
            events_table.read(
                get_date_partitions(lookup_df.select(to_date("event_at").alias("date")))
            )
            .select("*", bucket)
            .join(
                lookup_df.select("order_id", bucket).distinct(),
                ["order_id", "slice"],
                "semi",
            )
        )
        orders_df = related_df.where(col("topic") == ORDERS_TOPIC).selectExpr(
            "*", "event_at AS ordered_at"
        )
        matches_table.merge(
            match_payments(orders_df, related_df.where(col("topic") == PAYMENTS_TOPIC)),
            load_id,
        )

    is_created_or_paid = (col("order_status") == "CREATED") | (
        col("payment_status") == "SUCCESS"
    )
    df = filter_timestamped_events(
        events.where(is_created_or_paid & col("order_id").isNotNull())
    )
    return start(
        df.select(*_MATCH_EVENT_COLUMNS), lake, "order_matches", write_batch, interval
    )


def _is_timely() -> Column:
    return (
        F.abs(micros_between("event_at", "landed_at")) <= EVENT_TIME_TOLERANCE
    ).eqNullSafe(True)
