"""Order-level transforms: state, status history, revenue, reconciliation and attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
    unix_micros,
    when,
)

from cartlake.functions.columns import extract_struct_fields, nulls_last_sort_key
from cartlake.functions.times import DAY, MINUTE
from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.sequences import asof_join, collapse_runs
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC, Columns

PAYMENT_DEADLINE = 30 * MINUTE

_STATE_VALUE_COLUMNS = ("order_status", "order_amount", "currency", "user_id")
ORDER_STATE_COLUMNS: Columns = {
    "order_id": "string",
    "order_status": "string",
    "order_amount": "double",
    "currency": "string",
    "user_id": "string",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "events": "bigint",
    "date": "date",
}


def filter_valid_order_events(events: DataFrame) -> DataFrame:
    """Keep order events with a non-null ``order_id`` and a valid timestamp."""
    return filter_timestamped_events(events, ORDERS_TOPIC).where(
        col("order_id").isNotNull()
    )


def order_state_changes(events: DataFrame) -> DataFrame:
    """Convert each order event to a single-event order state."""
    return filter_valid_order_events(events).withColumns(
        {"first_time": col("event_at"), "last_time": col("event_at"), "events": lit(1)}
    )


def combine_order_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per order with its latest values, time range and event count.

    ``date`` is the date of the order's first event.
    """
    latest_first = struct(
        -unix_micros("last_time"),
        nulls_last_sort_key(*_STATE_VALUE_COLUMNS).alias("state"),
    )
    return (
        states.groupBy("order_id")
        .agg(
            F.min(latest_first).alias("newest"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
        .select(
            "*",
            *extract_struct_fields("newest.state", *_STATE_VALUE_COLUMNS),
            to_date("first_time").alias("date")
        )
        .select(*ORDER_STATE_COLUMNS)
    )


def status_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order status, each row valid until the next status change.

    Events with the same timestamp are ordered CREATED, then COMPLETED, then CANCELLED.
    """
    statuses = filter_valid_order_events(events).where(col("order_status").isNotNull())
    return collapse_runs(statuses, "order_id", "order_status").select(
        "order_id",
        col("run").cast("int").alias("version"),
        "order_status",
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
        isnull("run_end").alias("is_current"),
    )


def net_revenue(events: DataFrame) -> DataFrame:
    """Compute revenue per date and currency, counting each order once at its first completion.

    The net amount excludes orders that were cancelled at any time.
    """
    is_completed = col("order_status") == "COMPLETED"
    completion = when(
        is_completed, nulls_last_sort_key("event_at", "order_amount", "currency")
    )
    amount = coalesce("completion.order_amount", lit(0.0))
    return (
        filter_valid_order_events(events)
        .where(col("order_status").isin("COMPLETED", "CANCELLED"))
        .groupBy("order_id")
        .agg(
            F.min(completion).alias("completion"),
            bool_or(~is_completed).alias("cancelled"),
        )
        .where(col("completion").isNotNull())
        .groupBy(to_date("completion.event_at").alias("date"), "completion.currency")
        .agg(
            count("*").alias("completed_orders"),
            count_if("cancelled").alias("cancelled_orders"),
            F.sum(amount).alias("gross_amount"),
            F.sum(when(col("cancelled"), 0.0).otherwise(amount)).alias("net_amount"),
        )
    )


def reconcile_payments(events: DataFrame) -> DataFrame:
    """Return a ``verdict`` per order id on whether it was paid exactly once for the exact amount.

    Events with invalid timestamps are included, since the amount owed does not depend on event
    time. Both topics go through the same two aggregations, which avoids a join.
    """
    successful_id = when(col("payment_status") == "SUCCESS", col("payment_id"))
    verdict = (
        when(~col("ordered"), "no_order")
        .when(col("payments") == 0, "unpaid")
        .when(col("payments") > 1, "multiple_payments")
        .when(isnull("order_amount") | isnull("paid_amount"), "amount_unknown")
        .when(col("order_amount") != col("paid_amount"), "amount_mismatch")
        .otherwise("matched")
    )
    return (
        events.where(
            col("topic").isin(ORDERS_TOPIC, PAYMENTS_TOPIC)
            & col("order_id").isNotNull()
        )
        .groupBy("order_id", successful_id.alias("successful_id"))
        .agg(
            bool_or(col("topic") == ORDERS_TOPIC).alias("ordered"),
            F.max("order_amount").alias("order_amount"),
            F.max(when(successful_id.isNotNull(), col("payment_amount"))).alias(
                "worth"
            ),
        )
        .groupBy("order_id")
        .agg(
            bool_or("ordered").alias("ordered"),
            F.max("order_amount").alias("order_amount"),
            count("successful_id").alias("payments"),
            F.sum("worth").alias("paid_amount"),
        )
        .withColumn("verdict", verdict)
        .drop("ordered")
    )


def attribute_orders_to_platform(events: DataFrame, lookback: int = DAY) -> DataFrame:
    """Attribute each created order to its user's last platform within ``lookback`` microseconds."""
    created_orders = (
        filter_valid_order_events(events)
        .where(col("order_status") == "CREATED")
        .groupBy("order_id")
        .agg(F.min(nulls_last_sort_key("event_at", "user_id")).alias("first"))
        .select("order_id", "first.user_id", col("first.event_at").alias("ordered_at"))
    )
    platform_events = (
        filter_timestamped_events(events, USERS_TOPIC)
        .where(col("platform").isNotNull())
        .groupBy("user_id", "event_at")
        .agg(F.min("platform").alias("platform"))
    )
    return asof_join(
        created_orders, platform_events, "user_id", col("ordered_at"), lookback
    ).select(
        *created_orders.columns, "mark.platform", col("mark.event_at").alias("seen_at")
    )


def match_payments(
    created_orders: DataFrame,
    successful_payments: DataFrame,
    deadline: int = PAYMENT_DEADLINE,
) -> DataFrame:
    """Match each ``order_id`` and ``ordered_at`` to its first payment within the deadline, if any.

    ``successful_payments`` must have ``order_id`` and ``event_at`` columns. Both inputs are
    deduplicated.
    """
    matched = asof_join(
        created_orders.select("order_id", "ordered_at").distinct(),
        successful_payments.select("order_id", "event_at").distinct(),
        "order_id",
        col("ordered_at"),
        deadline,
        forward=True,
    )
    return matched.select(
        "order_id",
        "ordered_at",
        col("mark.event_at").alias("paid_at"),
        when(isnull("mark"), "timed_out").otherwise("paid").alias("outcome"),
    )
