"""The three daily gold summaries, aggregated from the silver layer.

They count events, not entities: an order created and completed on the same date is counted and
summed twice. ``operators.orders.net_revenue`` counts each order once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cartlake.functions.columns import count_equal
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC, Columns

ACTIVITY_COUNTS = ("total_events", "registrations", "logins", "activities")


def orders_daily(silver: DataFrame) -> DataFrame:
    """Count order events, completions and cancellations per date, and sum all amounts."""
    return (
        silver.where(col("topic") == ORDERS_TOPIC)
        .groupBy("date")
        .agg(
            count("*").alias("total_orders"),
            count_equal("order_status", "COMPLETED").alias("completed_orders"),
            count_equal("order_status", "CANCELLED").alias("cancelled_orders"),
            F.sum("order_amount").alias("total_order_amount"),
        )
    )


def payments_daily(silver: DataFrame) -> DataFrame:
    """Count payment events by status per date, and sum the successful amounts (0 if none)."""
    success_amount = when(
        col("payment_status") == "SUCCESS", col("payment_amount")
    ).otherwise(0.0)
    return (
        silver.where(col("topic") == PAYMENTS_TOPIC)
        .groupBy("date")
        .agg(
            count("*").alias("total_payments"),
            count_equal("payment_status", "SUCCESS").alias("successful_payments"),
            count_equal("payment_status", "FAILED").alias("failed_payments"),
            count_equal("payment_status", "INITIATED").alias("initiated_payments"),
            F.sum(success_amount).alias("total_success_amount"),
        )
    )


def device_activity(silver: DataFrame) -> DataFrame:
    """Count events per user, date and device type. Unlike distinct counts, these are additive."""
    return (
        silver.where(col("topic") == USERS_TOPIC)
        .groupBy("user_id", "date", "device_type")
        .agg(
            count("*").alias("total_events"),
            count_equal("event_type", "USER_REGISTERED").alias("registrations"),
            count_equal("event_type", "USER_LOGIN").alias("logins"),
            count_equal("event_type", "USER_ACTIVITY").alias("activities"),
        )
    )


def roll_up_devices(activity: DataFrame) -> DataFrame:
    """Roll up the output of ``device_activity`` to one row per user and date."""
    return activity.groupBy("user_id", "date").agg(
        *[F.sum(name).alias(name) for name in ACTIVITY_COUNTS],
        count("device_type").alias("device_count"),
    )


def user_activity_daily(silver: DataFrame) -> DataFrame:
    """Return event counts by type and the exact number of device types per user and date."""
    return roll_up_devices(device_activity(silver))


@dataclass(frozen=True)
class SummaryTable:
    """A gold table definition. ``event_count`` names the column that counts source silver rows."""

    table: str
    label: str
    topic: str
    build: Callable[[DataFrame], DataFrame]
    event_count: str
    columns: Columns


ORDER_SUMMARY = SummaryTable(
    table="orders_daily_summary",
    label="orders",
    topic=ORDERS_TOPIC,
    build=orders_daily,
    event_count="total_orders",
    columns={
        "total_orders": "bigint",
        "completed_orders": "bigint",
        "cancelled_orders": "bigint",
        "total_order_amount": "double",
        "date": "date",
    },
)
PAYMENT_SUMMARY = SummaryTable(
    table="payment_daily_summary",
    label="payments",
    topic=PAYMENTS_TOPIC,
    build=payments_daily,
    event_count="total_payments",
    columns={
        "total_payments": "bigint",
        "successful_payments": "bigint",
        "failed_payments": "bigint",
        "initiated_payments": "bigint",
        "total_success_amount": "double",
        "date": "date",
    },
)
USER_SUMMARY = SummaryTable(
    table="user_daily_activity_summary",
    label="users",
    topic=USERS_TOPIC,
    build=user_activity_daily,
    event_count="total_events",
    columns={
        "user_id": "string",
        **dict.fromkeys(ACTIVITY_COUNTS, "bigint"),
        "device_count": "bigint",
        "date": "date",
    },
)
SUMMARIES = (ORDER_SUMMARY, PAYMENT_SUMMARY, USER_SUMMARY)
