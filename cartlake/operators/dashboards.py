"""Dashboard metrics. Each is computed from a single gold summary table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from cartlake.operators.gold import ACTIVITY_COUNTS


def orders_per_day(order_summary: DataFrame) -> DataFrame:
    """Return the daily order event count across all statuses."""
    return order_summary.select("date", "total_orders")


def revenue_trend(order_summary: DataFrame) -> DataFrame:
    """Return the daily total of order event amounts across all statuses and currencies."""
    return order_summary.select("date", "total_order_amount")


def payment_ratio(payment_summary: DataFrame) -> DataFrame:
    """Return daily successes and failures as fractions of all payment events, of any status."""
    return payment_summary.select(
        "date",
        (col("successful_payments") / col("total_payments")).alias("success_ratio"),
        (col("failed_payments") / col("total_payments")).alias("failure_ratio"),
    )


def user_activity(user_summary: DataFrame) -> DataFrame:
    """Return daily active users and activity counts. Null user ids count as a single user."""
    return user_summary.groupBy("date").agg(
        count("*").alias("active_users"),
        *[F.sum(name).alias(name) for name in ACTIVITY_COUNTS]
    )


def rolling_revenue(order_summary: DataFrame) -> DataFrame:
    """Return daily revenue, its 7-day moving average, month-to-date total and week-over-week ratio.

    Each date's amount is exploded onto the next seven dates, which avoids a global sort.
    """
    age = col("age")
    amount = coalesce("total_order_amount", lit(0.0))
    month_to_date_window = Window.partitionBy(trunc("date", "month")).orderBy("date")
    return (
        order_summary.withColumn("age", explode(sequence(lit(0), lit(7))))
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            F.sum(when(age == 0, amount)).alias("day_amount"),
            F.sum(when(age < 7, amount)).alias("week_amount"),
            F.sum(when(age == 7, amount)).alias("week_before"),
        )
        .where(col("day_amount").isNotNull())
        .select(
            "date",
            "day_amount",
            (col("week_amount") / 7).alias("week_average"),
            F.sum("day_amount").over(month_to_date_window).alias("month_to_date"),
            try_divide("day_amount", "week_before").alias("week_ratio"),
        )
    )
