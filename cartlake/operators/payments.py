"""Payment analytics: attempt outcomes, failure analysis and top customers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    greatest,
    isnotnull,
    row_number,
    timestamp_micros,
    try_sum,
    when,
)

from cartlake.functions.columns import count_equal, nulls_last_sort_key
from cartlake.functions.times import DAY, HOUR, seconds_between, add_micros, time_bucket
from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.sequences import asof_join
from cartlake.schemas import PAYMENTS_TOPIC


def has_status(*statuses: str) -> Column:
    return col("payment_status").isin(*statuses)


def get_attempt_outcomes(events: DataFrame) -> DataFrame:
    """Return the latest outcome and time to settle per payment id. Ties resolve to SUCCESS."""

    def get_status_time(status: str) -> Column:
        return when(has_status(status), col("event_at"))

    settled_at = greatest("succeeded_at", "failed_at")
    outcome = (
        when(settled_at.isNull(), "OPEN")
        .when(settled_at == col("succeeded_at"), "SUCCESS")
        .otherwise("FAILED")
    )
    return (
        filter_timestamped_events(events, PAYMENTS_TOPIC)
        .where(col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(
            F.min(get_status_time("INITIATED")).alias("initiated_at"),
            F.max(get_status_time("SUCCESS")).alias("succeeded_at"),
            F.max(get_status_time("FAILED")).alias("failed_at"),
        )
        .select(
            "payment_id",
            "initiated_at",
            settled_at.alias("settled_at"),
            outcome.alias("outcome"),
            seconds_between("initiated_at", settled_at).alias("seconds"),
            (isnotnull("succeeded_at") & isnotnull("failed_at")).alias("conflicting"),
        )
    )


def summarize_failures(events: DataFrame) -> DataFrame:
    """Return failures, affected users and share of the method's failures per method and reason.

    Reasons are free text, so their cardinality is unbounded. Method totals are joined in because
    a window would shuffle all of a method's reasons to a single task.
    """
    payments = filter_timestamped_events(events, PAYMENTS_TOPIC)
    reason_counts = (
        payments.where(has_status("FAILED"))
        .groupBy("payment_method", "failure_reason")
        .agg(count("*").alias("failures"), count_distinct("user_id").alias("users"))
    )
    method_totals = payments.groupBy(col("payment_method").alias("method")).agg(
        count("*").alias("method_rows"),
        count_if(has_status("FAILED")).alias("method_failures"),
    )
    return reason_counts.join(
        method_totals, col("payment_method").eqNullSafe(col("method"))
    ).select(
        *reason_counts.columns,
        (col("failures") / col("method_failures")).alias("share_of_failures"),
        (col("method_failures") / col("method_rows")).alias("method_failure_ratio"),
    )


def compute_retry_recovery(events: DataFrame, max_retry_delay: int = DAY) -> DataFrame:
    """Count orders by first failed payment method and next successful method, if any."""
    payments = filter_timestamped_events(events, PAYMENTS_TOPIC).where(
        col("order_id").isNotNull()
    )
    first_failures = (
        payments.where(has_status("FAILED"))
        .groupBy("order_id")
        .agg(F.min(nulls_last_sort_key("event_at", "payment_method")).alias("failure"))
    )
    successful_payments = (
        payments.where(has_status("SUCCESS"))
        .groupBy("order_id", "event_at")
        .agg(F.min("payment_method").alias("payment_method"))
    )
    # A successful retry must be strictly after the failure, so start the range a microsecond later.
    retry_outcomes = asof_join(
        first_failures,
        successful_payments,
        "order_id",
        add_micros("failure.event_at", 1),
        max_retry_delay - 1,
        forward=True,
    )
    return retry_outcomes.groupBy(
        col("failure.payment_method").alias("failed_method"),
        isnotnull("mark").alias("recovered"),
        col("mark.payment_method").alias("rescue_method"),
    ).agg(
        count("*").alias("orders"),
        avg(seconds_between("failure.event_at", "mark.event_at")).alias("mean_seconds"),
    )


def detect_failure_spikes(
    events: DataFrame, min_failures: int = 3, factor: float = 2.0
) -> DataFrame:
    """Flag hourly failure rate spikes per method against a baseline of the previous 24 hours.

    A spike requires at least ``min_failures`` failures and a failure rate above ``factor`` times
    the baseline.
    """
    baseline_window = (
        Window.partitionBy("payment_method").orderBy("slice").rangeBetween(-DAY, -HOUR)
    )
    baseline = F.sum("failed").over(baseline_window) / F.sum("settled").over(
        baseline_window
    )
    ratio = col("failed") / col("settled")
    is_spike = (col("failed") >= min_failures) & (
        ratio > factor * col("baseline_ratio")
    )
    return (
        filter_timestamped_events(events, PAYMENTS_TOPIC)
        .where(has_status("SUCCESS", "FAILED"))
        .groupBy("payment_method", time_bucket("event_at", HOUR).alias("slice"))
        .agg(
            count("*").alias("settled"),
            count_equal("payment_status", "FAILED").alias("failed"),
        )
        .select(
            "payment_method",
            timestamp_micros("slice").alias("hour_start"),
            "settled",
            "failed",
            baseline.alias("baseline_ratio"),
        )
        .withColumn("spike", is_spike.eqNullSafe(True))
    )


def rank_top_customers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` users per date by total successful payment amount.

    Amounts are summed as decimals with scale 2, so ties do not depend on summation order. Totals
    that overflow the decimal range (1e36) are treated as signed infinity and ranked accordingly.
    """
    decimal_amount = col("payment_amount").try_cast("decimal(38, 2)")
    overflow_amount = when(F.sum("payment_amount") < 0, -math.inf).otherwise(math.inf)
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("date").orderBy(
        desc("paid_amount"), desc("exact"), "user_id"
    )
    return (
        filter_timestamped_events(events, PAYMENTS_TOPIC)
        .where(
            has_status("SUCCESS") & isnotnull("user_id") & isnotnull("payment_amount")
        )
        .groupBy("date", "user_id")
        .agg(
            count("*").alias("payments"),
            when(every(decimal_amount.isNotNull()), try_sum(decimal_amount)).alias(
                "exact"
            ),
            overflow_amount.alias("overflow"),
        )
        .withColumn("paid_amount", coalesce(col("exact").cast("double"), "overflow"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
        .select("date", "rank", "user_id", "payments", "paid_amount")
    )
