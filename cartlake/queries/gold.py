"""Queries that build and refresh the gold daily summaries, and the dashboards that read them."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cartlake.operators import dashboards
from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.gold import (
    ORDER_SUMMARY,
    PAYMENT_SUMMARY,
    SUMMARIES,
    USER_SUMMARY,
    SummaryTable,
)
from cartlake.operators.silver import validate_events
from cartlake.plans.layers import (
    backfill_gold,
    create_gold,
    create_missing_tables,
    gold_table,
    refresh,
)
from cartlake.plans.serving import DASHBOARDS, read_dashboard
from cartlake.queries.loads import split_by_time
from cartlake.queries.sql_inputs import WITH_EVENTS
from cartlake.schemas import ORDERS_TOPIC
from cartlake.session import checkpointed
from cartlake.sources.dataset import read_events
from cartlake.sources.lake import Lake


def gold_orders_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily order summary from silver: event counts by status and total amount."""
    return _build_summary_from_silver(spark, data_dir, ORDER_SUMMARY)


ORDER_SUMMARY_SQL = f"{WITH_EVENTS} SELECT * FROM gold_orders"


def gold_payment_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily payment summary from silver: event counts by status and amount received."""
    return _build_summary_from_silver(spark, data_dir, PAYMENT_SUMMARY)


PAYMENT_SUMMARY_SQL = f"{WITH_EVENTS} SELECT * FROM gold_payments"


def gold_user_daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-user daily summary from silver: event counts by type and device count."""
    return _build_summary_from_silver(spark, data_dir, USER_SUMMARY)


USER_SUMMARY_SQL = f"{WITH_EVENTS} SELECT * FROM gold_users"


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, built_before: str = "2026-01-11"
) -> DataFrame:
    """Incrementally refresh the gold summaries and return daily totals before and after."""
    lake = Lake.scratch(spark)
    old_events, new_events = split_by_time(
        read_events(spark, data_dir), "landed_at", built_before
    )
    create_missing_tables(lake, validate_events(old_events))
    join_keys = ["gold_table", "date"]
    totals_before = checkpointed(
        _compute_gold_totals(lake).select(
            *join_keys, col("events").alias("events_before")
        )
    )
    refresh(lake, validate_events(new_events), built_before)
    return (
        totals_before.join(_compute_gold_totals(lake), join_keys, "right")
        .fillna(0, ["events_before"])
        .withColumn("refreshed", col("events") != col("events_before"))
        .select(
            *join_keys,
            "events_before",
            "events",
            "refreshed",
            "summary_rows",
            "amount",
            "devices",
        )
    )


REFRESHED_TOTALS_SQL = f"""{WITH_EVENTS},
totals AS (
    SELECT 'order' AS subject, date, total_orders AS events, 1::BIGINT AS summary_rows,
        total_order_amount AS amount, NULL::BIGINT AS devices
    FROM gold_orders
    UNION ALL SELECT 'payment', date, total_payments, 1, total_success_amount, NULL
    FROM gold_payments
    UNION ALL
    SELECT 'user', date, sum(total_events)::BIGINT, count(*), NULL, sum(device_count)::BIGINT
    FROM gold_users GROUP BY date),
earlier AS (
    SELECT replace(topic, '-events', '') AS subject, date,
        count(*) FILTER (landed_at < '2026-01-11') AS events_before
    FROM silver GROUP BY ALL)
SELECT subject || 's' AS gold_table, date, events_before, events,
    events <> events_before AS refreshed, summary_rows, amount, devices
FROM totals JOIN earlier USING (subject, date)
"""


def gold_range_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 12, 31),
    last: date = date(2026, 1, 4),
    built_before: str = "2026-01-01",
) -> DataFrame:
    """Backfill a stale order summary from ``first`` through ``last`` and return the full table."""
    lake = Lake.scratch(spark)
    old_events, new_events = split_by_time(
        filter_timestamped_events(read_events(spark, data_dir, ORDERS_TOPIC)),
        "landed_at",
        built_before,
    )
    lake.silver.append(old_events, "old")
    create_gold(lake, ORDER_SUMMARY)
    lake.silver.append(new_events, "new")
    backfill_gold(lake, ORDER_SUMMARY, first, last)
    summary = gold_table(lake, ORDER_SUMMARY).read()
    return summary.withColumn("backfilled", col("date").between(first, last))


BACKFILLED_SUMMARY_SQL = f"""{WITH_EVENTS}
SELECT count(*) AS total_orders, count(*) FILTER (order_status = 'COMPLETED') AS completed_orders,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    sum(order_amount) AS total_order_amount, date,
    date BETWEEN '2025-12-31' AND '2026-01-04' AS backfilled
FROM silver WHERE topic = 'order-events' AND (backfilled OR landed_at < '2026-01-01') GROUP BY date
"""


def dashboard_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order event counts from gold."""
    return _build_dashboard(spark, data_dir, "orders_per_day")


ORDERS_PER_DAY_SQL = f"{WITH_EVENTS} SELECT date, total_orders FROM gold_orders"


def dashboard_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sum of order event amounts from gold."""
    return _build_dashboard(spark, data_dir, "revenue_trend")


REVENUE_TREND_SQL = f"{WITH_EVENTS} SELECT date, total_order_amount FROM gold_orders"


def dashboard_payment_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily success and failure ratios of payment events from gold."""
    return _build_dashboard(spark, data_dir, "payment_ratio")


PAYMENT_RATIO_SQL = f"""{WITH_EVENTS}
SELECT date, successful_payments / total_payments AS success_ratio,
    failed_payments / total_payments AS failure_ratio
FROM gold_payments
"""


def dashboard_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users, registrations, logins and activities from gold."""
    return _build_dashboard(spark, data_dir, "user_activity")


USER_ACTIVITY_SQL = f"""{WITH_EVENTS}
SELECT date, count(*) AS active_users, sum(total_events)::BIGINT AS total_events,
    sum(registrations)::BIGINT AS registrations, sum(logins)::BIGINT AS logins,
    sum(activities)::BIGINT AS activities
FROM gold_users GROUP BY date
"""


def revenue_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its 7-day average, month-to-date total and week-over-week ratio."""
    summary = ORDER_SUMMARY.build(
        filter_timestamped_events(read_events(spark, data_dir, ORDERS_TOPIC))
    )
    return dashboards.rolling_revenue(summary)


ROLLING_REVENUE_SQL = f"""{WITH_EVENTS},
days AS (SELECT date, coalesce(total_order_amount, 0) AS day_amount FROM gold_orders)
SELECT date, day_amount,
    (SELECT sum(day_amount) / 7 FROM days WHERE date BETWEEN today.date - 6 AND today.date)
        AS week_average,
    sum(day_amount) OVER (PARTITION BY year(date), month(date) ORDER BY date) AS month_to_date,
    day_amount / (SELECT nullif(day_amount, 0) FROM days WHERE date = today.date - 7) AS week_ratio
FROM days today
"""


def _build_summary_from_silver(
    spark: SparkSession, data_dir: str, summary: SummaryTable
) -> DataFrame:
    lake = Lake.scratch(spark)
    lake.silver.append(
        filter_timestamped_events(read_events(spark, data_dir, summary.topic)), "export"
    )
    create_gold(lake, summary)
    return spark.table(gold_table(lake, summary).name)


def _build_dashboard(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = Lake.scratch(spark)
    summary, _ = DASHBOARDS[name]
    events = filter_timestamped_events(read_events(spark, data_dir, summary.topic))
    gold_table(lake, summary).replace(summary.build(events))
    return read_dashboard(lake, name)


def _compute_gold_totals(lake: Lake) -> DataFrame:
    """Aggregate event count, row count, amount and device count by gold table and date."""
    summary_dfs = [
        gold_table(lake, summary)
        .read()
        .withColumns(
            {"gold_table": lit(summary.label), "events": col(summary.event_count)}
        )
        for summary in SUMMARIES
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summary_dfs
    )
    return combined_df.groupBy("gold_table", "date").agg(
        F.sum("events").alias("events"),
        count("*").alias("summary_rows"),
        F.sum(coalesce("total_order_amount", "total_success_amount")).alias("amount"),
        F.sum("device_count").alias("devices"),
    )
