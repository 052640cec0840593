"""Serve lake tables to dashboards and SQL users."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from cartlake.functions.times import register_parse_instant
from cartlake.operators import dashboards
from cartlake.operators.gold import (
    ORDER_SUMMARY,
    PAYMENT_SUMMARY,
    SUMMARIES,
    USER_SUMMARY,
    SummaryTable,
)
from cartlake.plans.crawl import bronze_table_name, register_declared_raw_tables
from cartlake.plans.layers import (
    create_gold,
    gold_table,
    refresh_from_raw,
    register_silver,
)
from cartlake.schemas import TOPICS
from cartlake.session import run_concurrently
from cartlake.sources.lake import Lake
from cartlake.streaming.layers import ingest_raw
from cartlake.streaming.summaries import device_activity_table, read_user_summary

# Maps each dashboard to its source summary and the function that computes its metrics.
DASHBOARDS = {
    "orders_per_day": (ORDER_SUMMARY, dashboards.orders_per_day),
    "revenue_trend": (ORDER_SUMMARY, dashboards.revenue_trend),
    "payment_ratio": (PAYMENT_SUMMARY, dashboards.payment_ratio),
    "user_activity": (USER_SUMMARY, dashboards.user_activity),
}


def read_gold(lake: Lake, summary: SummaryTable) -> DataFrame:
    """Read a gold summary, whether it is maintained by a batch or a streaming job."""
    if summary is USER_SUMMARY and device_activity_table(lake).exists():
        return read_user_summary(lake)
    return gold_table(lake, summary).read()


def read_dashboard(lake: Lake, name: str) -> DataFrame:
    """Compute a dashboard's metrics from gold."""
    summary, compute_metrics = DASHBOARDS[name]
    return compute_metrics(read_gold(lake, summary))


def join_on_date(*daily_metrics: DataFrame) -> DataFrame:
    """Full outer join DataFrames that have one row per date, leaving nulls for missing dates."""
    return reduce(lambda left, right: left.join(right, "date", "full"), daily_metrics)


def register_all_tables(lake: Lake) -> None:
    """Register every layer's tables in a catalog that does not contain them yet."""
    register_parse_instant(lake.spark)
    if not any(
        lake.spark.catalog.tableExists(bronze_table_name(lake, topic))
        for topic in TOPICS
    ):
        register_declared_raw_tables(lake)
    gold_tables = [gold_table(lake, summary) for summary in SUMMARIES]
    for table in (lake.raw, lake.silver, lake.quarantine, *gold_tables):
        if table.exists():
            table.register()
    if device_activity_table(lake).exists():
        read_user_summary(lake)


def run_end_to_end(messages: DataFrame, lake: Lake) -> DataFrame:
    """Process a stream's new messages through raw, silver and gold, and return all dashboards."""
    ingest_raw(messages, lake, interval=None).awaitTermination()
    refresh_from_raw(lake)
    register_silver(lake, again=False)
    run_concurrently(lake.spark, partial(create_gold, lake), SUMMARIES)
    return join_on_date(*[read_dashboard(lake, name) for name in DASHBOARDS])
