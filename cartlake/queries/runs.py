"""End-to-end pipeline runs, from raw files or topics to gold."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from cartlake.operators.bronze import explode_lines
from cartlake.operators.gold import ORDER_SUMMARY, PAYMENT_SUMMARY, SUMMARIES
from cartlake.operators.silver import validate_events, validate_messages
from cartlake.plans.daily import run_daily, tasks_for_raw
from cartlake.plans.layers import create_missing_tables, gold_table
from cartlake.plans.reconciliation import reconcile
from cartlake.plans.serving import run_end_to_end, read_dashboard, join_on_date
from cartlake.queries.loads import create_lake_with_raw_files, split_by_time
from cartlake.queries.sql_inputs import WITH_EVENTS, WITH_LINES, WITH_MESSAGES
from cartlake.sources.dataset import read_events, read_table, table_path
from cartlake.sources.lake import Lake
from cartlake.sources.topics import open_log


def daily_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch on the raw files and return the gold tables joined on date."""
    lake = create_lake_with_raw_files(spark, data_dir)
    run_daily(lake, retry_delay=0)
    return _read_gold_overview(lake)


def daily_lake_run_incremental(
    spark: SparkSession, data_dir: str, first_run_before: str = "2026-01-11"
) -> DataFrame:
    """Run the daily batch twice, processing only new raw files in the second run.

    Returns the gold tables joined on date. The result matches a single run over all files.
    """
    lake = Lake.scratch(spark)
    bronze_objects = read_table(spark, data_dir, "bronze_objects")
    for run_number, files in enumerate(
        split_by_time(bronze_objects, "written_at", first_run_before), start=1
    ):
        lake.raw.append(explode_lines(files), f"export-{run_number}")
        run_daily(lake, tasks_for_raw(lake, incremental=True), retry_delay=0)
    return _read_gold_overview(lake)


GOLD_OVERVIEW_SQL = f"""{WITH_LINES},
user_days AS (
    SELECT date, count(*) AS user_rows, sum(total_events)::BIGINT AS total_events
    FROM gold_users GROUP BY date)
SELECT date, total_orders, completed_orders, total_order_amount, total_payments,
    successful_payments, total_success_amount, user_rows, total_events
FROM gold_orders FULL JOIN gold_payments USING (date) FULL JOIN user_days USING (date)
"""


def daily_rerun_create_if_absent(
    spark: SparkSession, data_dir: str, first_run_before: str = "2026-01-05"
) -> DataFrame:
    """Run the batch, drop the payment summary, then rerun with additional events.

    The second run rebuilds only the dropped table, using silver data from the first run. Returns
    each table's name, the run that created it, its row count and its underlying event count.
    """
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    initial_events, _ = split_by_time(events, "landed_at", first_run_before)
    run_by_table = dict.fromkeys(
        create_missing_tables(lake, validate_events(initial_events)), 1
    )
    gold_table(lake, PAYMENT_SUMMARY).drop()
    run_by_table |= dict.fromkeys(
        create_missing_tables(lake, validate_events(events)), 2
    )

    event_count_columns = {
        summary.table: col(summary.event_count) for summary in SUMMARIES
    }
    table_stats = [
        spark.table(lake.qualified(table)).agg(
            lit(table).alias("table_name"),
            lit(run_number).alias("created_in_run"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(event_count_columns.get(table, lit(1)))).alias(
                "event_count"
            ),
        )
        for table, run_number in run_by_table.items()
    ]
    return reduce(DataFrame.union, table_stats)


RERUN_TABLE_SIZES_SQL = f"""{WITH_EVENTS},
early AS (SELECT * FROM silver WHERE landed_at < '2026-01-05')
SELECT 'silver_events' AS table_name, 1 AS created_in_run, count(*) AS row_count,
    count(*) AS event_count
FROM early
UNION ALL SELECT 'orders_daily_summary', 1, count(DISTINCT date), count(*)
FROM early WHERE topic = 'order-events'
UNION ALL SELECT 'payment_daily_summary', 2, count(DISTINCT date), count(*)
FROM early WHERE topic = 'payment-events'
UNION ALL SELECT 'user_daily_activity_summary', 1, count(DISTINCT (user_id, date)), count(*)
FROM early WHERE topic = 'user-events'
"""


def topics_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the message log through every layer and return daily dashboard metrics."""
    log = open_log(spark, table_path(data_dir, "topic_messages"))
    return run_end_to_end(log.subscribe(), Lake.scratch(spark)).select(
        "date",
        "total_orders",
        "total_order_amount",
        "success_ratio",
        "failure_ratio",
        "active_users",
        "logins",
    )


DASHBOARD_FIGURES_SQL = f"""{WITH_MESSAGES},
user_days AS (
    SELECT date, count(*) AS active_users, sum(logins)::BIGINT AS logins
    FROM gold_users GROUP BY date)
SELECT date, total_orders, total_order_amount,
    successful_payments / total_payments AS success_ratio,
    failed_payments / total_payments AS failure_ratio, active_users, logins
FROM gold_orders FULL JOIN gold_payments USING (date) FULL JOIN user_days USING (date)
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from the raw files and reconcile their counts by topic and date."""
    lake = Lake.scratch(spark)
    lines = explode_lines(read_table(spark, data_dir, "bronze_objects"))
    create_missing_tables(lake, validate_messages(lines))
    return reconcile(lake, lines)


LAYER_COUNTS_SQL = f"""{WITH_LINES}
SELECT topic, date, count(*) AS bronze_lines, count(*) FILTER (NOT usable) AS quarantined_lines,
    count(*) FILTER (usable) AS silver_rows, silver_rows AS gold_events,
    count(usable_id) - count(DISTINCT usable_id) AS repeated_ids, true AS balanced
FROM (
    SELECT *, date IS NOT NULL AND NOT mistyped AS usable,
        if(usable, nullif(event_id, ''), NULL) AS usable_id
    FROM stamped)
GROUP BY topic, date
"""


def _read_gold_overview(lake: Lake) -> DataFrame:
    return join_on_date(
        gold_table(lake, ORDER_SUMMARY).read().drop("cancelled_orders"),
        gold_table(lake, PAYMENT_SUMMARY)
        .read()
        .drop("failed_payments", "initiated_payments"),
        read_dashboard(lake, "user_activity").select(
            "date", col("active_users").alias("user_rows"), "total_events"
        ),
    )
