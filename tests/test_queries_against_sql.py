"""Compare each query's columns, types and rows against its DuckDB reference SQL."""

import pytest

from cartlake.queries import (
    bronze,
    gold,
    orders,
    payments,
    publishing,
    quality,
    runs,
    silver,
    streams,
    upkeep,
    users,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL = {
    bronze.bronze_ingest_stream: bronze.LANDED_LINES_SQL,
    bronze.bronze_ingest_restart: bronze.LINES_PER_RUN_SQL,
    bronze.bronze_batch_backfill: bronze.MESSAGE_FOLDERS_SQL,
    bronze.bronze_catalog_crawl: bronze.DISCOVERED_COLUMNS_SQL,
    bronze.bronze_partition_discovery: bronze.PARTITION_INVENTORY_SQL,
    bronze.bronze_typed_scan: bronze.TYPED_LINES_SQL,
    bronze.bronze_refile_lines: bronze.LINE_MOVES_SQL,
    bronze.bronze_delivery_audit: bronze.DELIVERY_FINDINGS_SQL,
    silver.silver_build: silver.SILVER_FROM_TABLES_SQL,
    silver.silver_build_from_files: silver.SILVER_FROM_LINES_SQL,
    silver.silver_build_strict: silver.STRICT_BUILD_COUNTS_SQL,
    silver.silver_catalog_crawl: silver.HOURLY_ROW_COUNTS_SQL,
    silver.event_quarantine: silver.REJECTED_MESSAGES_SQL,
    silver.quarantine_repair_replay: silver.TIME_REPAIRS_SQL,
    silver.silver_dedup: silver.DEDUPLICATED_EVENTS_SQL,
    silver.silver_incremental_refresh: silver.REFRESHED_PARTITIONS_SQL,
    silver.silver_merge_upsert: silver.LATEST_VERSIONS_SQL,
    silver.silver_schema_evolution: silver.SCHEMA_EVOLUTION_SQL,
    gold.gold_orders_daily_summary: gold.ORDER_SUMMARY_SQL,
    gold.gold_payment_daily_summary: gold.PAYMENT_SUMMARY_SQL,
    gold.gold_user_daily_activity_summary: gold.USER_SUMMARY_SQL,
    gold.gold_incremental_refresh: gold.REFRESHED_TOTALS_SQL,
    gold.gold_range_backfill: gold.BACKFILLED_SUMMARY_SQL,
    gold.dashboard_orders_per_day: gold.ORDERS_PER_DAY_SQL,
    gold.dashboard_revenue_trend: gold.REVENUE_TREND_SQL,
    gold.dashboard_payment_ratio: gold.PAYMENT_RATIO_SQL,
    gold.dashboard_user_activity: gold.USER_ACTIVITY_SQL,
    gold.revenue_rolling_week: gold.ROLLING_REVENUE_SQL,
    runs.daily_lake_run: runs.GOLD_OVERVIEW_SQL,
    runs.daily_lake_run_incremental: runs.GOLD_OVERVIEW_SQL,
    runs.daily_rerun_create_if_absent: runs.RERUN_TABLE_SIZES_SQL,
    runs.topics_to_dashboards: runs.DASHBOARD_FIGURES_SQL,
    runs.layer_reconciliation: runs.LAYER_COUNTS_SQL,
    upkeep.lake_run_from_catalog: upkeep.CATALOG_AND_LOCATION_COUNTS_SQL,
    upkeep.silver_retention: upkeep.RETAINED_ROWS_SQL,
    upkeep.user_erasure: upkeep.ROWS_AROUND_ERASURE_SQL,
    publishing.template_flatten: publishing.TEMPLATE_EVENTS_SQL,
    quality.schema_drift_report: quality.SCHEMA_DRIFT_SQL,
    quality.event_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.event_rule_checks: quality.RULE_VIOLATIONS_SQL,
    quality.late_arrival_report: quality.LANDING_DELAYS_SQL,
    quality.topic_silence_gaps: quality.SILENCE_GAPS_SQL,
    orders.order_current_state: orders.ORDER_STATES_SQL,
    orders.order_status_history: orders.STATUS_HISTORY_SQL,
    orders.net_revenue_daily: orders.NET_REVENUE_SQL,
    orders.order_payment_reconciliation: orders.PAYMENT_VERDICTS_SQL,
    orders.orders_by_last_platform: orders.LAST_PLATFORM_SQL,
    payments.payment_attempt_outcomes: payments.ATTEMPT_OUTCOMES_SQL,
    payments.payment_failure_breakdown: payments.FAILURE_BREAKDOWN_SQL,
    payments.payment_retry_recovery: payments.RETRY_RECOVERY_SQL,
    payments.payment_failure_spikes: payments.FAILURE_SPIKES_SQL,
    payments.top_customers_daily: payments.TOP_CUSTOMERS_SQL,
    users.user_sessions: users.SHOPPING_SESSIONS_SQL,
    users.conversion_funnel: users.FUNNEL_SQL,
    users.retention_cohorts: users.RETENTION_SQL,
    users.active_users_rolling: users.ROLLING_ACTIVE_USERS_SQL,
    users.user_lifetime_summary: users.LIFETIME_SUMMARY_SQL,
    users.activity_cube: users.ACTIVITY_CUBE_SQL,
    users.journey_transitions: users.TRANSITIONS_SQL,
    users.linked_accounts: users.LINKED_ACCOUNTS_SQL,
    streams.stream_silver: streams.SILVER_FROM_MESSAGES_SQL,
    streams.stream_gold_orders: gold.ORDER_SUMMARY_SQL,
    streams.stream_gold_payments: streams.PAYMENT_SUMMARY_FROM_MESSAGES_SQL,
    streams.stream_gold_user_activity: gold.USER_SUMMARY_SQL,
    streams.stream_payment_failure_windows: streams.FAILURE_WINDOWS_SQL,
    streams.stream_order_payment_match: streams.ORDER_MATCHES_SQL,
    streams.stream_user_sessions: streams.ACTIVITY_SESSIONS_SQL,
    streams.stream_user_latest_state: streams.USER_STATES_SQL,
}


@pytest.fixture(scope="module", autouse=True)
def head_start(request, run):
    """Submit all selected queries up front so execution overlaps with result comparison."""
    for item in request.session.items:
        if item.module is request.module:
            run.start(item.callspec.params["query"])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(run, query, data_dir):
    assert_matches_sql(run(query, data_dir), REFERENCE_SQL[query], data_dir)
