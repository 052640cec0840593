"""Lake maintenance jobs: builds from catalog tables, data retention and user erasure."""

from datetime import date
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from cartlake.operators.events import decode, filter_timestamped_events, with_event_time
from cartlake.operators.gold import SUMMARIES
from cartlake.operators.silver import validate_events
from cartlake.plans.forgetting import erase_users, expire_silver
from cartlake.plans.from_catalog import run_from_catalog
from cartlake.plans.layers import create_missing_tables, gold_table, refresh
from cartlake.queries.loads import split_by_time
from cartlake.queries.sql_inputs import WITH_EVENTS
from cartlake.schemas import TOPICS, to_ddl, table_name
from cartlake.session import checkpointed, new_scratch_path
from cartlake.sources import catalog
from cartlake.sources.dataset import TABLES, read_events, read_table
from cartlake.sources.folders import ManagedFolder
from cartlake.sources.lake import Lake, LayerLocation
from cartlake.sources.revised import SnapshotTable
from cartlake.sources.tables import AppendTable, append_together

# The shop databases have fixed names, so runs in the same session must not overlap.
_SHOP_DATABASES_LOCK = Lock()


def lake_run_from_catalog(
    spark: SparkSession, data_dir: str, built_before: str = "2026-01-11"
) -> DataFrame:
    """Build silver and gold from bronze catalog tables, append to bronze, and refresh both layers.

    Returns row and event counts per table and date, read both via the catalog and as plain Parquet.
    The tables are unregistered afterwards so the job can be rerun.
    """
    root = new_scratch_path(spark)
    locations = [
        LayerLocation(f"{root}/{layer}", f"shop_{layer}")
        for layer in ("silver", "gold")
    ]
    with _SHOP_DATABASES_LOCK:
        lake = Lake(
            spark,
            f"{root}/bronze",
            "shop_bronze",
            silver=locations[0],
            gold=locations[1],
        )
        bronze = {
            topic: lake.append_table(table_name(topic), TABLES[table_name(topic)], [])
            for topic in TOPICS
        }
        outputs = [(lake.silver, lit(1))]
        outputs += [
            (gold_table(lake, summary), col(summary.event_count))
            for summary in SUMMARIES
        ]
        topic_batches = [
            split_by_time(
                read_table(spark, data_dir, table_name(topic)),
                "landed_at",
                built_before,
            )
            for topic in TOPICS
        ]
        try:
            for batch_index, batch_dfs in enumerate(zip(*topic_batches, strict=True)):
                append_together(
                    list(zip(bronze.values(), batch_dfs, strict=True)),
                    f"day-{batch_index}",
                )
                for table in bronze.values():
                    table.register()
                run_from_catalog(
                    spark, {topic: bronze[topic].name for topic in TOPICS}, *locations
                )
            return checkpointed(
                reduce(
                    DataFrame.union,
                    [_count_by_catalog_and_location(*output) for output in outputs],
                )
            )
        finally:
            for table in (
                *bronze.values(),
                lake.quarantine,
                *(table for table, _ in outputs),
            ):
                catalog.unregister(table.name, table.folder)


CATALOG_AND_LOCATION_COUNTS_SQL = f"""{WITH_EVENTS}
SELECT *, row_count AS location_rows, event_count AS location_events FROM (
    SELECT 'shop_silver' AS database_name, 'silver_events' AS table_name, date,
        count(*) AS row_count, count(*) AS event_count
    FROM silver GROUP BY date
    UNION ALL SELECT 'shop_gold', 'orders_daily_summary', date, 1, total_orders FROM gold_orders
    UNION ALL SELECT 'shop_gold', 'payment_daily_summary', date, 1, total_payments
    FROM gold_payments
    UNION ALL SELECT 'shop_gold', 'user_daily_activity_summary', date, count(*),
        sum(total_events)::BIGINT
    FROM gold_users GROUP BY date)
"""


def silver_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 1, 4),
    built_before: str = "2026-01-05",
) -> DataFrame:
    """Expire old silver partitions, load more events, and reconcile row counts by topic and date."""
    folder = ManagedFolder(spark)
    lake = Lake.scratch(spark, root=folder.path)
    initial_df, incremental_df = split_by_time(
        read_events(spark, data_dir), "landed_at", built_before
    )
    create_missing_tables(lake, validate_events(initial_df))
    counts_before = checkpointed(_counted(lake.silver.read(), "expired_rows"))
    expire_silver(lake, cutoff, folder.remove)
    negated_retained_counts = checkpointed(
        _counted(spark.table(lake.silver.name), "expired_rows", lit(-1))
    )
    refresh(lake, validate_events(incremental_df), built_before)
    rejected_df = decode(
        lake.quarantine.read().where(col("reason") == "expired"), ["event_time"]
    )
    return _combine_counts(
        counts_before,
        negated_retained_counts,
        _counted(filter_timestamped_events(rejected_df), "refused_rows"),
        _counted(spark.table(lake.silver.name), "silver_rows"),
        _count_gold_events(lake, "gold_events"),
    )


RETAINED_ROWS_SQL = f"""{WITH_EVENTS}
SELECT topic, date,
    count(*) FILTER (date < '2026-01-04' AND landed_at < '2026-01-05') AS expired_rows,
    count(*) FILTER (date < '2026-01-04' AND landed_at >= '2026-01-05') AS refused_rows,
    count(*) FILTER (date >= '2026-01-04') AS silver_rows,
    expired_rows + silver_rows AS gold_events
FROM silver GROUP BY topic, date
"""


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    user_id_suffix: str = "3",
    built_before: str = "2026-01-11",
) -> DataFrame:
    """Erase matching users and load more events, counting rows initially and after each step."""
    folder = ManagedFolder(spark)
    lake = Lake.scratch(spark, root=folder.path)
    events_df = read_events(spark, data_dir)
    initial_df, incremental_df = split_by_time(events_df, "landed_at", built_before)

    def count_stored_rows(output_col: str) -> DataFrame:
        quarantined_df = lake.quarantine.read().select("topic", lit(None))
        return _counted(
            lake.silver.read().select("topic", "date").union(quarantined_df), output_col
        )

    create_missing_tables(lake, validate_events(initial_df))
    counts_before = checkpointed(count_stored_rows("rows_before"))
    erase_users(
        lake, events_df.where(col("user_id").endswith(user_id_suffix)), folder.remove
    )
    counts_after = checkpointed(count_stored_rows("rows_after"))
    gold_counts_after = checkpointed(_count_gold_events(lake, "gold_events_after"))
    refresh(lake, validate_events(incremental_df), built_before)
    return _combine_counts(
        counts_before,
        _counted(with_event_time(incremental_df), "rows_before", lit(0)),
        counts_after,
        count_stored_rows("rows_final"),
        gold_counts_after,
        _count_gold_events(lake, "gold_events_final"),
    )


ROWS_AROUND_ERASURE_SQL = f"""{WITH_EVENTS}
SELECT topic, date, count(*) FILTER (early) AS rows_before,
    count(*) FILTER (early AND stays) AS rows_after, count(*) FILTER (stays) AS rows_final,
    count(date) FILTER (early AND stays) AS gold_events_after,
    count(date) FILTER (stays) AS gold_events_final
FROM (
    SELECT *, landed_at < '2026-01-11' AS early, user_id IS NULL OR user_id NOT LIKE '%3' AS stays
    FROM stamped)
GROUP BY topic, date
"""


def _count_by_catalog_and_location(
    table: AppendTable | SnapshotTable, events_per_row: Column
) -> DataFrame:
    def count_by_date(df: DataFrame, *output_cols: str) -> DataFrame:
        return (
            df.groupBy("date")
            .agg(count("*"), F.sum(events_per_row))
            .toDF("date", *output_cols)
        )

    spark, (database, name) = table.folder.spark, table.name.split(".")
    parquet_df = spark.read.schema(to_ddl(table.columns)).parquet(table.folder.path)
    return (
        count_by_date(spark.table(table.name), "row_count", "event_count")
        .join(
            count_by_date(parquet_df, "location_rows", "location_events"),
            "date",
            "full",
        )
        .select(
            lit(database).alias("database_name"), lit(name).alias("table_name"), "*"
        )
    )


def _counted(df: DataFrame, output_col: str, weight: Column | None = None) -> DataFrame:
    total = count("*") if weight is None else F.sum(weight)
    return df.groupBy("topic", "date").agg(total.alias(output_col))


def _count_gold_events(lake: Lake, output_col: str) -> DataFrame:
    summary_dfs = [
        gold_table(lake, summary)
        .read()
        .select(lit(summary.topic), "date", summary.event_count)
        for summary in SUMMARIES
    ]
    return _counted(
        reduce(DataFrame.union, summary_dfs).toDF("topic", "date", "n"),
        output_col,
        col("n"),
    )


def _combine_counts(*count_dfs: DataFrame) -> DataFrame:
    """Sum the count columns into one row per topic and date, filling missing counts with 0."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[2:]
    ]
    return combined_df.groupBy("topic", "date").agg(*sum_exprs)
