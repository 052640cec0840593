"""Queries that build and maintain the wide silver event table."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cartlake.functions.columns import count_equal
from cartlake.operators import silver
from cartlake.operators.events import event_amount, filter_timestamped_events
from cartlake.plans import maintenance, repairs, upserts
from cartlake.plans.layers import (
    append_validated,
    append_silver,
    append_with_schema_evolution,
    create_silver,
    quarantine_rejects,
)
from cartlake.queries.loads import (
    WEEKLY_CUTOFFS,
    create_lake_with_raw_files,
    split_by_time,
)
from cartlake.queries.sql_inputs import (
    SILVER_SELECT_LIST,
    WITH_EVENTS,
    WITH_LINES,
    WITH_MESSAGES,
    instant_sql,
)
from cartlake.schemas import (
    MESSAGE_COLUMNS,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
    SILVER_COLUMNS,
    USERS_TOPIC,
)
from cartlake.session import checkpointed
from cartlake.sources import catalog
from cartlake.sources.dataset import read_events, read_table
from cartlake.sources.lake import MESSAGE_LINEAGE, Lake

_TIE_BREAKERS = "topic, event_time, user_id, amount, device_type"


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the union of the three typed tables, quarantining invalid timestamps."""
    lake = Lake.scratch(spark)
    create_silver(lake, silver.validate_events(read_events(spark, data_dir)))
    lake.silver.register()
    return spark.table(lake.silver.name)


SILVER_FROM_TABLES_SQL = f"{WITH_EVENTS} SELECT {SILVER_SELECT_LIST} FROM silver"


def silver_build_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the raw JSON Lines files, quarantining invalid lines."""
    lake = create_lake_with_raw_files(spark, data_dir)
    create_silver(lake, silver.validate_messages(lake.raw.lines()))
    lake.silver.register()
    return spark.table(lake.silver.name)


SILVER_FROM_LINES_SQL = f"{WITH_LINES} SELECT {SILVER_SELECT_LIST} FROM silver"


def silver_build_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver in strict mode. If it fails on malformed timestamps, retry without those rows.

    Returns silver row counts by topic and date, with the number of rows excluded per topic.
    """
    lake = Lake.scratch(spark)
    events = read_events(spark, data_dir)
    is_malformed = silver.has_malformed_time()
    first_attempt_failed = False
    try:
        create_silver(lake, silver.validate_events_strict(events))
    except SparkRuntimeException as error:
        if silver.MALFORMED_TIME_PREFIX not in str(error):
            raise
        first_attempt_failed = True
        create_silver(lake, silver.validate_events_strict(events.where(~is_malformed)))
    silver_counts = (
        lake.silver.read().groupBy("topic", "date").agg(count("*").alias("silver_rows"))
    )
    malformed_counts = events.groupBy("topic").agg(
        count_if(is_malformed).alias("malformed_rows")
    )
    return silver_counts.join(malformed_counts, "topic").withColumn(
        "first_attempt_failed", lit(first_attempt_failed)
    )


STRICT_BUILD_COUNTS_SQL = f"""{WITH_EVENTS},
malformed AS (SELECT topic FROM stamped WHERE event_time IS NOT NULL AND event_at IS NULL)
SELECT topic, date, count(*) AS silver_rows,
    (SELECT count(*) FROM malformed WHERE malformed.topic = stamped.topic) AS malformed_rows,
    EXISTS (FROM malformed) AS first_attempt_failed
FROM stamped WHERE event_time IS NULL OR event_at IS NOT NULL GROUP BY topic, date
"""


def silver_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the silver files to register a catalog table, then query it for hourly event counts."""
    lake = Lake.scratch(spark)
    lake.silver.append(
        filter_timestamped_events(read_events(spark, data_dir)), "export"
    )
    if lake.silver.folder.names():
        catalog.crawl_parquet(lake.silver.name, lake.silver.folder)
    else:
        lake.silver.register()
    return (
        spark.table(lake.silver.name)
        .groupBy("date", "hour")
        .agg(
            count_equal("topic", ORDERS_TOPIC).alias("order_rows"),
            count_equal("topic", PAYMENTS_TOPIC).alias("payment_rows"),
            count_equal("topic", USERS_TOPIC).alias("user_rows"),
        )
    )


HOURLY_ROW_COUNTS_SQL = f"""{WITH_EVENTS}
SELECT date, hour, count(*) FILTER (topic = 'order-events') AS order_rows,
    count(*) FILTER (topic = 'payment-events') AS payment_rows,
    count(*) FILTER (topic = 'user-events') AS user_rows
FROM silver GROUP BY ALL
"""


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid messages, quarantine the rest, and return the rejected messages with reasons."""
    lake = Lake.scratch(spark, MESSAGE_LINEAGE)
    messages = read_table(spark, data_dir, "topic_messages")
    accepted_table = lake.append_table("accepted_messages", MESSAGE_COLUMNS, ["topic"])
    append_validated(lake, accepted_table, silver.validate_messages(messages), "export")
    return lake.quarantine.read().select("message_id", "topic", "reason", "payload")


REJECTED_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT message_id, topic,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'bad_json'
        WHEN mistyped THEN 'bad_type' WHEN event_time IS NULL THEN 'missing_time'
        ELSE 'bad_time' END AS reason,
    payload
FROM stamped WHERE mistyped OR event_at IS NULL
"""


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay events with repairable timestamps into silver and report each reject's outcome."""
    lake = Lake.scratch(spark)
    quarantine_rejects(
        lake, silver.validate_events(read_events(spark, data_dir)).rejected, "export"
    )
    repairs.replay_repairable(lake, "times")
    replayed_events = silver.with_repair(repairs.released_table(lake).read()).drop(
        "replay_id"
    )
    return replayed_events.unionByName(repairs.read_quarantined_rows(lake)).select(
        "topic", "event_id", "event_time", "repair", "repaired_time"
    )


TIME_REPAIRS_SQL = f"""{WITH_EVENTS},
rejected AS (
    SELECT *, trim(event_time, ' ') AS bare, regexp_full_match(bare, '[0-9]{{13}}') AS is_epoch,
        if(bare[11] = ' ', bare[:10] || 'T' || bare[12:], bare) AS joined, joined || 'Z' AS zoned
    FROM stamped WHERE event_at IS NULL),
repaired AS (
    SELECT *, CASE WHEN is_epoch THEN epoch_ms(bare::BIGINT)
        ELSE coalesce({instant_sql("joined")}, {instant_sql("zoned")}) END AS repaired_time
    FROM rejected)
SELECT topic, event_id, event_time,
    CASE WHEN is_epoch THEN 'epoch_ms' WHEN repaired_time IS NULL THEN 'none' ELSE 'reformatted' END
        AS repair,
    repaired_time
FROM repaired
"""


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated silver events and return each one with its delivery count."""
    columns = {"landed_at": "timestamp", "copies": "bigint"} | SILVER_COLUMNS
    table = Lake.scratch(spark).event_table("first_deliveries", columns)
    table.append(silver.deduplicate_events(read_events(spark, data_dir)), "export")
    return _select_identifying_columns(table.read(), "landed_at", "copies")


DEDUPLICATED_EVENTS_SQL = f"""{WITH_EVENTS}
SELECT event_id, {_TIE_BREAKERS}, landed_at,
    if(event_id <> '', count(*) OVER (PARTITION BY event_id), 1) AS copies
FROM silver
QUALIFY coalesce(event_id, '') = ''
    OR row_number() OVER (PARTITION BY event_id ORDER BY landed_at, {_TIE_BREAKERS}) = 1
"""


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, built_before: str = "2026-01-11"
) -> DataFrame:
    """Append new events to silver and return partition row counts before and after.

    The same batch is appended twice to exercise idempotency.
    """
    lake = Lake.scratch(spark)
    old_events, new_events = split_by_time(
        read_events(spark, data_dir), "landed_at", built_before
    )

    def count_partition_rows(count_column: str) -> DataFrame:
        return (
            lake.silver.read()
            .groupBy("date", "hour")
            .agg(count("*").alias(count_column))
        )

    create_silver(lake, silver.validate_events(old_events))
    counts_before = checkpointed(count_partition_rows("rows_before"))
    validated_batch = silver.validate_events(new_events)
    for _ in range(2):
        append_silver(lake, validated_batch, built_before)
    return (
        counts_before.join(
            count_partition_rows("rows_after"), ["date", "hour"], "right"
        )
        .fillna(0, ["rows_before"])
        .withColumn("touched", col("rows_after") > col("rows_before"))
    )


REFRESHED_PARTITIONS_SQL = f"""{WITH_EVENTS}
SELECT date, hour, count(*) FILTER (landed_at < '2026-01-11') AS rows_before,
    count(*) AS rows_after, bool_or(landed_at >= '2026-01-11') AS touched
FROM silver GROUP BY ALL
"""


def silver_merge_upsert(
    spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Upsert events in batches and return the latest version for each event ID."""
    lake = Lake.scratch(spark)
    batches = split_by_time(read_events(spark, data_dir), "landed_at", *cutoffs)
    for batch_number, events in enumerate(batches, start=1):
        upserts.merge_events(lake, events, batch_number)
    return _select_identifying_columns(
        upserts.merged_events_table(lake).read(), "date", "first_load", "last_load"
    )


LATEST_VERSIONS_SQL = f"""{WITH_EVENTS},
loaded AS (
    SELECT *, 1 + (landed_at >= '2025-12-29')::INT + (landed_at >= '2026-01-05')::INT AS load_number
    FROM silver WHERE event_id <> '')
SELECT event_id, {_TIE_BREAKERS}, date,
    min(load_number) OVER same_id AS first_load, max(load_number) OVER same_id AS last_load
FROM loaded WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same_id ORDER BY landed_at DESC, {_TIE_BREAKERS}) = 1
"""


def silver_schema_evolution(
    spark: SparkSession, data_dir: str, schema_change_date: str = "2026-01-01"
) -> DataFrame:
    """Add the version 2 fields to silver from ``schema_change_date`` and return the full table.

    Existing files are not rewritten; their rows read as null in the new columns.
    """
    lake = Lake.scratch(spark, MESSAGE_LINEAGE)
    messages = read_table(spark, data_dir, "topic_messages")
    old_messages, new_messages = split_by_time(
        messages, "arrived_at", schema_change_date
    )
    create_silver(lake, silver.validate_messages(old_messages))
    evolved_table = append_with_schema_evolution(
        lake, new_messages, silver.VERSION_2_FIELDS, schema_change_date
    )
    return spark.table(evolved_table.name).select(
        "message_id", "topic", "schema_version", "date", *silver.VERSION_2_FIELDS
    )


SCHEMA_EVOLUTION_SQL = f"""{WITH_MESSAGES}
SELECT message_id, topic, schema_version, date,
    if(json_type(later, 'coupon_code') = 'VARCHAR', later ->> 'coupon_code', NULL) AS coupon_code,
    if(json_type(later, 'app_version') = 'VARCHAR', later ->> 'app_version', NULL) AS app_version,
    if(json_type(later, 'discount_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        later ->> 'discount_amount', NULL)::DOUBLE AS discount_amount,
    if(json_type(later, 'saved_method') = 'BOOLEAN', later ->> 'saved_method', NULL)::BOOLEAN
        AS saved_method,
    if(json_type(later, '$.gateway.name') = 'VARCHAR', later ->> '$.gateway.name', NULL)
        AS gateway_name
FROM (SELECT *, if(arrived_at >= '2026-01-01', doc, NULL) AS later FROM silver)
"""


def silver_compaction(
    spark: SparkSession, data_dir: str, cutoffs: tuple[str, ...] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Load silver in batches, write a compacted copy and verify each hourly partition."""
    lake = Lake.scratch(spark)
    batches = split_by_time(
        filter_timestamped_events(read_events(spark, data_dir)), "landed_at", *cutoffs
    )
    for batch_number, events in enumerate(batches, start=1):
        lake.silver.append(events, f"load-{batch_number}")
    return maintenance.compact_silver(lake.silver, lake.root / "silver_compacted")


def _select_identifying_columns(events: DataFrame, *extra_columns: str) -> DataFrame:
    base_columns = (
        "event_id",
        "topic",
        "event_time",
        "user_id",
        event_amount().alias("amount"),
        "device_type",
    )
    return events.select(*base_columns, *extra_columns)
