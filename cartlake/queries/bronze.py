"""Ingestion, cataloguing, audit and maintenance jobs for the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from cartlake.operators import bronze
from cartlake.plans import maintenance
from cartlake.plans.crawl import crawl_raw
from cartlake.queries.loads import create_lake_with_raw_files, split_by_time
from cartlake.queries.sql_inputs import WITH_LINES, WITH_MESSAGES, json_type_sql
from cartlake.session import checkpointed
from cartlake.sources.dataset import read_table, table_path
from cartlake.sources.lake import Lake
from cartlake.sources.raw import FOLDER_COLUMNS
from cartlake.sources.topics import open_log
from cartlake.streaming.layers import ingest_raw

_EVENT_DATE_SQL = "coalesce(strftime(event_at, '%Y-%m-%d'), 'unknown')"
_EVENT_HOUR_SQL = "coalesce(strftime(event_at, '%H'), 'unknown')"


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into the raw layer and return each line with its partition."""
    lake = Lake.scratch(spark)
    log = open_log(spark, table_path(data_dir, "topic_messages"))
    ingest_raw(log.subscribe(), lake, interval=None).awaitTermination()
    return lake.raw.lines().select(*FOLDER_COLUMNS, col("payload").alias("line"))


LANDED_LINES_SQL = f"""{WITH_MESSAGES}
SELECT topic, {_EVENT_DATE_SQL} AS date, {_EVENT_HOUR_SQL} AS hour, payload AS line
FROM stamped WHERE payload <> ''
"""


def bronze_ingest_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2026-01-05"
) -> DataFrame:
    """Run ingestion three times and count the lines per partition after each run.

    The first run ingests the messages that arrived before ``stop_at``, the second resumes with the
    rest, and the third finds no new data.
    """
    lake = Lake.scratch(spark)
    log = open_log(spark, (lake.root / "log").path)
    batches = split_by_time(
        read_table(spark, data_dir, "topic_messages"), "arrived_at", stop_at
    )
    counts = []
    for run in (1, 2, 3):
        if batches:
            batches.pop(0).write.parquet(log.path, mode="append")
        ingest_raw(log.subscribe(), lake, interval=None).awaitTermination()
        by_partition = lake.raw.lines().groupBy(*FOLDER_COLUMNS)
        total_bytes = F.sum(octet_length("payload")).alias("bytes")
        counts.append(
            checkpointed(
                by_partition.agg(count("*").alias(f"lines_run{run}"), total_bytes)
            )
        )
    first_run, second_run, third_run = counts
    earlier_runs = first_run.join(second_run, list(FOLDER_COLUMNS), "full").drop(
        "bytes"
    )
    return earlier_runs.join(third_run, list(FOLDER_COLUMNS), "full").fillna(0)


LINES_PER_RUN_SQL = f"""{WITH_MESSAGES}
SELECT topic, {_EVENT_DATE_SQL} AS date, {_EVENT_HOUR_SQL} AS hour,
    count(*) FILTER (arrived_at < '2026-01-05') AS lines_run1, count(*) AS lines_run2,
    count(*) AS lines_run3, sum(strlen(payload))::BIGINT AS bytes
FROM stamped WHERE payload <> '' GROUP BY 1, 2, 3
"""


def bronze_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the exported log in one batch and return each message's partition path."""
    messages = read_table(spark, data_dir, "topic_messages")
    return maintenance.backfill(Lake.scratch(spark), messages, "export")


MESSAGE_FOLDERS_SQL = f"""{WITH_MESSAGES}
SELECT message_id, printf('topic=%s/date=%s/hour=%s/', topic, {_EVENT_DATE_SQL}, {_EVENT_HOUR_SQL}) AS folder
FROM stamped WHERE payload <> ''
"""


def bronze_catalog_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register one table per topic over the raw files and return the inferred columns."""
    return crawl_raw(create_lake_with_raw_files(spark, data_dir))


DISCOVERED_COLUMNS_SQL = f"""{WITH_LINES},
seen AS (
    SELECT topic, member.key, {json_type_sql("member.value")} AS kind FROM typed, json_each(doc) member
    UNION SELECT topic, unnest(['date', 'hour']), 'string' FROM typed WHERE doc IS NOT NULL)
SELECT 'bronze_topic_' || replace(topic, '-', '_') AS table_name, key AS column_name,
    CASE WHEN count(kind) = 1 THEN max(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type,
    key IN ('date', 'hour') AS is_partition
FROM seen GROUP BY topic, key
"""


def bronze_partition_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw partitions with their file, line and byte counts and their freshness."""
    return bronze.partition_inventory(read_table(spark, data_dir, "bronze_objects"))


PARTITION_INVENTORY_SQL = f"""{WITH_LINES}
SELECT topic, folder_date AS date, folder_hour AS hour, count(*) AS objects,
    sum(len(regexp_extract_all(body, '[^\\n]+')))::BIGINT AS lines,
    sum(strlen(body))::BIGINT AS bytes,
    min(written_at) AS first_written, max(written_at) AS last_written
FROM files GROUP BY ALL
"""

_SCANNED_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "schema_version",
    "user_id",
    "order_id",
    "order_amount",
    "order_items_count",
    "payment_amount",
)


def bronze_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files with the declared schemas, keeping and flagging corrupt records."""
    lines = create_lake_with_raw_files(spark, data_dir).raw.lines()
    return bronze.parse_lines(lines).select(
        *FOLDER_COLUMNS, *_SCANNED_COLUMNS, "corrupt_record"
    )


TYPED_LINES_SQL = f"""{WITH_LINES}
SELECT topic, folder_date AS date, folder_hour AS hour, {", ".join(_SCANNED_COLUMNS)},
    CASE WHEN doc IS NULL OR mistyped THEN payload END AS corrupt_record
FROM typed
"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small raw files and return each compacted partition's fingerprint."""
    objects = read_table(spark, data_dir, "bronze_objects")
    before = bronze.with_partition_columns(objects).groupBy(*FOLDER_COLUMNS).count()
    after = maintenance.compact_raw(
        bronze.explode_lines(objects), Lake.scratch(spark).raw
    )
    return before.join(after, list(FOLDER_COLUMNS)).withColumnsRenamed(
        {"count": "files_before", "files": "files_after"}
    )


def bronze_refile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition raw lines by event time and count them by old and new partition."""
    lines = bronze.explode_lines(read_table(spark, data_dir, "bronze_objects"))
    return maintenance.repartition_by_event_time(lines, Lake.scratch(spark).raw)


LINE_MOVES_SQL = f"""{WITH_LINES}
SELECT *, (old_date, old_hour) <> (new_date, new_hour) AS moved FROM (
    SELECT topic, folder_date AS old_date, folder_hour AS old_hour,
        {_EVENT_DATE_SQL} AS new_date, {_EVENT_HOUR_SQL} AS new_hour, count(*) AS lines
    FROM stamped GROUP BY ALL)
"""


def bronze_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log messages that are missing from or duplicated in the raw files."""
    lines = bronze.explode_lines(read_table(spark, data_dir, "bronze_objects"))
    return bronze.audit_delivery(read_table(spark, data_dir, "topic_messages"), lines)


DELIVERY_FINDINGS_SQL = f"""{WITH_LINES},
in_log AS (
    SELECT topic, payload, count(*) AS copies, min(message_id) AS first_message_id
    FROM ({WITH_MESSAGES} SELECT * FROM payloads) WHERE payload <> '' GROUP BY ALL),
in_files AS (SELECT topic, payload, count(*) AS copies FROM payloads GROUP BY ALL)
SELECT topic, payload AS line, coalesce(in_log.copies, 0) AS sent,
    coalesce(in_files.copies, 0) AS stored,
    CASE WHEN stored < sent THEN 'lost' WHEN sent = 0 THEN 'unexpected' ELSE 'duplicated' END
        AS finding,
    first_message_id
FROM in_log FULL JOIN in_files USING (topic, payload) WHERE sent <> stored
"""
