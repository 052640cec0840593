"""Backfill, compact and repartition layers. Rewrites create a copy and leave the source intact."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from cartlake.operators import bronze
from cartlake.sources.folders import Location
from cartlake.sources.lake import Lake
from cartlake.sources.layout import make_size_based_layout
from cartlake.sources.raw import RawLayer, get_input_files
from cartlake.sources.replacements import record_replacements
from cartlake.sources.tables import AppendTable, append_together

RAW_FILE_BYTES = 128 * 2**20
# Approximate number of silver rows in a 128 MiB Parquet file.
SILVER_FILE_ROWS = 1_500_000

_LEDGER_COLUMNS = {"message_id": "bigint", "folder": "string", "load_id": "string"}


def backfill(lake: Lake, messages: DataFrame, load_id: str) -> DataFrame:
    """Idempotently ingest a topic export in one batch and record each message's ``folder``."""
    partitioned = bronze.assign_partitions(messages)
    ledger = lake.append_table("backfill_ledger", _LEDGER_COLUMNS, ["load_id"])
    entries = partitioned.withColumns(
        {"folder": bronze.partition_path(), "load_id": lit(load_id)}
    )
    append_together([(lake.raw, partitioned), (ledger, entries)], load_id)
    return ledger.read_load(load_id).drop("load_id")


def compact_raw(
    lines: DataFrame,
    target: RawLayer,
    dates: Collection[str] | None = None,
    file_bytes: int = RAW_FILE_BYTES,
) -> DataFrame:
    """Compact raw lines, unmodified, into a few large files per partition.

    Covers all dates unless ``dates`` is given. Returns partition fingerprints of the new files.
    """
    if dates is not None:
        lines = lines.where(col("date").isin(list(dates)))
    layout = make_size_based_layout(octet_length("payload"), file_bytes)
    _copy_rows(lines, replace(target, layout=layout), _compaction_id(dates))
    return bronze.partition_fingerprints(target.lines())


def compact_raw_layer(
    source: RawLayer,
    target: RawLayer,
    dates: Collection[str] | None = None,
    file_bytes: int = RAW_FILE_BYTES,
) -> DataFrame:
    """Run ``compact_raw`` on a live layer and record which files each date partition replaces.

    A compacted partition can then be swapped in without the daily batch reprocessing it.
    """
    lines = source.lines()
    fingerprints = compact_raw(lines, target, dates, file_bytes)
    record_replacements(
        source, get_input_files(lines), target, get_input_files(fingerprints)
    )
    return fingerprints


def compact_silver(
    source: AppendTable,
    target_dir: Location,
    dates: Collection[str] | None = None,
    rows_per_file: int = SILVER_FILE_ROWS,
) -> DataFrame:
    """Compact a table's small files (one per load and hour), optionally limited to ``dates``.

    Returns each hour's file and row counts before and after, and whether the rows are ``intact``.
    """
    target = replace(
        source, folder=target_dir, layout=make_size_based_layout(lit(1), rows_per_file)
    )
    rows = source.read(dates)
    _copy_rows(rows, target, _compaction_id(dates))
    before = _compute_partition_fingerprints(rows, "before")
    after = _compute_partition_fingerprints(target.read(), "after")
    count_columns = ["files_before", "files_after", "rows_before", "rows_after"]
    checksums_match = col("checksum_before").eqNullSafe(col("checksum_after"))
    return (
        before.join(after, "partition", "full")
        .select("partition.*", *count_columns, checksums_match.alias("intact"))
        .fillna(0, count_columns)
    )


def repartition_by_event_time(lines: DataFrame, target: RawLayer) -> DataFrame:
    """Copy each line to its event-time partition and count lines by old and new partition.

    This repairs a layer written by a consumer that partitioned whole batches by their first event.
    """
    partitioned = bronze.assign_partitions(
        lines.withColumnsRenamed({"date": "old_date", "hour": "old_hour"})
    )
    _copy_rows(partitioned, target, "refiling")
    partition_changed = (col("old_date") != col("date")) | (
        col("old_hour") != col("hour")
    )
    return (
        partitioned.groupBy("topic", "old_date", "old_hour", "date", "hour")
        .agg(count("*").alias("lines"))
        .withColumn("moved", partition_changed)
        .withColumnsRenamed({"date": "new_date", "hour": "new_hour"})
    )


def _compaction_id(dates: Collection[str] | None) -> str:
    return f"compaction of {'all dates' if dates is None else sorted(dates)}"


def _copy_rows(rows: DataFrame, target: AppendTable, load_id: str) -> None:
    """Start or resume a copy. Raise if the target holds other data, e.g. if it is the source."""
    if target.exists() and not target.has_begun(load_id):
        raise ValueError(f"{target.folder.path} already holds data; name a new folder.")
    target.append(rows, load_id)


def _compute_partition_fingerprints(rows: DataFrame, suffix: str) -> DataFrame:
    """Return the file count, row count and order-independent checksum per date and hour."""
    return (
        rows.select(
            struct("date", "hour").alias("partition"),
            input_file_name().alias("file"),
            xxhash64(*rows.columns).cast("decimal(20, 0)").alias("hash"),
        )
        .groupBy("partition")
        .agg(
            count_distinct("file").alias(f"files_{suffix}"),
            count("*").alias(f"rows_{suffix}"),
            F.sum("hash").alias(f"checksum_{suffix}"),
        )
    )
