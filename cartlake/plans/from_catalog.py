"""Build and refresh silver and gold from existing bronze catalog tables."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from cartlake.operators.gold import SUMMARIES, SummaryTable
from cartlake.operators.silver import ValidationResult, validate_events
from cartlake.plans import layers
from cartlake.schemas import TOPICS
from cartlake.session import run_concurrently
from cartlake.sources.dataset import read_catalog_events
from cartlake.sources.lake import Lake, LayerLocation
from cartlake.sources.partitions import get_date_partitions
from cartlake.sources.recovery import find_missing_rows

# Maps each topic to its latest loaded landed_at (in microseconds) and its row count.
HighWaterMarks = dict[str, tuple[int | None, int]]


def run_from_catalog(
    spark: SparkSession,
    bronze: Mapping[str, str],
    silver: LayerLocation,
    gold: LayerLocation,
) -> Lake:
    """Refresh silver and gold from ``bronze``, a mapping of topic to table name.

    The tables may use any format but must be append-only. If they have a non-decreasing
    ``landed_at``, the refresh is incremental. Otherwise, or after a failed run, it falls back to a
    full comparison of bronze with the stored rows, which is slower but finds every missing row.
    """
    lake = Lake(spark, silver.path, silver.database, silver=silver, gold=gold)
    events = read_catalog_events(spark, bronze)
    progress_dir = lake.root / "progress" / "catalog"
    record_names = progress_dir.names()
    previous_marks = progress_dir.read_record(record_names[-1]) if record_names else {}
    current_marks, is_incremental = _scan_high_water_marks(events, previous_marks)
    # Write an empty record first so that a failed run forces a full comparison next time.
    progress_dir.write_record(f"{len(record_names):08d}.json", {})
    load_id = f"catalog-{uuid.uuid4().hex}"
    if previous_marks and is_incremental:
        new_events = events.where(
            _within_high_water_marks(current_marks)
            & ~_within_high_water_marks(previous_marks)
        )
        layers.refresh_from_events(lake, new_events, load_id)
    else:
        scanned_events = events.where(
            _within_high_water_marks(current_marks) | col("landed_at").isNull()
        )
        _load_missing_rows(lake, validate_events(scanned_events), load_id)
    layers.register_silver(lake, again=False)
    progress_dir.write_record(f"{len(record_names) + 1:08d}.json", current_marks)
    return lake


def _within_high_water_marks(marks: HighWaterMarks) -> Column:
    """Build a pushdown-friendly predicate for rows at or before their topic's high-water mark."""
    condition = lit(False)
    for topic, (micros, _) in marks.items():
        within_mark = col("landed_at") <= timestamp_micros(lit(micros).cast("bigint"))
        condition |= (col("topic") == topic) & within_mark
    return condition


def _scan_high_water_marks(
    events: DataFrame, previous_marks: HighWaterMarks
) -> tuple[HighWaterMarks, bool]:
    """Return the current high-water marks and whether all new rows are past the previous ones."""
    topic_stats = events.groupBy("topic").agg(
        unix_micros(F.max("landed_at")).alias("latest"),
        count("*").alias("rows"),
        count_if(
            ~_within_high_water_marks(previous_marks) & isnotnull("landed_at")
        ).alias("later"),
    )
    stats_rows = topic_stats.collect()
    previous_counts = {
        topic: previous_marks.get(topic, (None, 0))[1] for topic in TOPICS
    }
    current_marks = {row.topic: (row.latest, row.rows) for row in stats_rows}
    return current_marks, all(
        row.rows - row.later == previous_counts[row.topic] for row in stats_rows
    )


def _load_missing_rows(lake: Lake, validated: ValidationResult, load_id: str) -> None:
    """Append rows missing from silver and the quarantine, then repair out-of-sync gold dates."""
    accepted, rejected = layers.prepare_for_storage(lake, validated)
    quarantined = lake.quarantine.read().drop("load_id")
    missing = ValidationResult(
        find_missing_rows(accepted, lake.silver.read()),
        find_missing_rows(rejected, quarantined),
    )
    layers.append_validated(lake, lake.silver, missing, load_id)
    layers.register_silver(lake)
    run_concurrently(lake.spark, partial(_repair_gold, lake), SUMMARIES)


def _repair_gold(lake: Lake, summary: SummaryTable) -> None:
    table = layers.gold_table(lake, summary)
    silver = lake.spark.table(lake.silver.name)
    if not table.exists():
        table.replace(summary.build(silver))
        return
    events = silver.where(col("topic") == summary.topic).select(
        "date", lit(1).alias("events")
    )
    signed_counts = events.union(table.read().select("date", -col(summary.event_count)))
    mismatches = (
        signed_counts.groupBy("date")
        .agg(F.sum("events").alias("events"))
        .where("events <> 0")
    )
    layers.rebuild_gold(lake, summary, get_date_partitions(mismatches))
