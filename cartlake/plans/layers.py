"""Create the silver and gold layers and refresh them incrementally."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from cartlake.operators.gold import SUMMARIES, SummaryTable
from cartlake.operators.silver import (
    ValidationResult,
    validate_events,
    validate_messages,
    with_payload_fields,
)
from cartlake.plans.policies import (
    apply_policies,
    erased_users_table,
    get_retention_cutoff,
)
from cartlake.session import checkpointed, run_concurrently
from cartlake.sources import catalog
from cartlake.sources.lake import SILVER_TABLE, Lake, PayloadFields
from cartlake.sources.partitions import (
    NULL_PARTITION,
    get_date_partitions_between,
    is_before,
)
from cartlake.sources.revised import SnapshotTable
from cartlake.sources.tables import INITIAL_LOAD_ID, AppendTable, append_together

Validator = Callable[[DataFrame], ValidationResult]


def quarantine_rejects(lake: Lake, rejected: DataFrame, load_id: str) -> None:
    """Idempotently append a load's rejected rows to the quarantine."""
    lake.quarantine.append(_with_load_id(rejected, load_id), load_id)


def append_validated(
    lake: Lake, table: AppendTable, validated: ValidationResult, load_id: str
) -> bool:
    """Append accepted rows to ``table`` and rejects to the quarantine as one idempotent load."""
    quarantine_write = (lake.quarantine, _with_load_id(validated.rejected, load_id))
    return append_together([quarantine_write, (table, validated.accepted)], load_id)


def prepare_for_storage(lake: Lake, validated: ValidationResult) -> ValidationResult:
    """Apply the lake's policies and conform a load to the silver and quarantine schemas."""
    accepted, rejected = apply_policies(lake, validated)
    if fields := lake.added_fields():
        if "payload" not in accepted.columns:
            accepted = accepted.withColumn("payload", lit("{}"))
        accepted = with_payload_fields(accepted, fields)
    reject_columns = [name for name in lake.quarantine.columns if name != "load_id"]
    return ValidationResult(
        accepted.select(*lake.silver.columns), rejected.select(reject_columns)
    )


def validate_messages_single_pass(lake: Lake, messages: DataFrame) -> ValidationResult:
    """Run ``validate_messages`` with a checkpoint so silver and the quarantine share one scan."""
    if erased_users_table(lake).exists():
        # Skip the checkpoint, which would persist another copy of erased users' rows.
        return validate_messages(messages)

    def materialize(classified: DataFrame) -> DataFrame:
        # A valid event's payload is only needed to extract added fields or to reject it as expired.
        if not (lake.added_fields() or get_retention_cutoff(lake)):
            classified = classified.withColumn(
                "payload", when(isnotnull("reason"), col("payload"))
            )
        return checkpointed(classified)

    return validate_messages(messages, materialize)


def append_silver(lake: Lake, validated: ValidationResult, load_id: str) -> bool:
    """Append a load to silver and quarantine its rejects. Return whether the load was new.

    Late-arriving events become new files in old partitions; no existing file is read or rewritten.
    """
    return append_validated(
        lake, lake.silver, prepare_for_storage(lake, validated), load_id
    )


def create_silver(lake: Lake, validated: ValidationResult) -> bool:
    """Build silver and its quarantine unless silver exists. Return whether it was built."""
    if lake.silver.exists() and not lake.silver.has_begun(INITIAL_LOAD_ID):
        return False
    return append_silver(lake, validated, INITIAL_LOAD_ID)


def append_with_schema_evolution(
    lake: Lake, messages: DataFrame, fields: PayloadFields, load_id: str
) -> AppendTable:
    """Permanently add payload ``fields`` to the silver schema, append a load, and return the table.

    Existing files are not rewritten, so their rows read as null in the new columns.
    """
    lake.add_fields(fields)
    append_silver(lake, validate_messages(messages), load_id)
    lake.silver.register()
    return lake.silver


def register_silver(lake: Lake, again: bool = True) -> None:
    """Register silver, the quarantine and their partitions in the catalog.

    Pass ``again=False`` to avoid repeating silver's partition discovery when all loads go through
    ``refresh``, which registers the partitions it writes.
    """
    lake.silver.register(again)
    lake.quarantine.register()


def gold_table(lake: Lake, summary: SummaryTable) -> SnapshotTable:
    return lake.revised_table(summary.table, summary.columns, lake.gold_place)


def create_gold(lake: Lake, summary: SummaryTable) -> bool:
    """Build a missing summary from all of silver and register it. Return whether it was built."""
    table = gold_table(lake, summary)
    if table.exists():
        table.register()
        return False
    table.replace(summary.build(_read_committed_silver(lake)))
    return True


def create_missing_tables(lake: Lake, validated: ValidationResult) -> list[str]:
    """Create any missing silver or summary tables and return their names."""
    created = [SILVER_TABLE] if create_silver(lake, validated) else []
    lake.silver.register()
    was_built = run_concurrently(lake.spark, partial(create_gold, lake), SUMMARIES)
    return created + [summary.table for summary in compress(SUMMARIES, was_built)]


def rebuild_gold(
    lake: Lake, summary: SummaryTable, dates: Collection[str], load_id: str = ""
) -> None:
    """Recompute a summary for the unexpired ``dates``, reading only those silver partitions."""
    if cutoff := get_retention_cutoff(lake):
        dates = {day for day in dates if not is_before(day, cutoff)}
    gold_table(lake, summary).replace(
        summary.build(_read_committed_silver(lake, dates)), dates, load_id
    )


def backfill_gold(lake: Lake, summary: SummaryTable, first: date, last: date) -> None:
    """Recompute the dates from ``first`` to ``last`` inclusive, leaving other dates unchanged."""
    if not gold_table(lake, summary).exists():
        raise ValueError(
            f"Build {summary.table} first; a range alone would pass for all of it."
        )
    rebuild_gold(lake, summary, get_date_partitions_between(first, last))


def refresh(
    lake: Lake, validated: ValidationResult, load_id: str, from_checkpoint: bool = False
) -> None:
    """Append a load to silver, then recompute each summary for the affected dates only.

    Retrying a refresh completes any unfinished work without adding duplicates. Set
    ``from_checkpoint`` if the load is already checkpointed, to avoid materializing it again.
    """
    accepted, rejected = prepare_for_storage(lake, validated)
    if not from_checkpoint:
        # Checkpoint so that collecting the affected dates does not parse the load again.
        accepted = checkpointed(accepted)
    append_validated(lake, lake.silver, ValidationResult(accepted, rejected), load_id)
    refresh_gold(lake, accepted, load_id)


def refresh_from_events(lake: Lake, events: DataFrame, load_id: str) -> None:
    """Run ``refresh`` on typed events, scanning them once for both silver and the quarantine."""
    if erased_users_table(lake).exists():
        # Skip the input checkpoint, which would persist another copy of erased users' rows.
        refresh(lake, validate_events(events), load_id)
    else:
        refresh(
            lake, validate_events(checkpointed(events)), load_id, from_checkpoint=True
        )


def refresh_gold(lake: Lake, loaded_events: DataFrame, load_id: str) -> None:
    """Recompute each summary for the dates on which its topic appears in ``loaded_events``.

    No other silver partition is read or listed, so the cost does not grow with the table's history.
    """
    topic_partitions = loaded_events.selectExpr(
        "topic", "string(date) AS date", "string(hour) AS hour"
    )
    affected = topic_partitions.distinct().collect()
    partitions = {(day, hour) for _, day, hour in affected}
    catalog.add_partitions(lake.spark, lake.silver.name, ["date", "hour"], partitions)

    def refresh_summary(summary: SummaryTable) -> None:
        dates = {
            day or NULL_PARTITION
            for topic, day, _ in affected
            if topic == summary.topic
        }
        if not create_gold(lake, summary) and dates:
            rebuild_gold(lake, summary, dates, load_id)

    run_concurrently(lake.spark, refresh_summary, SUMMARIES)


def create_silver_from_raw(
    lake: Lake, validator: Validator = validate_messages
) -> bool:
    """Create silver from the raw files, tracking the processed files for incremental refreshes."""
    silver = lake.silver
    file_source = lake.intake("silver-files")
    if silver.has_load(INITIAL_LOAD_ID) or (
        silver.exists() and not file_source.has_begun()
    ):
        return False
    with silver.loading(INITIAL_LOAD_ID):
        for load in file_source:
            append_silver(lake, validator(load.lines), load.load_id)
    return True


def refresh_from_raw(lake: Lake, validator: Validator = validate_messages) -> None:
    """Load each new raw file into silver exactly once and refresh the affected gold dates."""
    if create_silver_from_raw(lake, validator):
        return
    file_source = lake.intake("silver-files")
    if lake.silver_folder.names() and not file_source.has_begun():
        raise ValueError(
            "This silver table was not built from the raw files; rows would repeat."
        )
    for load in file_source:
        refresh(lake, validator(load.lines), load.load_id)


def _read_committed_silver(
    lake: Lake, dates: Collection[str] | None = None
) -> DataFrame:
    if lake.silver.has_begun(INITIAL_LOAD_ID) and not lake.silver.has_load(
        INITIAL_LOAD_ID
    ):
        raise ValueError(
            "The build of silver was interrupted; finish it before summarising."
        )
    return lake.silver.read(dates)


def _with_load_id(rejected: DataFrame, load_id: str) -> DataFrame:
    return rejected.withColumn("load_id", lit(load_id))
