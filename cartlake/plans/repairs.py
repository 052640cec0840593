"""Repair and replay quarantined events whose only defect is a malformed timestamp.

Replayed rows are not deleted from the quarantine. A separate table tracks which were released.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartlake.operators.silver import ValidationResult, get_repaired_events, with_repair
from cartlake.plans.layers import append_validated, prepare_for_storage
from cartlake.sources.lake import Lake
from cartlake.sources.recovery import find_missing_rows
from cartlake.sources.tables import AppendTable


def released_table(lake: Lake) -> AppendTable:
    columns = lake.quarantine.columns | {"replay_id": "string"}
    return lake.append_table("quarantine_released", columns, ["replay_id"])


def read_quarantined_rows(lake: Lake) -> DataFrame:
    """Return the unreleased quarantine rows, decoded, with the applicable ``repair`` for each."""
    return with_repair(
        find_missing_rows(lake.quarantine.read(), released_table(lake).read())
    )


def replay_repairable(lake: Lake, replay_id: str) -> DataFrame:
    """Append repairable quarantined rows to silver and return them in the silver schema.

    No row is released twice. To resume a failed replay, retry it with the same ``replay_id``.
    """
    released = released_table(lake)
    already_released = released.read().where(col("replay_id") != replay_id)
    pending = with_repair(find_missing_rows(lake.quarantine.read(), already_released))
    repairable = pending.where(col("repaired_time").isNotNull())
    released.append(repairable.withColumn("replay_id", lit(replay_id)), replay_id)
    events = get_repaired_events(released.read_load(replay_id))
    prepared = prepare_for_storage(
        lake, ValidationResult(events, lake.quarantine.read().limit(0))
    )
    append_validated(lake, lake.silver, prepared, f"repair-{replay_id}")
    return prepared.accepted
