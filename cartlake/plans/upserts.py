"""Maintain tables with one row per key through incremental upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartlake.operators.orders import (
    ORDER_STATE_COLUMNS,
    combine_order_states,
    order_state_changes,
)
from cartlake.operators.silver import (
    MERGED_COLUMNS,
    get_latest_versions,
    validate_for_merge,
)
from cartlake.plans.layers import quarantine_rejects
from cartlake.sources.lake import Lake
from cartlake.sources.upserted import UpsertTable


def merged_events_table(lake: Lake) -> UpsertTable:
    return lake.upserted_table("merged_events", MERGED_COLUMNS, get_latest_versions)


def order_state_table(lake: Lake) -> UpsertTable:
    return lake.upserted_table("order_state", ORDER_STATE_COLUMNS, combine_order_states)


def merge_events(lake: Lake, events: DataFrame, load_number: int) -> None:
    """Upsert a numbered load by event ID, deduplicating redeliveries and applying corrections."""
    load_id = f"merge-{load_number}"
    accepted, rejected = validate_for_merge(events)
    quarantine_rejects(lake, rejected, load_id)
    changes = accepted.withColumns(
        {"first_load": lit(load_number), "last_load": lit(load_number)}
    )
    merged_events_table(lake).merge(changes, load_id)


def upsert_orders(lake: Lake, events: DataFrame, load_id: str) -> None:
    """Upsert order events into each order's state. Stale events never overwrite newer state."""
    order_state_table(lake).merge(order_state_changes(events), load_id)
