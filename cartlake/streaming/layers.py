"""Streaming ingestion into the raw and silver layers. Late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.columns import is_blank
from cartlake.operators.bronze import assign_partitions
from cartlake.operators.events import (
    decode,
    filter_subscribed,
    filter_timestamped_events,
)
from cartlake.operators.silver import validate_messages
from cartlake.plans.layers import append_silver
from cartlake.sources.lake import Lake
from cartlake.sources.partitions import get_date_partitions
from cartlake.sources.tables import AppendTable
from cartlake.streaming.runner import FLUSH_INTERVAL, MERGE_INTERVAL, start

_UNIQUE_EVENT_COLUMNS = {
    "topic": "string",
    "event_id": "string",
    "event_at": "timestamp",
    "payload": "string",
    "date": "date",
}


def ingest_raw(
    messages: DataFrame, lake: Lake, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Write every payload unchanged to the raw layer, partitioned by topic, UTC date and hour.

    Spark's built-in file sink is not used because it leaves orphan files from failed tasks and
    hides them only through its metadata log, which the per-topic catalog tables do not read.
    """
    return start(
        assign_partitions(messages),
        lake,
        "ingest",
        lake.raw.append,
        interval,
        cache=False,
    )


def ingest_silver(
    messages: DataFrame, lake: Lake, interval: str | None = FLUSH_INTERVAL
) -> StreamingQuery:
    """Stream messages directly into silver, using the quarantine as the dead-letter table."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        append_silver(lake, validate_messages(batch_df), load_id)

    return start(messages, lake, "silver", write_batch, interval)


def unique_events_table(lake: Lake) -> AppendTable:
    return lake.append_table("unique_events", _UNIQUE_EVENT_COLUMNS, ["date"])


def deduplicate(
    messages: DataFrame, lake: Lake, interval: str | None = MERGE_INTERVAL
) -> StreamingQuery:
    """Deduplicate messages by topic, event id and event time, however late duplicates arrive.

    Tracking every id would grow the state store without bound. Duplicates share an event date, so
    it is enough to check the key columns of those date partitions in the output table. Messages
    without an id are never treated as duplicates, and those without a valid time are dropped.
    """
    table = unique_events_table(lake)
    key_columns = ["topic", "event_id", "event_at", "date"]

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with_id_df = batch_df.where(~is_blank("event_id"))
        # Semi-join the output against the batch, rather than the reverse, so Spark can broadcast a
        # small batch's keys and avoid shuffling the much larger output table.
        keys_df = with_id_df.select(*key_columns).distinct()
        existing_df = table.read(get_date_partitions(batch_df)).where(
            ~is_blank("event_id")
        )
        seen_df = existing_df.join(keys_df, key_columns, "left_semi")
        deduplicated_df = with_id_df.groupBy(*key_columns).agg(
            F.min("payload").alias("payload")
        )
        new_df = deduplicated_df.join(seen_df, key_columns, "left_anti")
        table.append(new_df.unionByName(batch_df.where(is_blank("event_id"))), load_id)

    events = filter_timestamped_events(
        decode(filter_subscribed(messages), ["event_id", "event_time"])
    )
    return start(events.select(*table.columns), lake, "dedup", write_batch, interval)
