"""Publish events to topics."""

from pyspark.sql import DataFrame

from cartlake.operators import templates
from cartlake.operators.events import encode
from cartlake.sources.lake import Lake
from cartlake.sources.tables import AppendTable
from cartlake.sources.topics import Log

DEFAULT_CYCLES = 5


def publish_events(events: DataFrame, log: Log) -> None:
    """Publish each typed event to its topic as JSON, including duplicates and invalid times."""
    log.publish(encode(events))


def malformed_templates_table(lake: Lake) -> AppendTable:
    columns = {"template_id": "bigint", "body": "string"}
    return lake.append_table("unreadable_templates", columns, [])


def load_templates(lake: Lake, documents: DataFrame, load_id: str) -> DataFrame:
    """Return the events from valid documents and store malformed ones for their authors to fix."""
    malformed_templates_table(lake).append(
        templates.filter_malformed_documents(documents), load_id
    )
    return templates.explode_templates(documents)


def replay_templates(
    documents: DataFrame,
    log: Log,
    cycles: int = DEFAULT_CYCLES,
    clock: str | None = None,
) -> DataFrame:
    """Publish ``cycles`` timestamped copies of each event and return the malformed documents."""
    log.publish(
        templates.generate_events(templates.explode_templates(documents), cycles, clock)
    )
    return templates.filter_malformed_documents(documents)
