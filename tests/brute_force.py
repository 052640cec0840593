"""Plain Python dataset readers for computing expected results by brute force."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

import pyarrow.parquet as pq

from cartlake.schemas import TOPICS, table_name
from cartlake.sources.dataset import table_path

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))",
    re.ASCII,
)


def parse_timestamp(text: object) -> datetime | None:
    if not (isinstance(text, str) and _TIMESTAMP_PATTERN.fullmatch(text)):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_all_events(data_dir: str, *topics: str) -> list[dict]:
    return [
        row | {"topic": topic, "at": parse_timestamp(row["event_time"])}
        for topic in topics or TOPICS
        for row in read_table_rows(data_dir, table_name(topic))
    ]


def read_timestamped_events(
    data_dir: str, *topics: str, having: str = "at"
) -> list[dict]:
    """Return events with a valid timestamp and a non-null value in the ``having`` column."""
    return [
        row
        for row in read_all_events(data_dir, *topics)
        if row["at"] and row[having] is not None
    ]


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)
