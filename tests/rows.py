"""Helpers for building small test inputs. All IDs and amounts are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartlake import Lake
from cartlake.schemas import (
    EVENT_FIELDS,
    MESSAGE_COLUMNS,
    ORDERS_TOPIC,
    PAYMENTS_TOPIC,
    USERS_TOPIC,
    Columns,
    to_ddl,
)
from cartlake.sources.dataset import TABLES, table_path

START = datetime(2026, 1, 5, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def iso_at(**offset: float) -> str:
    return timestamp_at(**offset).isoformat() + "Z"


def order(
    order_id: str | None, status: str | None, time: str | None = iso_at(), **overrides
) -> dict:
    defaults = {
        "order_id": order_id,
        "order_status": status,
        "order_amount": 100.0,
        "currency": "INR",
    }
    return _make_event(ORDERS_TOPIC, f"ORDER_{status}", time) | defaults | overrides


def make_payment_event(
    order_id: str | None, status: str | None, time: str | None = iso_at(), **overrides
) -> dict:
    defaults = {
        "order_id": order_id,
        "payment_id": f"PAY-{order_id}",
        "payment_status": status,
        "payment_amount": 100.0,
        "payment_method": "UPI",
    }
    return _make_event(PAYMENTS_TOPIC, f"PAYMENT_{status}", time) | defaults | overrides


def make_user_event(
    user_id: str | None,
    kind: str = "ACTIVITY",
    time: str | None = iso_at(),
    **overrides,
) -> dict:
    defaults = {
        "user_id": user_id,
        "device_type": "WEB",
        "platform": "WEB",
        "location_country": "IN",
    }
    return _make_event(USERS_TOPIC, f"USER_{kind}", time) | defaults | overrides


def to_payload(event: dict, **json_options) -> str:
    payload = {
        key: value for key, value in event.items() if key not in ("topic", "landed_at")
    }
    return json.dumps(payload, **json_options)


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[dict | tuple]
) -> DataFrame:
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(_make_arrow_table(columns, records), to_ddl(columns))


def make_events_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(
        spark, EVENT_FIELDS | {"landed_at": "timestamp", "topic": "string"}, events
    )


def make_messages_df(
    spark: SparkSession, *sent: dict | tuple[str, str | None]
) -> DataFrame:
    """Build a DataFrame of messages, numbered from 1, from events or ``(topic, payload)`` tuples."""
    messages = [
        (
            (message["topic"], to_payload(message))
            if isinstance(message, dict)
            else message
        )
        for message in sent
    ]
    rows = [
        (message_id, topic, START, payload)
        for message_id, (topic, payload) in enumerate(messages, start=1)
    ]
    return make_df(spark, MESSAGE_COLUMNS, rows)


def write_dataset(dataset_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for table, columns in TABLES.items():
        pq.write_table(
            _make_arrow_table(columns, tables.get(table, [])),
            table_path(dataset_dir, table),
        )
    return str(dataset_dir)


def write_raw_file(lake: Lake, key: str, *lines: str) -> None:
    """Write a file to the raw layer as an external consumer would, without a trailing newline."""
    path = Path(lake.raw.folder.path, key)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())


def _make_event(topic: str, event_type: str, time: str | None) -> dict:
    return {
        "topic": topic,
        "event_type": event_type,
        "event_time": time,
        "schema_version": 1,
        "user_id": "USR-1",
        "landed_at": START,
    }


def _make_arrow_table(columns: Columns, rows: list[dict]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(rows, schema)
