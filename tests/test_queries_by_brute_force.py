"""Compare queries that have no SQL equivalent against pure Python over the same input tables."""

import json
import math
import re
import zlib
from collections import Counter
from operator import itemgetter

import pytest

from cartlake.queries import bronze, publishing, silver, streams
from cartlake.schemas import TOPIC_FIELDS, TOPICS
from tests.brute_force import (
    read_all_events,
    group_by,
    parse_timestamp,
    parse_json_object,
    read_table_rows,
    read_timestamped_events,
)
from tests.compare import assert_same_rows, to_sorted_rows

FIXED_TIMESTAMP = "2026-02-01T08:30:00.250000Z"
UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def test_raw_compaction_preserves_lines_in_one_file_per_partition(run, data_dir):
    def parse_partition_values(file):
        return tuple(re.findall("=([^/]*)/", file["object_key"]))

    expected = []
    for partition, files in group_by(
        read_table_rows(data_dir, "bronze_objects"), parse_partition_values
    ).items():
        lines = [
            line.encode() for file in files for line in file["body"].split("\n") if line
        ]
        if lines:
            content_stats = (
                len(lines),
                sum(map(len, lines)),
                sum(map(zlib.crc32, lines)),
            )
            expected.append((*partition, len(files), 1, *content_stats))
    assert_same_rows(run(bronze.bronze_compaction, data_dir), expected)


def test_silver_compaction_preserves_rows_in_one_file_per_hour(run, data_dir):
    def get_load_index(event):
        return sum(
            f"{event['landed_at']:%F}" >= cutoff
            for cutoff in ("2025-12-29", "2026-01-05")
        )

    events_by_partition = group_by(
        read_timestamped_events(data_dir),
        lambda event: (event["at"].date(), event["at"].hour),
    )
    expected = [
        (
            *partition,
            len(set(map(get_load_index, events))),
            1,
            len(events),
            len(events),
            True,
        )
        for partition, events in events_by_partition.items()
    ]
    assert_same_rows(run(silver.silver_compaction, data_dir), expected)


def test_published_messages_decode_to_source_rows(run, data_dir):
    decoded_rows = []
    for message in run(publishing.event_publish, data_dir).to_pylist():
        event, fields = json.loads(message["payload"]), TOPIC_FIELDS[message["topic"]]
        assert "\n" not in message["payload"] and event.keys() == fields.keys()
        for name in ("event_id", "event_time", "user_id", "failure_reason"):
            assert message[name] == event.get(name)
        assert message["amount"] == event.get(
            "order_amount", event.get("payment_amount")
        )
        assert message["key_count"] == len(fields)
        assert message["null_keys"] == list(event.values()).count(None)
        decoded_rows.append((message["topic"], *itemgetter(*fields)(event)))
    source_rows = [
        (event["topic"], *itemgetter(*TOPIC_FIELDS[event["topic"]])(event))
        for event in read_all_events(data_dir)
    ]
    assert Counter(decoded_rows) == Counter(source_rows)


def test_replay_generates_five_copies_of_each_template_event(run, data_dir):
    def stringify(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"))
        )

    def get_expected_fields(event):
        timestamps = [
            FIXED_TIMESTAMP if key in event else None
            for key in optional_timestamp_fields
        ]
        return (
            FIXED_TIMESTAMP,
            *timestamps,
            stringify(event.get("event_type")),
            stringify(event.get("user_id")),
        )

    optional_timestamp_fields = ("created_at", "processed_at", "registered_at")
    expected = [
        (document["template_id"], topic, position, cycle, *get_expected_fields(event))
        for document in read_table_rows(data_dir, "template_documents")
        for topic, events in (parse_json_object(document["body"]) or {}).items()
        if isinstance(events, list)
        for position, event in enumerate(events, start=1)
        if isinstance(event, dict)
        for cycle in range(1, 6)
    ]
    result = run(publishing.template_replay_stamped, data_dir)
    assert_same_rows(result.drop_columns(["event_id", "trace_id"]), expected)

    id_rows = to_sorted_rows(result.select(["topic", "event_id", "trace_id"]))
    for topic, event_id, trace_id in id_rows:
        assert re.fullmatch(f"{re.escape(topic[:3])}-{UUID_PATTERN}", event_id)
        assert re.fullmatch(f"trace-{UUID_PATTERN}", trace_id)
    assert len(
        {prefixed_id[-36:] for _, *id_pair in id_rows for prefixed_id in id_pair}
    ) == 2 * len(id_rows)


def test_stream_dedup_keeps_one_message_per_event(run, data_dir):
    def get_dedup_key(message):
        event = parse_json_object(message["payload"]) or {}
        return (
            message["topic"],
            event.get("event_id"),
            parse_timestamp(event.get("event_time")),
        )

    input_by_key = group_by(read_table_rows(data_dir, "topic_messages"), get_dedup_key)
    input_by_key = {
        key: messages
        for key, messages in input_by_key.items()
        if key[0] in TOPICS and key[2]
    }
    result = run(streams.stream_dedup, data_dir).to_pylist()
    output_by_key = group_by(result, itemgetter("topic", "event_id", "event_at"))
    assert output_by_key.keys() == input_by_key.keys()
    get_payload = itemgetter("payload")
    for key, rows in output_by_key.items():
        assert len(rows) == (1 if key[1] else len(input_by_key[key]))
        assert Counter(map(get_payload, rows)) <= Counter(
            map(get_payload, input_by_key[key])
        )


def assert_heavy_hitters(result, data_dir):
    events = [
        event for event in read_all_events(data_dir) if event["user_id"] is not None
    ]
    topic_totals = Counter(event["topic"] for event in events)
    exact_counts = Counter((event["topic"], event["user_id"]) for event in events)
    heavy_hitters = {
        (topic, user): stats for topic, user, *stats in to_sorted_rows(result)
    }
    assert heavy_hitters.keys() >= {
        key
        for key, count in exact_counts.items()
        if count > 0.002 * topic_totals[key[0]]
    }
    for (topic, user), (estimate, total) in heavy_hitters.items():
        assert (
            total == topic_totals[topic] and exact_counts[topic, user] >= 0.001 * total
        )
        assert abs(estimate - exact_counts[topic, user]) <= 0.001 * total
