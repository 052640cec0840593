"""Test event generation from templates and the Kafka and file-backed message logs."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from cartlake.operators import templates
from cartlake.plans import publishing
from cartlake.schemas import ORDERS_TOPIC, TOPICS, USERS_TOPIC
from cartlake.sources.topics import FileLog, from_kafka_records, open_log
from tests.compare import snapshot_data_files, to_sorted_rows
from tests.rows import START, make_df, iso_at

EVENT = {
    "event_id": "old",
    "created_at": None,
    "whole": 1.0,
    "count": 2**70,
    "tiny": 1e-9,
    "quoted": "12",
    "nothing": None,
    "word": "null",
    'odd "key"': '[é\n"\\]',
    "nested": {"event_id": "inner", "created_at": "kept", "list": [1, None, True]},
}


def documents(spark, *bodies):
    return make_df(
        spark, {"template_id": "bigint", "body": "string"}, enumerate(bodies)
    )


def test_replay_changes_only_ids_and_timestamps(spark, tmp_path):
    log = open_log(spark, str(tmp_path))
    body = json.dumps({ORDERS_TOPIC: [EVENT], USERS_TOPIC: [{}]}, indent=1)
    publishing.replay_templates(documents(spark, body), log, cycles=1, clock=iso_at())

    published = {
        row["topic"]: json.loads(row["payload"]) for row in log.read().collect()
    }
    assert published[ORDERS_TOPIC].pop("event_id").startswith("ord-")
    assert published[ORDERS_TOPIC].pop("trace_id").startswith("trace-")
    expected = EVENT | {"event_time": iso_at(), "created_at": iso_at()}
    del expected["event_id"]
    assert json.dumps(published[ORDERS_TOPIC], sort_keys=True) == json.dumps(
        expected, sort_keys=True
    )
    assert published[USERS_TOPIC].keys() == {"event_id", "trace_id", "event_time"}
    partition_dirs = {name.partition("/")[0] for name in snapshot_data_files(tmp_path)}
    assert partition_dirs == {f"sink={ORDERS_TOPIC}", f"sink={USERS_TOPIC}"}


def test_event_time_defaults_to_current_time(spark):
    events_df = templates.explode_templates(
        documents(spark, json.dumps({USERS_TOPIC: [{}]}))
    )
    start_time = datetime.now(UTC)
    event_time = json.loads(templates.generate_events(events_df, 1).first()["payload"])[
        "event_time"
    ]
    assert event_time.endswith("Z") and start_time <= datetime.fromisoformat(
        event_time
    ) <= datetime.now(UTC)


def test_ids_are_stable_on_recompute_and_unique_across_replays(spark):
    events_df = templates.explode_templates(
        documents(spark, json.dumps({USERS_TOPIC: [{}, {}]}))
    )
    first_df, second_df = (
        templates.generate_events(events_df, 2, iso_at()).select("payload")
        for _ in range(2)
    )
    assert to_sorted_rows(first_df) == to_sorted_rows(first_df.repartition(3))
    assert first_df.union(second_df).distinct().count() == 8
    with pytest.raises(ValueError, match="at least one cycle"):
        templates.generate_events(events_df, 0)


def test_malformed_template_is_reported_and_yields_no_events(spark, lake):
    # Synthetic document, truncated after its first event.
    truncated_body = json.dumps({USERS_TOPIC: [{}, {}]})[:-4]
    events_df = publishing.load_templates(
        lake, documents(spark, truncated_body, '{"x": [{}]}'), "load"
    )
    assert to_sorted_rows(events_df) == [(1, "x", 1, "{}")]
    assert to_sorted_rows(publishing.malformed_templates_table(lake).read()) == [
        (0, truncated_body)
    ]


def test_open_log_selects_kafka_or_file_backend_by_address(spark):
    kafka_log = open_log(
        spark, "kafka://one.invalid:9092", {"maxOffsetsPerTrigger": "5"}
    )
    assert kafka_log.reader_options(TOPICS) == {
        "kafka.bootstrap.servers": "one.invalid:9092",
        "subscribe": "order-events,payment-events,user-events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }
    assert open_log(spark, "/data/log") == FileLog(spark, "/data/log")


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    records_df = spark.range(2).select(
        col("id").cast("int").alias("partition"),
        lit(7).cast("bigint").alias("offset"),
        lit(USERS_TOPIC).alias("topic"),
        lit(iso_at()).cast("timestamp").alias("timestamp"),
        lit("é".encode()).alias("value"),
        lit(None).cast("binary").alias("key"),
    )
    expected = [
        (message_id, USERS_TOPIC, START, "é", None) for message_id in (7, 2**48 + 7)
    ]
    assert to_sorted_rows(from_kafka_records(records_df)) == expected
