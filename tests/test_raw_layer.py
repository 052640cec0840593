"""Test raw file ingestion, cataloging and maintenance. The corrupt payloads are synthetic."""

import pytest

from cartlake.operators import bronze
from cartlake.plans import maintenance, serving
from cartlake.plans.crawl import bronze_table_name, crawl_raw
from cartlake.plans.daily import run_daily
from cartlake.schemas import ORDERS_TOPIC, USERS_TOPIC
from cartlake.sources.raw import RawLayer
from tests.compare import assert_same_rows, snapshot_data_files, to_sorted_rows
from tests.rows import (
    iso_at,
    make_messages_df,
    order,
    to_payload,
    make_user_event,
    write_raw_file,
)

UNKNOWN_PARTITION = "topic=order-events/date=unknown/hour=unknown/"
HOUR_10_PARTITION = "topic=order-events/date=2026-01-05/hour=10/"


def test_partitions_messages_by_event_time_with_unknown_fallback(spark, lake):
    messages_df = make_messages_df(
        spark,
        order("A", "CREATED", order_amount="mistyped"),
        order("A", "CREATED", "2026-01-03T22:15:00-05:00"),
        order("A", "CREATED", "2026-01-05T10:00:00"),
        (ORDERS_TOPIC, f'{{"inner": {{"event_time": "{iso_at()}"}}}}'),
        (ORDERS_TOPIC, f'{{"event_time": "{iso_at()}", "cut'),
        (ORDERS_TOPIC, ""),
        (ORDERS_TOPIC, None),
        ("Order-Events", to_payload(order("A", "CREATED"))),
    )
    assert to_sorted_rows(maintenance.backfill(lake, messages_df, "export")) == [
        (1, HOUR_10_PARTITION),
        (2, "topic=order-events/date=2026-01-04/hour=03/"),
        (3, UNKNOWN_PARTITION),
        (4, UNKNOWN_PARTITION),
        (5, UNKNOWN_PARTITION),
    ]


def test_backfill_preserves_payload_bytes_and_is_idempotent(spark, lake):
    payloads = ['{ "é" :\t"\\u00e9" } ', "same", "same", "\x00 "]
    messages_df = make_messages_df(
        spark, *[(ORDERS_TOPIC, payload) for payload in payloads]
    )
    for _ in range(2):
        assert maintenance.backfill(lake, messages_df, "export").count() == len(
            payloads
        )
    [(path, (_, content))] = snapshot_data_files(lake.raw.folder).items()
    assert path.startswith(UNKNOWN_PARTITION)
    assert sorted(content.splitlines()) == sorted(
        payload.encode() for payload in payloads
    )


def test_preserves_byte_order_mark_at_start_of_file(spark, lake):
    lake.raw.append(
        bronze.assign_partitions(make_messages_df(spark, (ORDERS_TOPIC, "﻿{}"))), "load"
    )
    assert to_sorted_rows(lake.raw.lines().select("payload")) == [("﻿{}",)]


def test_crawled_tables_reflect_new_raw_files_and_schema_changes(spark, lake):
    table_name = bronze_table_name(lake, ORDERS_TOPIC)
    first_payload = (
        '{"order_id": "A", "order_amount": 1, "skus": ["x"], "gateway": {"a b": 1.5}}'
    )
    write_raw_file(
        lake,
        HOUR_10_PARTITION + "1.json",
        first_payload,
        '{"order_id": "B", "Order_ID": 1}',
    )
    discovered_columns = to_sorted_rows(crawl_raw(lake))
    schema = spark.table(table_name).schema
    assert (
        to_sorted_rows(crawl_raw(lake)) == discovered_columns
        and spark.table(table_name).schema == schema
    )
    assert to_sorted_rows(
        spark.sql(f"SELECT order_id, skus, gateway, hour FROM {table_name}")
    ) == [
        ("A", '["x"]', '{"a b": 1.5}', "10"),
        ("B", None, None, "10"),
    ]

    write_raw_file(
        lake, UNKNOWN_PARTITION + "2.json", '{"order_id": "C", "gift": true}'
    )
    crawl_raw(lake)
    assert to_sorted_rows(
        spark.sql(f"SELECT order_id, date FROM {table_name} WHERE gift")
    ) == [("C", "unknown")]

    write_raw_file(lake, HOUR_10_PARTITION + "3.json", '{"order_amount": 2.5}')
    crawl_raw(lake)
    assert to_sorted_rows(
        spark.sql(f"SELECT count(*), sum(order_amount) FROM {table_name}")
    ) == [(4, 3.5)]


def test_crawl_and_daily_batch_handle_pathological_json(spark, lake):
    wide_object = {f"sku{index}": 1 for index in range(30_001)}
    extra_fields = [
        wide_object,
        {"_corrupt_record": 1, "": 2, 500 * "k": 3},
        {"cart": wide_object},
    ]
    lines = [to_payload(order("A", "CREATED") | fields) for fields in extra_fields]
    for depth in (400, 990):
        nested_json = depth * '{"in":' + "1" + depth * "}"
        lines.append(
            f'{{"deep": {nested_json}, {to_payload(order("A", "CREATED"))[1:]}'
        )
    write_raw_file(lake, HOUR_10_PARTITION + "1.json", *lines)
    run_daily(lake, retries=0)

    column_types = {
        name: data_type for _, name, data_type, _ in to_sorted_rows(crawl_raw(lake))
    }
    assert column_types.keys() > {key for fields in extra_fields for key in fields}
    assert (column_types["deep"], column_types["cart"], column_types["sku30000"]) == (
        "struct",
        "struct",
        "bigint",
    )
    bronze_df = spark.table(bronze_table_name(lake, ORDERS_TOPIC))
    assert to_sorted_rows(
        bronze_df.selectExpr("count(order_id)", "sum(_corrupt_record)")
    ) == [(5, 1)]
    assert to_sorted_rows(
        serving.read_dashboard(lake, "orders_per_day").select("total_orders")
    ) == [(5,)]
    serving.register_all_tables(lake)
    rare_field_sql = (
        f"SELECT count(get_json_object(payload, '$.sku9999')) FROM {lake.raw.name}"
    )
    assert "sku9999" not in bronze_df.columns and to_sorted_rows(
        spark.sql(rare_field_sql)
    ) == [(1,)]


def test_compaction_splits_large_partition_by_size_and_preserves_source_files(lake):
    for file_index in range(12):
        lines = [f"{file_index:04d}-{line_index:05d}" for line_index in range(25)]
        write_raw_file(lake, f"{HOUR_10_PARTITION}{file_index}.json", *lines)
        write_raw_file(lake, f"{UNKNOWN_PARTITION}{file_index}.json", "broken", "")
    source_files = snapshot_data_files(lake.raw.folder)

    target = RawLayer.at(lake.root / "compacted")
    report_df = maintenance.compact_raw(lake.raw.lines(), target, file_bytes=1000)
    assert to_sorted_rows(report_df.select("hour", "files", "lines")) == [
        ("10", 3, 300),
        ("unknown", 1, 12),
    ]
    assert_same_rows(target.lines(), lake.raw.lines())
    assert snapshot_data_files(lake.raw.folder) == source_files


def test_maintenance_rejects_source_layer_as_target(lake):
    write_raw_file(lake, HOUR_10_PARTITION + "1.json", "{}")
    for operation in (maintenance.compact_raw, maintenance.repartition_by_event_time):
        with pytest.raises(ValueError, match="already holds data"):
            operation(lake.raw.lines(), lake.raw)


def test_repartition_moves_lines_into_and_out_of_unknown_partition(lake):
    next_day_payload = to_payload(make_user_event("U", time=iso_at(hours=23)))
    write_raw_file(
        lake,
        f"topic={USERS_TOPIC}/date=unknown/hour=unknown/1.json",
        "broken",
        next_day_payload,
    )
    write_raw_file(
        lake,
        f"topic={USERS_TOPIC}/date=2026-01-05/hour=10/2.json",
        next_day_payload,
        "{}",
    )
    source_files = snapshot_data_files(lake.raw.folder)

    target = RawLayer.at(lake.root / "refiled")
    maintenance.repartition_by_event_time(lake.raw.lines(), target)
    invalid_rows = [
        (line, USERS_TOPIC, "unknown", "unknown") for line in ("broken", "{}")
    ]
    assert_same_rows(
        target.lines(),
        invalid_rows + 2 * [(next_day_payload, USERS_TOPIC, "2026-01-06", "09")],
    )
    assert snapshot_data_files(lake.raw.folder) == source_files
