"""Tests for silver-layer validation, loading and maintenance. Corrupted payloads are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from cartlake import Lake
from cartlake.operators import silver
from cartlake.operators.events import decode
from cartlake.plans import layers, maintenance, repairs, serving, upserts
from cartlake.schemas import ORDERS_TOPIC, SILVER_COLUMNS
from cartlake.sources import catalog
from tests.compare import assert_same_rows, snapshot_data_files, to_sorted_rows
from tests.faults import crash_before_load_commit
from tests.rows import (
    make_events_df,
    iso_at,
    make_messages_df,
    timestamp_at,
    order,
    make_payment_event,
    make_user_event,
)

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def screened(spark):
    return lambda *events: silver.validate_events(make_events_df(spark, *events))


def test_rejects_message_with_first_matching_reason(spark):
    accepted_df, rejected_df = silver.validate_messages(
        make_messages_df(
            spark,
            (ORDERS_TOPIC, None),
            (ORDERS_TOPIC, "{'order_amount': 'x'}"),
            order("A", "CREATED", None, order_amount="1"),
            order("A", "CREATED", None),
            order("A", "CREATED", ""),
            order(None, "never heard of", extra=[1]),
            ("other-events", None),
        )
    )
    reasons = ["empty", "bad_json", "bad_type", "missing_time", "bad_time"]
    assert to_sorted_rows(rejected_df.select("message_id", "reason")) == list(
        enumerate(reasons, start=1)
    )
    assert to_sorted_rows(accepted_df.select("message_id")) == [(6,)]


def test_silver_is_partitioned_by_date_and_hour_and_created_once(spark, lake, screened):
    events = [
        order("A", "CREATED"),
        make_user_event("U", time=iso_at(hours=23)),
        make_payment_event("B", "FAILED", "x"),
    ]
    assert layers.create_silver(lake, screened(*events))
    files_before = snapshot_data_files(lake.root)
    assert not layers.create_silver(lake, screened(order("C", "CREATED")))
    assert snapshot_data_files(lake.root) == files_before

    layers.register_silver(lake)
    partitions = to_sorted_rows(spark.sql(f"SHOW PARTITIONS {lake.silver.name}"))
    assert partitions == [("date=2026-01-05/hour=10",), ("date=2026-01-06/hour=9",)]
    assert spark.table(lake.silver.name).dtypes == list(SILVER_COLUMNS.items())
    quarantined_df = decode(spark.table(lake.quarantine.name))
    assert to_sorted_rows(
        quarantined_df.select("reason", "order_id", "event_time")
    ) == [("bad_time", "B", "x")]


def test_stores_and_aggregates_boundary_timestamps(spark, lake, screened):
    boundary_times = ["0000-01-01T00:00:00+01:00", "9999-12-31T23:30:00-01:00"]
    for load_id in ("first", "second"):
        layers.refresh(
            lake,
            screened(*[order("A", "CREATED", time) for time in boundary_times]),
            load_id,
        )
    layers.register_silver(lake)
    for table, count_expr in (
        ("silver_events", "1"),
        ("orders_daily_summary", "total_orders"),
    ):
        yearly_query = f"SELECT year(date), sum({count_expr}) FROM {lake.qualified(table)} GROUP BY 1"
        assert to_sorted_rows(spark.sql(yearly_query)) == [(-1, 2), (10000, 2)]


def test_strict_validation_fails_on_malformed_timestamp_without_creating_table(
    spark, lake
):
    valid_events = [order("A", "CREATED"), order("B", "CREATED", None)]
    malformed_df = make_events_df(
        spark, *valid_events, order("C", "CREATED", "yesterday")
    )
    with pytest.raises(SparkRuntimeException, match="Malformed event_time: yesterday"):
        layers.create_silver(lake, silver.validate_events_strict(malformed_df))
    assert not lake.silver.exists() and not snapshot_data_files(lake.root)

    layers.create_silver(
        lake, silver.validate_events_strict(make_events_df(spark, *valid_events))
    )
    silver_df = lake.silver.read().select("order_id", "date", "hour")
    assert to_sorted_rows(silver_df) == [("A", MONDAY, 10), ("B", None, None)]


def test_recrawl_only_adds_new_partitions(spark, lake, screened):
    for hours in (0, 0, 1):
        layers.append_silver(
            lake,
            screened(make_user_event("U", time=iso_at(hours=hours))),
            f"load {hours}",
        )
        catalog.crawl_parquet(lake.silver.name, lake.silver.folder)
        assert spark.table(lake.silver.name).dtypes == list(SILVER_COLUMNS.items())
        assert spark.table(lake.silver.name).count() == hours + 1


def test_schema_evolution_and_compaction_preserve_old_rows_and_new_columns(spark, lake):
    v1_df = make_messages_df(spark, order("A", "CREATED", coupon_code="EARLY"))
    layers.create_silver(lake, silver.validate_messages(v1_df))
    lake.silver.register()
    files_before = snapshot_data_files(lake.silver.folder)

    v2_df = make_messages_df(
        spark, order("B", "CREATED", coupon_code="SAVE", gateway={"name": "east"})
    )
    layers.append_with_schema_evolution(
        lake, v2_df, silver.VERSION_2_FIELDS, "version 2"
    )
    layers.register_silver(lake)
    report_df = maintenance.compact_silver(lake.silver, lake.root / "compacted")

    assert snapshot_data_files(lake.silver.folder).items() > files_before.items()
    assert to_sorted_rows(report_df) == [(MONDAY, 10, 2, 1, 2, 2, True)]
    for df in (
        spark.table(lake.silver.name),
        spark.read.parquet(f"{lake.root.path}/compacted"),
    ):
        actual_df = df.select("order_id", "coupon_code", "gateway_name")
        assert_same_rows(actual_df, [("A", None, None), ("B", "SAVE", "east")])


def test_evolved_schema_persists_across_catalogs_and_loads(spark, lake, screened):
    def make_coupon_df(code):
        return make_messages_df(spark, order(code, "CREATED", coupon_code=code))

    layers.append_with_schema_evolution(
        lake, make_coupon_df("A"), silver.VERSION_2_FIELDS, "version 2"
    )
    reopened_lake = Lake(spark, lake.root.path, f"{lake.database}_2")
    layers.refresh(
        reopened_lake, silver.validate_messages(make_coupon_df("B")), "ordinary"
    )
    layers.append_silver(
        reopened_lake, screened(order("typed", "CREATED")), "without payloads"
    )
    serving.register_all_tables(reopened_lake)
    for df in (reopened_lake.silver.read(), spark.table(reopened_lake.silver.name)):
        assert set(df.columns) > set(silver.VERSION_2_FIELDS)
        expected = [("A", "A"), ("B", "B"), ("typed", None)]
        assert_same_rows(df.select("order_id", "coupon_code"), expected)
    with pytest.raises(ValueError, match="other columns named coupon_code"):
        reopened_lake.add_fields({"coupon_code": ("double", "coupon.value")})


def test_replay_loads_repaired_events_once_and_keeps_others_quarantined(lake, screened):
    def get_quarantined_order_ids():
        return sorted(
            row["order_id"] for row in repairs.read_quarantined_rows(lake).collect()
        )

    repairable = order("A", "CREATED", "2026-01-06 07:00:00")
    layers.append_silver(
        lake, screened(repairable, repairable, order("B", "CREATED", "x")), "one"
    )
    for replay_id in ("first", "first", "second"):
        repairs.replay_repairable(lake, replay_id)
    silver_df = lake.silver.read().select("event_time", "date", "hour")
    assert to_sorted_rows(silver_df) == 2 * [
        ("2026-01-06T07:00:00.000000Z", TUESDAY, 7)
    ]
    assert get_quarantined_order_ids() == ["B"]

    layers.append_silver(lake, screened(repairable), "two")
    assert get_quarantined_order_ids() == ["A", "B"]
    repairs.replay_repairable(lake, "third")
    assert lake.silver.read().count() == 3 and get_quarantined_order_ids() == ["B"]


def test_replay_retry_completes_partial_quarantine_release(lake, screened):
    layers.append_silver(
        lake, screened(*3 * [order("A", "CREATED", "1767607200000")]), "one"
    )
    partial_df = (
        lake.quarantine.read().limit(1).selectExpr("*", "'replay' AS replay_id")
    )
    with crash_before_load_commit():
        repairs.released_table(lake).append(partial_df, "replay")
    repairs.replay_repairable(lake, "replay")
    assert (
        lake.silver.read().count() == 3
        and repairs.read_quarantined_rows(lake).isEmpty()
    )


def test_merge_moves_corrected_event_to_new_date(spark, lake):
    initial_events = [
        order("A", "CREATED", event_id="1"),
        order("B", "CREATED", event_id=""),
    ]
    correction = order(
        "A", "CREATED", iso_at(days=1), event_id="1", landed_at=timestamp_at(days=2)
    )
    for load_number, events in (
        (1, initial_events),
        (2, [correction]),
        (2, [correction]),
        (1, initial_events),
    ):
        upserts.merge_events(lake, make_events_df(spark, *events), load_number)

    table = upserts.merged_events_table(lake)
    assert to_sorted_rows(table.read().select("date", "first_load", "last_load")) == [
        (TUESDAY, 1, 2)
    ]
    assert to_sorted_rows(lake.quarantine.read().select("reason")) == [("missing_id",)]


def test_late_event_does_not_overwrite_newer_order_state(spark, lake):
    newer_df = make_events_df(
        spark, order("A", "COMPLETED", iso_at(days=1), order_amount=None)
    )
    older_df = make_events_df(spark, order("A", "CREATED"))
    for load_id, events_df in (("one", newer_df), ("two", older_df), ("two", older_df)):
        upserts.upsert_orders(lake, events_df, load_id)
    assert to_sorted_rows(upserts.order_state_table(lake).read()) == [
        (
            "A",
            "COMPLETED",
            None,
            "INR",
            "USR-1",
            timestamp_at(),
            timestamp_at(days=1),
            2,
            MONDAY,
        )
    ]
