"""Tests for streaming recovery from mid-batch crashes and handling of late-arriving events."""

import os
import time
from datetime import date
from functools import partial

import pytest

from cartlake.functions.times import HOUR
from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.gold import ORDER_SUMMARY, USER_SUMMARY
from cartlake.plans.layers import gold_table
from cartlake.plans.serving import read_dashboard
from cartlake.schemas import ORDERS_TOPIC
from cartlake.sources.topics import open_log
from cartlake.streaming import layers, payments, summaries, users
from cartlake.streaming.replay import Replay, run_replays
from cartlake.streaming.runner import start
from tests.compare import assert_same_rows, snapshot_data_files, to_sorted_rows
from tests.faults import (
    crash_after_snapshot_commit,
    crash_before_snapshot_commit,
    crash_before_load_commit,
)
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


class StreamHarness:
    """Writes rows to a file source and runs a streaming job until all input is processed."""

    def __init__(self, lake, job, df_factory=make_events_df):
        self._lake = lake
        self._job = job
        self._to_frame = partial(df_factory, lake.spark)

    def deliver(self, *rows, crashes=()):
        source_path = (self._lake.root / "feed").path
        self._to_frame(*rows).coalesce(1).write.parquet(source_path, mode="append")
        stream_df = self._lake.spark.readStream.schema(self._to_frame().schema).parquet(
            source_path
        )
        for crash in crashes:
            with crash():
                self._job(stream_df, self._lake, interval=None).awaitTermination()
        self._job(stream_df, self._lake, interval=None).awaitTermination()


@pytest.fixture
def crashes():
    return crash_before_snapshot_commit, crash_after_snapshot_commit


def test_interrupted_raw_batch_is_ingested_exactly_once(lake):
    harness = StreamHarness(lake, layers.ingest_raw, make_messages_df)
    harness.deliver((ORDERS_TOPIC, "a"))
    files_before = snapshot_data_files(lake.raw.folder)
    harness.deliver(
        (ORDERS_TOPIC, "a"), (ORDERS_TOPIC, "b"), crashes=[crash_before_load_commit]
    )
    assert to_sorted_rows(lake.raw.lines().select("payload")) == [
        ("a",),
        ("a",),
        ("b",),
    ]
    assert snapshot_data_files(lake.raw.folder).items() > files_before.items()


def test_ingests_restored_log_file_regardless_of_modification_time(
    spark, lake, tmp_path
):
    log = open_log(spark, str(tmp_path))
    for name, age_seconds in (("fresh", 0), ("newer", 0), ("restored", 9 * 86_400)):
        make_messages_df(spark, (ORDERS_TOPIC, name)).write.parquet(
            str(tmp_path / name)
        )
        for file in (tmp_path / name).iterdir():
            os.utime(file, 2 * (time.time() - age_seconds,))
        layers.ingest_raw(log.subscribe(), lake, interval=None).awaitTermination()
    assert to_sorted_rows(lake.raw.lines().select("payload")) == [
        ("fresh",),
        ("newer",),
        ("restored",),
    ]


def test_silver_and_quarantine_both_recover_after_crash(lake):
    harness = StreamHarness(lake, layers.ingest_silver, make_messages_df)
    harness.deliver(
        order("A", "CREATED"), (ORDERS_TOPIC, None), crashes=[crash_before_load_commit]
    )
    assert to_sorted_rows(lake.silver.read().select("order_id")) == [("A",)]
    assert to_sorted_rows(lake.quarantine.read().select("reason", "payload")) == [
        ("empty", None)
    ]


def test_deduplicates_year_old_events_after_restart(lake):
    original = order("A", "CREATED", event_id="1")
    blank_id_event = order("B", "CREATED", event_id="")
    harness = StreamHarness(lake, layers.deduplicate, make_messages_df)
    harness.deliver(
        original,
        original,
        blank_id_event,
        order("C", "CREATED", iso_at(days=365), event_id="1"),
    )
    duplicate = order("changed", "CREATED", "2026-01-05T15:30:00+05:30", event_id="1")
    new_event = order("D", "CREATED", event_id="2")
    harness.deliver(
        duplicate, blank_id_event, new_event, crashes=[crash_before_load_commit]
    )
    assert_same_rows(
        layers.unique_events_table(lake).read().select("event_id", "event_at"),
        [
            ("", timestamp_at()),
            ("", timestamp_at()),
            ("1", timestamp_at()),
            ("1", timestamp_at(days=365)),
            ("2", timestamp_at()),
        ],
    )


def test_late_order_updates_only_its_date_partition(lake, crashes):
    def start_job(stream_df, lake, interval):
        return summaries.maintain_order_summary(
            filter_timestamped_events(stream_df), lake, interval
        )

    harness = StreamHarness(lake, start_job)
    table = gold_table(lake, ORDER_SUMMARY)
    harness.deliver(
        order("A", "CREATED"), order("B", "CREATED", "2036-01-01T00:00:00Z")
    )
    unaffected_files = table.read({"2036-01-01"}).inputFiles()
    harness.deliver(order("A", "COMPLETED"), crashes=crashes)
    harness.deliver(order("A", "CANCELLED"))
    assert to_sorted_rows(table.read()) == [
        (1, 0, 0, 100.0, date(2036, 1, 1)),
        (3, 1, 1, 300.0, MONDAY),
    ]
    assert table.read({"2036-01-01"}).inputFiles() == unaffected_files


def test_counts_distinct_devices_across_batches(lake, crashes):
    def start_job(stream_df, lake, interval):
        return summaries.maintain_user_summary(
            filter_timestamped_events(stream_df), lake, interval
        )

    harness = StreamHarness(lake, start_job)
    harness.deliver(
        make_user_event(None, "LOGIN", device_type="WEB"),
        make_user_event(None, device_type=None),
    )
    harness.deliver(
        make_user_event(None, device_type="WEB"),
        make_user_event(None, device_type="web"),
        crashes=crashes,
    )
    summary_df = lake.spark.table(gold_table(lake, USER_SUMMARY).name)
    assert to_sorted_rows(summary_df) == [(None, 4, 0, 1, 3, 2, MONDAY)]
    assert to_sorted_rows(read_dashboard(lake, "user_activity")) == [
        (MONDAY, 1, 4, 0, 1, 3)
    ]


def test_late_event_merges_sessions_across_midnight(lake, crashes):
    harness = StreamHarness(lake, users.maintain_sessions)
    harness.deliver(
        make_user_event("U", "LOGIN", iso_at(hours=13.75)),
        make_user_event("U", "LOGIN", iso_at(hours=14.75)),
        make_user_event("U", time=iso_at(hours=15.25, microseconds=1)),
    )
    assert users.read_sessions(lake).count() == 3
    harness.deliver(make_user_event("U", time=iso_at(hours=14.25)), crashes=crashes)
    next_session_start = timestamp_at(hours=15.25, microseconds=1)
    assert to_sorted_rows(users.read_sessions(lake)) == [
        ("U", timestamp_at(hours=13.75), timestamp_at(hours=14.75), 3, 2),
        ("U", next_session_start, next_session_start, 1, 0),
    ]


def test_nulls_and_older_values_do_not_overwrite_user_state(lake, crashes):
    harness = StreamHarness(lake, users.maintain_latest_state)
    harness.deliver(
        make_user_event(
            "U", device_type="MOBILE", platform="IOS", location_country=None
        )
    )
    older = make_user_event(
        "U", "LOGIN", iso_at(days=-9), device_type="TABLET", location_country="NA"
    )
    newer = make_user_event(
        "U", time=iso_at(days=1), device_type=None, platform="", location_country=None
    )
    harness.deliver(older, newer, crashes=crashes)
    [state] = to_sorted_rows(users.user_state_table(lake).read())
    assert state[:6] == (
        "U",
        timestamp_at(days=1),
        timestamp_at(days=-9),
        "MOBILE",
        "",
        "NA",
    )


def test_matches_payments_to_orders_regardless_of_arrival_order(lake, crashes):
    ordered_at = iso_at(hours=13.75)
    deadline = iso_at(hours=14.25)
    harness = StreamHarness(lake, payments.match_orders_to_payments)
    harness.deliver(
        make_payment_event("early", "SUCCESS", deadline),
        order("late", "CREATED", ordered_at),
    )
    harness.deliver(
        order("early", "CREATED", ordered_at), order("slow", "CREATED", ordered_at)
    )
    overdue_payment = make_payment_event(
        "slow", "SUCCESS", iso_at(hours=14.25, microseconds=1)
    )
    harness.deliver(
        make_payment_event("late", "SUCCESS", deadline),
        overdue_payment,
        crashes=crashes,
    )
    assert to_sorted_rows(
        payments.order_matches_table(lake).read().select("order_id", "paid_at")
    ) == [
        ("early", timestamp_at(hours=14.25)),
        ("late", timestamp_at(hours=14.25)),
        ("slow", None),
    ]


def test_watermark_does_not_drop_on_time_payments(lake, crashes):
    clock_skewed_payment = make_payment_event("A", "FAILED", "2036-01-01T00:00:00Z")
    harness = StreamHarness(
        lake, partial(payments.monitor_payment_failures, disorder=HOUR)
    )
    harness.deliver(
        clock_skewed_payment, make_payment_event("B", "SUCCESS", iso_at(hours=-2))
    )
    harness.deliver(
        make_payment_event("C", "SUCCESS", iso_at(hours=2), payment_method="WALLET")
    )
    harness.deliver(
        make_payment_event("D", "FAILED", iso_at(hours=-2)),
        make_payment_event("E", None, None),
        crashes=crashes,
    )
    StreamHarness(lake, payments.quarantine_untimely_payments).deliver()

    windows_df = (
        payments.failure_windows_table(lake).read().where("payment_method = 'UPI'")
    )
    window_starts = [timestamp_at(hours=-2, minutes=-15 * i) for i in range(4)]
    assert_same_rows(
        windows_df,
        [(window_start, "UPI", 2, 1, 1, 0.5, MONDAY) for window_start in window_starts],
    )
    quarantined_df = payments.untimely_payments_table(lake).read()
    assert to_sorted_rows(quarantined_df.select("order_id")) == [("A",), ("E",)]


def test_counts_all_out_of_order_payments_by_default(lake):
    harness = StreamHarness(lake, payments.monitor_payment_failures)
    for days in (30, 31, 0):
        harness.deliver(
            make_payment_event(
                "A", "FAILED", iso_at(days=days), landed_at=timestamp_at(days=days)
            )
        )
    assert to_sorted_rows(
        payments.failure_windows_table(lake).read().select("failed")
    ) == 12 * [(1,)]


def test_replay_delivers_each_row_once_in_arrival_order(spark, lake):
    events = [
        order(str(day), "CREATED", landed_at=timestamp_at(days=day))
        for day in (4, 0, 8, 1, 5)
    ]
    replay = Replay(make_events_df(spark, *events), "landed_at")
    batches = []

    def record_batch(batch_df, load_id):
        batches.append(sorted(row["order_id"] for row in batch_df.collect()))

    run_replays([replay], partial(start, replay.stream, lake, "notes", record_batch))
    assert batches == [["0", "1"], ["4", "5"], ["8"]]
