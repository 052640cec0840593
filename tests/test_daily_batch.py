"""Test the daily batch and gold table maintenance on data small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from cartlake.operators.gold import (
    ORDER_SUMMARY,
    PAYMENT_SUMMARY,
    SUMMARIES,
    USER_SUMMARY,
)
from cartlake.operators.silver import validate_events, validate_messages
from cartlake.plans import daily, layers, policies, serving
from cartlake.plans.crawl import crawl_raw
from cartlake.plans.reconciliation import reconcile
from cartlake.schemas import ORDERS_TOPIC, TOPICS, table_name
from cartlake.sources import intake
from tests.compare import assert_same_rows, snapshot_data_files, to_sorted_rows
from tests.faults import crash_before_snapshot_commit, crash_before_load_commit
from tests.rows import (
    make_events_df,
    iso_at,
    order,
    to_payload,
    make_payment_event,
    make_user_event,
    write_dataset,
    write_raw_file,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (5, 6, 7))
DAILY_EVENTS = [
    order("A", "CREATED", order_amount=40.0),
    order("A", "COMPLETED", order_amount=40.0),
    order("B", "CREATED", iso_at(hours=1), order_amount=7.5),
    order("B", "CANCELLED", iso_at(hours=1), order_amount=7.5),
    order("C", "completed", iso_at(hours=2), order_amount=None),
    make_payment_event("A", "INITIATED", payment_amount=40.0),
    make_payment_event("A", "SUCCESS", payment_amount=40.0),
    make_payment_event("B", "INITIATED", iso_at(hours=1), payment_amount=7.5),
    make_payment_event("B", "FAILED", iso_at(hours=1), payment_amount=7.5),
    make_user_event("U", "REGISTERED"),
    make_user_event("U", "LOGIN", device_type="MOBILE"),
    make_user_event("U", "ACTIVITY", iso_at(hours=2)),
    make_user_event("V", "LOGIN", device_type=None),
]


def write_raw_events(lake, batch_id, *events):
    for index, event in enumerate(events):
        object_key = (
            f"topic={event['topic']}/date=2026-01-05/hour=09/{batch_id}_{index}.json"
        )
        write_raw_file(lake, object_key, to_payload(event))


def read_gold_rows(lake, summary):
    return to_sorted_rows(lake.spark.table(layers.gold_table(lake, summary).name))


def test_daily_run_builds_dashboards_from_raw_files(spark, lake):
    write_raw_events(lake, "first", *DAILY_EVENTS, order("D", "CREATED", "no time"))
    daily.run_daily(lake, retries=0)

    assert read_gold_rows(lake, ORDER_SUMMARY) == [(5, 1, 1, 95.0, MONDAY)]
    assert read_gold_rows(lake, PAYMENT_SUMMARY) == [(4, 1, 1, 2, 40.0, MONDAY)]
    assert read_gold_rows(lake, USER_SUMMARY) == [
        ("U", 3, 1, 1, 1, 2, MONDAY),
        ("V", 1, 0, 1, 0, 0, MONDAY),
    ]
    assert {
        name: to_sorted_rows(serving.read_dashboard(lake, name))
        for name in serving.DASHBOARDS
    } == {
        "orders_per_day": [(MONDAY, 5)],
        "revenue_trend": [(MONDAY, 95.0)],
        "payment_ratio": [(MONDAY, 0.25, 0.25)],
        "user_activity": [(MONDAY, 2, 4, 1, 2, 1)],
    }
    expected_counts = {
        "bronze_topic_order_events": 6,
        "silver_events": 13,
        "quarantine": 1,
    }
    assert {
        table: spark.table(lake.qualified(table)).count() for table in expected_counts
    } == expected_counts
    assert reconcile(lake, lake.raw.lines()).where("NOT balanced").isEmpty()

    write_raw_events(lake, "second", order("E", "CREATED"))
    daily.run_daily(lake, retries=0)
    assert read_gold_rows(lake, ORDER_SUMMARY) == [(5, 1, 1, 95.0, MONDAY)]
    unbalanced_df = reconcile(lake, lake.raw.lines()).where("NOT balanced")
    assert to_sorted_rows(unbalanced_df) == [
        (ORDERS_TOPIC, MONDAY, 6, 0, 5, 5, 0, False)
    ]


def test_incremental_runs_ingest_each_raw_file_once(lake):
    tasks = daily.tasks_for_raw(lake, incremental=True)
    daily.run_daily(lake, tasks, retries=0)
    write_raw_events(lake, "first", order("A", "CREATED"))
    daily.run_daily(lake, tasks, retries=0)
    write_raw_events(
        lake, "second", order("A", "COMPLETED"), order("B", "CREATED", iso_at(days=1))
    )
    for _ in range(2):
        daily.run_daily(lake, tasks, retries=0)
    assert read_gold_rows(lake, ORDER_SUMMARY) == [
        (1, 0, 0, 100.0, TUESDAY),
        (2, 1, 0, 200.0, MONDAY),
    ]


def test_switching_to_incremental_mode_skips_processed_files(spark, lake, monkeypatch):
    write_raw_events(lake, "first", order("A", "CREATED"))
    daily.run_daily(lake, retries=0)
    # Deliberately corrupt the file so a re-read would show up in the crawled columns, silver or quarantine.
    write_raw_events(lake, "first", order("A", "CREATED", "no time", read_again=True))
    for index in range(3):
        late_payload = to_payload(order("B", "CREATED", iso_at(days=1)))
        write_raw_file(
            lake,
            f"topic={ORDERS_TOPIC}/date=2026-01-06/hour=07/a [{index}].json",
            late_payload,
        )
    sql_spy = Mock(wraps=spark.sql)
    monkeypatch.setattr(intake, "FILES_PER_LOAD", 2)
    monkeypatch.setattr(spark, "sql", sql_spy)
    monkeypatch.setattr(spark.catalog, "recoverPartitions", None)
    for _ in range(2):
        daily.run_daily(lake, daily.tasks_for_raw(lake, incremental=True), retries=0)

    repair_statements = [
        call.args[0] for call in sql_spy.call_args_list if "REPAIR" in call.args[0]
    ]
    assert all("quarantine" in statement for statement in repair_statements)
    assert crawl_raw(lake).where("column_name = 'read_again'").isEmpty()
    expected_counts = {
        "bronze_topic_order_events": 4,
        "silver_events": 4,
        "quarantine": 0,
    }
    assert {
        table: spark.table(lake.qualified(table)).count() for table in expected_counts
    } == expected_counts
    assert read_gold_rows(lake, ORDER_SUMMARY) == [
        (1, 0, 0, 100.0, MONDAY),
        (3, 0, 0, 300.0, TUESDAY),
    ]


def test_refresh_from_raw_rejects_silver_built_from_another_source(spark, lake):
    layers.create_silver(lake, validate_events(make_events_df(spark, *DAILY_EVENTS)))
    with pytest.raises(ValueError, match="rows would repeat"):
        layers.refresh_from_raw(lake)


def test_dataset_run_resumes_after_gold_write_fails_twice(spark, lake, tmp_path):
    def build_failing_summary(silver_df):
        error_expr = "if(failed_payments > 0, raise_error('made-up fault'), 0)"
        return PAYMENT_SUMMARY.build(silver_df).withColumn(
            "failed_payments", expr(error_expr)
        )

    tables = {
        table_name(topic): [event for event in DAILY_EVENTS if event["topic"] == topic]
        for topic in TOPICS
    }
    data_dir = write_dataset(tmp_path, tables)
    table = layers.gold_table(lake, PAYMENT_SUMMARY)
    summaries = (
        ORDER_SUMMARY,
        replace(PAYMENT_SUMMARY, build=build_failing_summary),
        USER_SUMMARY,
    )
    with pytest.raises(Exception, match="made-up fault"):
        daily.run_daily(
            lake, daily.tasks_for_dataset(lake, data_dir, summaries), "run", 1, 0
        )
    assert not table.exists() and not spark.catalog.tableExists(table.name)

    tasks = daily.tasks_for_dataset(lake, data_dir)
    daily.run_daily(lake, tasks, "run")
    attempt_counts = [
        daily.RunJournal(lake, "run").count(task, "started") for task in tasks
    ]
    assert attempt_counts == [1, 1, 1, 1, 3, 1]
    assert read_gold_rows(lake, PAYMENT_SUMMARY) == [(4, 1, 1, 2, 40.0, MONDAY)]


def test_run_aborts_after_one_retry_and_resumes_from_failed_task(lake, monkeypatch):
    mock_sleep = Mock()
    monkeypatch.setattr(daily.time, "sleep", mock_sleep)
    tasks = {
        "shaky": Mock(side_effect=[OSError("once"), None]),
        "broken": Mock(side_effect=[OSError("first"), OSError("second"), None]),
        "last": Mock(),
    }
    with pytest.raises(OSError, match="second"):
        daily.run_daily(lake, tasks, "monday")
    assert [task.call_count for task in tasks.values()] == [2, 2, 0]
    assert [call.args for call in mock_sleep.call_args_list] == [(300,), (300,)]

    daily.run_daily(lake, tasks, "monday")
    assert [task.call_count for task in tasks.values()] == [2, 3, 1]
    outcomes_df = (
        daily.RunJournal(lake, "monday")
        .read()
        .where("task = 'broken' AND state <> 'started'")
    )
    assert to_sorted_rows(outcomes_df.select("attempt", "error")) == [
        (1, "first"),
        (2, "second"),
        (3, None),
    ]


def test_gold_build_rejects_partially_written_table(lake):
    write_raw_events(lake, "first", order("A", "CREATED"))
    with crash_before_load_commit():
        daily.run_daily(lake, retries=0)
    with pytest.raises(ValueError, match="interrupted"):
        layers.create_gold(lake, ORDER_SUMMARY)
    with pytest.raises(ValueError, match="Build orders_daily_summary first"):
        layers.backfill_gold(lake, ORDER_SUMMARY, MONDAY, MONDAY)

    daily.run_daily(lake, retries=0)
    assert read_gold_rows(lake, ORDER_SUMMARY) == [(1, 0, 0, 100.0, MONDAY)]


def test_totals_are_null_or_zero_without_amounts_to_sum(spark, lake):
    events_df = make_events_df(
        spark,
        order("A", "CREATED", order_amount=None),
        make_payment_event("A", "FAILED"),
        make_payment_event("A", "SUCCESS", iso_at(days=1), payment_amount=None),
    )
    layers.create_missing_tables(lake, validate_events(events_df))
    assert read_gold_rows(lake, ORDER_SUMMARY) == [(1, 0, 0, None, MONDAY)]
    assert read_gold_rows(lake, PAYMENT_SUMMARY) == [
        (1, 0, 1, 0, 0.0, MONDAY),
        (1, 1, 0, 0, None, TUESDAY),
    ]


def test_refresh_overwrites_only_affected_partitions_and_recovers_from_crash(
    spark, lake
):
    def get_active_gold_files():
        gold_dfs = [layers.gold_table(lake, summary).read() for summary in SUMMARIES]
        return {file for df in gold_dfs for file in df.inputFiles()}

    initial_df = make_events_df(
        spark, *DAILY_EVENTS, order("D", "CREATED", iso_at(days=1))
    )
    layers.create_missing_tables(lake, validate_events(initial_df))
    silver_files = snapshot_data_files(lake.silver.folder)
    gold_files = get_active_gold_files()

    late_batch = validate_events(make_events_df(spark, order("C", "CANCELLED")))
    with crash_before_snapshot_commit():
        layers.refresh(lake, late_batch, "late")
    for _ in range(2):
        layers.refresh(lake, late_batch, "late")

    assert snapshot_data_files(lake.silver.folder).items() > silver_files.items()
    [replaced_file] = gold_files - get_active_gold_files()
    assert ORDER_SUMMARY.table in replaced_file and "date=2026-01-05" in replaced_file
    assert read_gold_rows(lake, ORDER_SUMMARY) == [
        (1, 0, 0, 100.0, TUESDAY),
        (6, 1, 2, 195.0, MONDAY),
    ]


def test_backfill_rebuilds_range_including_dates_missing_from_silver(spark, lake):
    def make_silver_orders(*day_offsets):
        events_df = make_events_df(
            spark, *[order("A", "CREATED", iso_at(days=day)) for day in day_offsets]
        )
        return validate_events(events_df).accepted

    layers.gold_table(lake, ORDER_SUMMARY).replace(
        ORDER_SUMMARY.build(make_silver_orders(0, 1, 2))
    )
    lake.silver.append(make_silver_orders(0, 0, 1, 1, 3), "load")
    for _ in range(2):
        layers.backfill_gold(lake, ORDER_SUMMARY, TUESDAY, WEDNESDAY)
    assert read_gold_rows(lake, ORDER_SUMMARY) == [
        (1, 0, 0, 100.0, MONDAY),
        (2, 0, 0, 200.0, TUESDAY),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        layers.backfill_gold(lake, ORDER_SUMMARY, WEDNESDAY, TUESDAY)


def write_edge_case_lines(lake):
    # The malformed lines are synthetic test data.
    events = [
        *[order("A", "CREATED", coupon_code="SPRING")] * 2,
        order(None, None, iso_at(days=1), user_id=None),
        order("B", "CREATED", iso_at(days=1), currency=1.5),
        order("C", "CREATED", order_amount="much"),
        *[
            order("D", "CREATED", event_time)
            for event_time in (None, "", "no time", "no time")
        ],
    ]
    lines = [
        *map(to_payload, events),
        "",
        " ",
        "{}",
        "[]",
        "null",
        '{"user_id": "USR-1", "cut',
    ]
    write_raw_file(
        lake, f"topic={ORDERS_TOPIC}/date=2026-01-05/hour=09/odd.json", *lines
    )


def test_silver_and_quarantine_share_single_raw_scan(lake, monkeypatch):
    write_edge_case_lines(lake)
    monkeypatch.setattr(
        layers, "append_together", append_spy := Mock(wraps=layers.append_together)
    )
    monkeypatch.setattr(
        layers, "checkpointed", checkpoint_spy := Mock(wraps=layers.checkpointed)
    )
    daily.tasks_for_raw(lake)["silver_build"]()
    assert [df.inputFiles() for _, df in append_spy.call_args.args[0]] == [[], []]
    checkpoint_spy.assert_called_once()
    assert (
        checkpoint_spy.call_args.args[0]
        .where("reason IS NULL AND payload IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("setting", ["plain", "widened", "cutoff", "erasure"])
def test_single_scan_matches_separate_scans_on_edge_cases(
    spark, lake, setting, monkeypatch
):
    write_edge_case_lines(lake)
    if setting == "widened":
        lake.add_fields({"coupon_code": ("string", "coupon_code")})
    elif setting == "cutoff":
        policies.record_cutoff(lake, TUESDAY)
    elif setting == "erasure":
        policies.erased_users_table(lake).append(
            make_events_df(spark, make_user_event("USR-1")), "requests"
        )
        monkeypatch.setattr(
            layers, "checkpointed", lambda _: pytest.fail("Copied erased rows.")
        )
    daily.tasks_for_raw(lake)["silver_build"]()
    accepted_df, rejected_df = layers.prepare_for_storage(
        lake, validate_messages(lake.raw.lines())
    )
    assert_same_rows(lake.silver.read(), accepted_df)
    assert_same_rows(lake.quarantine.read().drop("load_id"), rejected_df)
