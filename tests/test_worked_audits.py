"""Tests for audits and per-entity reports, using small synthetic inputs and hand-computed results."""

from datetime import date

from cartlake.operators import bronze, discovery, payments, quality, users
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, TOPIC_FIELDS, USERS_TOPIC
from cartlake.sources.dataset import TABLES
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import (
    make_events_df,
    make_df,
    iso_at,
    make_messages_df,
    timestamp_at,
    order,
    make_payment_event,
    make_user_event,
)

MONDAY = date(2026, 1, 5)


def test_inventory_counts_files_lines_and_bytes_per_partition(spark):
    partition_path = f"topic={ORDERS_TOPIC}/date=2026-01-05/hour=09"
    files = [
        (f"{partition_path}/a.json", timestamp_at(), "é\n\nxy"),
        (f"{partition_path}/b.json", timestamp_at(hours=1), ""),
    ]
    inventory_df = bronze.partition_inventory(
        make_df(spark, TABLES["bronze_objects"], files)
    )
    assert to_sorted_rows(inventory_df) == [
        (
            ORDERS_TOPIC,
            "2026-01-05",
            "09",
            2,
            2,
            6,
            timestamp_at(),
            timestamp_at(hours=1),
        )
    ]


def test_schema_drift_reports_missing_extra_and_retyped_fields_but_not_nulls(spark):
    conforming = dict.fromkeys(TOPIC_FIELDS[USERS_TOPIC]) | {
        "topic": USERS_TOPIC,
        "schema_version": 2,
    }
    drifted = conforming | {"user_id": 7, "app_version": None}
    del drifted["platform"]
    assert to_sorted_rows(
        discovery.detect_schema_drift(
            make_messages_df(spark, conforming, drifted, drifted)
        )
    ) == [
        (USERS_TOPIC, 2, "app_version", "extra", 2, timestamp_at()),
        (USERS_TOPIC, 2, "platform", "missing", 2, timestamp_at()),
        (USERS_TOPIC, 2, "user_id", "type_changed", 2, timestamp_at()),
    ]


def test_column_profile_distinguishes_nulls_empty_strings_and_letter_case(spark):
    values = [("INR", 0.0), ("inr", -0.0), ("", None), (None, 2.0), ("€€€€", 2.0)]
    events = [
        order("A", "CREATED", currency=currency, order_amount=amount)
        for currency, amount in values
    ]
    profile = to_sorted_rows(quality.profile_columns(make_events_df(spark, *events)))
    assert (ORDERS_TOPIC, "currency", 5, 1, 4, 1, 4) in profile
    assert (ORDERS_TOPIC, "order_amount", 5, 1, 2, None, None) in profile
    assert (USERS_TOPIC, "platform", 0, 0, 0, 0, None) in profile


def test_event_can_violate_multiple_rules(spark):
    events_df = make_events_df(
        spark,
        make_payment_event("A", "SUCCESS", event_id="1"),
        make_payment_event("A", "success", "yesterday", event_id=""),
        make_payment_event(
            "A", "FAILED", None, event_id="3", event_type="OTHER", payment_amount=0.0
        ),
    )
    violation_counts = dict(
        bad_amount=1, bad_time=2, missing_id=1, type_mismatch=1, unknown_code=1
    )
    expected = [
        (PAYMENTS_TOPIC, MONDAY, rule, 3, count)
        for rule, count in violation_counts.items()
    ]
    assert_same_rows(quality.count_rule_violations(events_df), expected)


def test_finds_message_gaps_over_30_minutes_per_topic(spark):
    arrivals = [
        (ORDERS_TOPIC, 0),
        (ORDERS_TOPIC, 1800),
        (USERS_TOPIC, 2700),
        (ORDERS_TOPIC, 3600.5),
        (ORDERS_TOPIC, 3600.5),
    ]
    rows = [
        (i, topic, timestamp_at(seconds=seconds), None)
        for i, (topic, seconds) in enumerate(arrivals)
    ]
    gaps_df = quality.find_message_gaps(make_df(spark, TABLES["topic_messages"], rows))
    assert to_sorted_rows(gaps_df) == [
        (ORDERS_TOPIC, timestamp_at(seconds=1800), timestamp_at(seconds=3600.5), 1800.5)
    ]


def test_payment_attempt_uses_latest_outcome_and_prefers_success_on_tie(spark):
    events_df = make_events_df(
        spark,
        make_payment_event("A", "INITIATED"),
        *[
            make_payment_event("A", status, iso_at(seconds=2.5))
            for status in ("FAILED", "SUCCESS")
        ],
        make_payment_event("B", "INITIATED"),
        make_payment_event("C", "FAILED"),
    )
    expected = [
        ("PAY-A", timestamp_at(), timestamp_at(seconds=2.5), "SUCCESS", 2.5, True),
        ("PAY-B", timestamp_at(), None, "OPEN", None, False),
        ("PAY-C", None, timestamp_at(), "FAILED", None, False),
    ]
    assert_same_rows(payments.get_attempt_outcomes(events_df), expected)


def test_summarizes_failures_by_payment_method_and_reason(spark):
    declined = [
        make_payment_event("A", "FAILED", failure_reason="DECLINED", user_id=user)
        for user in "UUV"
    ]
    events_df = make_events_df(
        spark,
        *declined,
        make_payment_event("A", "FAILED"),
        make_payment_event("A", "SUCCESS"),
    )
    expected = [("UPI", "DECLINED", 3, 2, 0.75, 0.8), ("UPI", None, 1, 1, 0.25, 0.8)]
    assert_same_rows(payments.summarize_failures(events_df), expected)


def test_cohort_retention_tracks_users_from_registration_date(spark):
    events = [make_user_event(user, "REGISTERED") for user in "UV"] + [
        make_user_event("W")
    ]
    events += [make_user_event("U", time=iso_at(days=days)) for days in (-1, 2, 2)]
    expected = [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 2, 2, 1, 0.5)]
    assert_same_rows(
        users.compute_cohort_retention(make_events_df(spark, *events)), expected
    )


def test_lifetime_summary_counts_distinct_orders_and_payments_but_all_events(spark):
    events_df = make_events_df(
        spark,
        make_user_event("USR-1"),
        *[order("A", status) for status in ("CREATED", "CANCELLED")],
        *2 * [make_payment_event("A", "FAILED", payment_method="WALLET")],
        *2 * [make_payment_event("B", "SUCCESS", iso_at(days=3))],
    )
    expected = [
        ("USR-1", timestamp_at(), timestamp_at(days=3), 2, 7, 1, 1, 1, 1, "UPI")
    ]
    assert_same_rows(users.build_lifetime_summary(events_df), expected)


def test_activity_cube_distinguishes_null_values_from_subtotals(spark):
    events_df = make_events_df(
        spark,
        make_user_event("U", "LOGIN"),
        make_user_event("U", device_type=None),
        make_user_event(None),
    )
    expected = [
        (11, None, "WEB", None, None, 2, 1, 1),
        (11, None, None, None, None, 1, 0, 1),
        (15, None, None, None, None, 3, 1, 1),
    ]
    assert_same_rows(
        users.build_activity_cube(events_df).where("level IN (11, 15)"), expected
    )
