"""Tests for report business rules, using small inputs and hand-computed results."""

from datetime import date
from math import inf

import pytest

from cartlake.operators import dashboards, orders, payments, quality, sessions, users
from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.gold import orders_daily
from tests.compare import to_sorted_rows
from tests.rows import (
    make_events_df,
    iso_at,
    timestamp_at,
    order,
    make_payment_event,
    make_user_event,
)

MONDAY = date(2026, 1, 5)


@pytest.fixture
def result(spark):
    return lambda report_fn, *events: to_sorted_rows(
        report_fn(make_events_df(spark, *events))
    )


def test_reverting_to_earlier_status_starts_new_version(result):
    assert result(
        orders.status_history,
        order("A", "COMPLETED"),
        order("A", "CREATED"),
        order("A", "COMPLETED", iso_at(days=1)),
        order("A", "CREATED", iso_at(days=2)),
    ) == [
        ("A", 1, "CREATED", timestamp_at(), timestamp_at(), False),
        ("A", 2, "COMPLETED", timestamp_at(), timestamp_at(days=2), False),
        ("A", 3, "CREATED", timestamp_at(days=2), None, True),
    ]


def test_net_revenue_deduplicates_orders_and_excludes_cancellations(result):
    assert result(
        orders.net_revenue,
        order("A", "COMPLETED", order_amount=30.0),
        order("A", "COMPLETED", iso_at(days=1), order_amount=999.0),
        order("B", "COMPLETED", order_amount=5.0),
        order("B", "CANCELLED", iso_at(days=9)),
        order("C", "CREATED"),
    ) == [(MONDAY, "INR", 2, 1, 35.0, 30.0)]


def test_reconciliation_assigns_first_matching_status(result):
    rows = result(
        orders.reconcile_payments,
        *[
            order(order_id, "CREATED")
            for order_id in ("unpaid", "multiple_payments", "amount_mismatch")
        ],
        order("matched", "CREATED", "a bad time"),
        order("amount_unknown", "CREATED", order_amount=None),
        *[
            make_payment_event(order_id, "SUCCESS")
            for order_id in 2 * ("no_order", "amount_unknown", "matched")
        ],
        *[
            make_payment_event("multiple_payments", "SUCCESS", payment_id=payment_id)
            for payment_id in "12"
        ],
        make_payment_event("unpaid", "FAILED"),
        make_payment_event("amount_mismatch", "SUCCESS", payment_amount=99.0),
    )
    assert len(rows) == 6 and all(order_id == status for order_id, *_, status in rows)


def test_platform_attribution_looks_back_exactly_one_day(result):
    rows = result(
        orders.attribute_orders_to_platform,
        *[make_user_event("USR-1", platform=platform) for platform in ("WEB", "IOS")],
        make_user_event("USR-1", time=iso_at(hours=1), platform=None),
        order("A", "CREATED", iso_at(days=1)),
        order("B", "CREATED", iso_at(days=1, microseconds=1)),
    )
    assert [platform for *_, platform, _ in rows] == ["IOS", None]


def test_retry_recovery_requires_success_strictly_after_failure(result):
    assert result(
        payments.compute_retry_recovery,
        *[
            make_payment_event(order_id, status)
            for order_id in "AB"
            for status in ("FAILED", "SUCCESS")
        ],
        make_payment_event("A", "SUCCESS", iso_at(days=1), payment_method="WALLET"),
    ) == [("UPI", True, "WALLET", 1, 86_400.0), ("UPI", False, None, 1, None)]


def test_customer_ranking_rounds_each_amount_and_breaks_ties_by_id(result):
    user_amounts = [
        ("U", 0.1),
        ("U", 0.2),
        ("T", 0.3),
        ("V", 1.005),
        ("W", -1.005),
        ("X", 1e300),
    ]
    user_amounts += [("Y", 1e30), ("Y", 0.05), ("Y", -1e30)]
    events = [
        make_payment_event("A", "SUCCESS", user_id=user, payment_amount=amount)
        for user, amount in user_amounts
    ]
    ranked = [(row[2], row[4]) for row in result(payments.rank_top_customers, *events)]
    assert ranked == [
        ("X", inf),
        ("V", 1.01),
        ("T", 0.3),
        ("U", 0.3),
        ("Y", 0.05),
        ("W", -1.01),
    ]


def test_spike_requires_three_failures_and_more_than_twice_baseline_rate(result):
    def make_hourly_payments(hour, num_failed, num_succeeded):
        statuses = ["FAILED"] * num_failed + ["SUCCESS"] * num_succeeded
        return [
            make_payment_event("A", status, iso_at(hours=hour)) for status in statuses
        ]

    events = [
        *make_hourly_payments(0, 3, 9),
        *make_hourly_payments(24, 3, 3),
        *make_hourly_payments(49, 0, 4),
        *make_hourly_payments(50, 2, 0),
        *make_hourly_payments(51, 3, 0),
    ]
    assert [
        row[4:] for row in sorted(result(payments.detect_failure_spikes, *events))
    ] == [
        (None, False),
        (0.25, False),
        (None, False),
        (0.0, False),
        (1 / 3, True),
    ]


def test_gap_of_exactly_30_minutes_continues_session(result):
    next_session_offset = {"minutes": 90, "microseconds": 1}
    assert result(
        sessions.build_shopping_sessions,
        order("A", "CREATED"),
        make_user_event("USR-1", time=iso_at(minutes=30)),
        order("A", "CREATED", iso_at(minutes=60)),
        make_payment_event("A", "SUCCESS", iso_at(**next_session_offset)),
    ) == [
        ("USR-1", 1, timestamp_at(), timestamp_at(minutes=60), 3, 1, False),
        (
            "USR-1",
            2,
            timestamp_at(**next_session_offset),
            timestamp_at(**next_session_offset),
            1,
            0,
            True,
        ),
    ]


def test_weekly_active_users_use_seven_day_rolling_window(result):
    user_days = [("U", 0), ("V", 0), ("V", 6), ("W", 7)]
    rows = result(
        users.compute_rolling_active_users,
        *[make_user_event(user, time=iso_at(days=day)) for user, day in user_days],
    )
    assert [row[1:] for row in rows] == [(2, 2, 2, 1.0), (1, 2, 0, 0.5), (1, 2, 1, 0.5)]


def test_links_accounts_transitively_by_order_and_ignores_blank_ids(result):
    assert result(
        users.find_linked_accounts,
        *[
            order(order_id, None, None, user_id=user)
            for order_id, user in ("AV", "BW", ("", "X"))
        ],
        *[
            make_payment_event(order_id, None, user_id=user)
            for order_id, user in ("AW", "BU", ("", "U"))
        ],
        order("C", "CREATED", user_id="X"),
    ) == [("U", "U", 3), ("V", "U", 3), ("W", "U", 3), ("X", "X", 1)]


def test_arrival_delay_percentiles_are_not_interpolated(result):
    events = [
        make_user_event("U", landed_at=timestamp_at(seconds=delay))
        for delay in (-1.5, 2, 3600, 86_400)
    ]
    [(_, _, *metrics)] = result(quality.compute_arrival_delays, *events)
    assert metrics == [4, 1, 1, 1, 2.0, 86_400.0, 86_400.0]


def test_rolling_revenue_treats_missing_dates_as_zero_and_resets_month_to_date(result):
    def compute_rolling_revenue(events_df):
        return dashboards.rolling_revenue(
            orders_daily(filter_timestamped_events(events_df))
        )

    amounts_by_day = {-7: 70.0, -6: 7.0, 0: 140.0}
    events = [
        order("A", None, iso_at(days=day), order_amount=amount)
        for day, amount in amounts_by_day.items()
    ]
    assert [row[1:] for row in sorted(result(compute_rolling_revenue, *events))] == [
        (70.0, 10.0, 70.0, None),
        (7.0, 11.0, 77.0, None),
        (140.0, 21.0, 140.0, 2.0),
    ]
