"""Test abuse detection on attacks and similar legitimate activity. All accounts are synthetic."""

import pytest

from cartlake.models.anomalies import rank_anomalous_days
from cartlake.operators.abuse import detect_abuse_episodes
from cartlake.queries import abuse
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import (
    make_events_df,
    iso_at,
    timestamp_at,
    order,
    make_payment_event,
    make_user_event,
    write_dataset,
)

FOREIGN_LOGIN_FIELDS = {"platform": "IOS", "location_country": "SG"}


def make_browsing_events(user_id, n_events, pause, **start_offset):
    times = [iso_at(seconds=n * pause, **start_offset) for n in range(n_events)]
    return [
        make_user_event(user_id, time=time, event_id=f"{user_id}-{time}")
        for time in times
    ]


def make_card_payments(user_id, statuses, amount=5.0, one_order=False):
    fields = {
        "user_id": user_id,
        "payment_amount": amount,
        "payment_method": "CREDIT_CARD",
    }
    return [
        make_payment_event(
            user_id if one_order else f"{user_id}-{n}",
            status,
            iso_at(minutes=n),
            **fields,
        )
        for n, status in enumerate(statuses)
    ]


def make_order_after_login(user_id, amount, wait=2, **login_fields):
    login_history = [
        make_user_event(user_id, "LOGIN", iso_at(days=-day)) for day in (1, 2)
    ]
    order_event = order(
        user_id, "CREATED", iso_at(minutes=wait), user_id=user_id, order_amount=amount
    )
    return [
        *login_history,
        make_user_event(user_id, "LOGIN", **login_fields),
        order_event,
    ]


@pytest.fixture(scope="module")
def shop():
    baseline_events = [
        make_event(f"ORD-{n}", status, user_id=f"USR-{n}")
        for n in range(60)
        for make_event, status in [(order, "CREATED"), (make_payment_event, "SUCCESS")]
    ]
    legitimate_events = [
        *make_browsing_events("reader", 80, pause=40),
        *make_card_payments("retrier", 12 * ["FAILED"], one_order=True),
        *make_card_payments("snacker", 4 * ["FAILED", "SUCCESS"]),
        *make_card_payments("overdrawn", 4 * ["FAILED"], amount=900.0),
        *make_order_after_login("traveller", 9000.0, location_country="SG"),
        *make_order_after_login("new phone", 9000.0, platform="IOS"),
        *make_order_after_login("thrifty", 100.0, **FOREIGN_LOGIN_FIELDS),
        *make_order_after_login("slow", 900.0, wait=16, **FOREIGN_LOGIN_FIELDS),
        *make_order_after_login(
            "sloppy codes", 9000.0, platform=" web", location_country="in"
        ),
        *make_order_after_login("no codes", 9000.0, platform=None, location_country=""),
    ]
    attack_events = [
        *make_browsing_events("script", 20, pause=2),
        *make_card_payments("tester", [*6 * ["FAILED"], "SUCCESS"]),
        *make_order_after_login("victim", 9000.0, **FOREIGN_LOGIN_FIELDS),
    ]
    return baseline_events + legitimate_events + attack_events


@pytest.mark.parametrize("deliveries", [1, 3])
def test_detects_attacks_without_false_positives(spark, shop, deliveries):
    assert_same_rows(
        detect_abuse_episodes(make_events_df(spark, *shop * deliveries)),
        [
            ("bot", "script", timestamp_at(), timestamp_at(seconds=38), 20, False),
            (
                "card_testing",
                "tester",
                timestamp_at(),
                timestamp_at(minutes=6),
                6,
                False,
            ),
            (
                "account_takeover",
                "victim",
                timestamp_at(minutes=2),
                timestamp_at(minutes=2),
                1,
                False,
            ),
        ],
    )


def test_attacks_rank_above_higher_volume_legitimate_days(spark, shop):
    top_ranked_df = rank_anomalous_days(make_events_df(spark, *shop)).where("rank = 1")
    assert to_sorted_rows(top_ranked_df.select("pattern", "user_id")) == [
        ("account_takeover", "victim"),
        ("bot", "script"),
        ("card_testing", "tester"),
    ]


def test_burst_thresholds_and_shared_account_flag(spark):
    events = [
        *make_browsing_events("over midnight", 12, pause=10, hours=13, minutes=59),
        *make_browsing_events("too few", 11, pause=1),
        *make_browsing_events("too slow", 30, pause=10.001),
        *make_browsing_events("", 30, pause=1),
        *make_browsing_events(None, 30, pause=1),
        *make_browsing_events("guest", 30, pause=1),
        *[make_user_event("guest", "LOGIN", iso_at(minutes=n)) for n in range(25)],
        *[order(f"ORD-{n}", "CREATED", order_amount=n) for n in (1e308, -1.0, None)],
    ]
    midnight_interval = timestamp_at(hours=13, minutes=59), timestamp_at(
        hours=14, seconds=50
    )
    assert_same_rows(
        detect_abuse_episodes(make_events_df(spark, *events)),
        [
            ("bot", "over midnight", *midnight_interval, 12, False),
            ("bot", "guest", timestamp_at(), timestamp_at(seconds=29), 30, True),
        ],
    )


@pytest.mark.parametrize(
    "query", [abuse.outlet_abuse_episodes, abuse.outlet_unusual_user_days]
)
def test_outlet_with_only_unknown_topics_returns_no_rows(spark, tmp_path, query):
    debug_events = [
        event | {"topic": "debug"}
        for event in make_browsing_events("script", 20, pause=2)
    ]
    assert (
        to_sorted_rows(
            query(spark, write_dataset(tmp_path, {"outlet_events": debug_events}))
        )
        == []
    )
