"""Rule-based detection of abuse episodes: bots, account takeovers and card testing.

Legitimate activity can resemble each pattern, so no rule relies on volume alone. Long human
sessions are slower than scripts. Payment retries fail on one order, while card testing fails on
many small ones. Travel changes only a user's country, and a new device changes only their platform.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_distinct,
    lit,
    nullif,
    struct,
    trim,
    upper,
    when,
)

from cartlake.functions.times import MINUTE
from cartlake.operators.percentiles import compute_exact_percentiles
from cartlake.operators.sequences import asof_join
from cartlake.operators.sessions import find_bursts
from cartlake.operators.users import filter_user_events
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC
from cartlake.session import broadcast_if_small, checkpointed

CARD_METHODS = ("CREDIT_CARD", "DEBIT_CARD")
_LOGIN_ATTRIBUTES = ("platform", "location_country")


@dataclass(frozen=True)
class AbuseRules:
    """Abuse detection thresholds. Durations are in microseconds.

    Amount thresholds come from the data: a payment is small up to the ``small_percent`` percentile
    of successful payments, and an order is high-value above the ``costly_percent`` percentile for
    its currency.
    """

    script_pause: int = MINUTE // 6
    script_actions: int = 12
    testing_pause: int = 10 * MINUTE
    testing_orders: int = 4
    small_percent: int = 25
    login_reach: int = 15 * MINUTE
    costly_percent: int = 75
    shared_daily_logins: int = 25


def detect_abuse_episodes(
    events: DataFrame, rules: AbuseRules = AbuseRules()
) -> DataFrame:
    """Return one row per episode with its ``pattern`` and supporting event count (``evidence``).

    ``shared_account`` flags accounts, such as the guest account, that average too many daily logins
    to be one person and should not be blocked. Redelivered events are deduplicated, and events
    without a user or a valid timestamp are ignored.
    """
    events = events.where(col("user_id") != "")
    detections = {
        "bot": detect_scripted_browsing(events, rules),
        "account_takeover": detect_account_takeovers(events, rules),
        "card_testing": card_testing(events, rules),
    }
    tagged = [
        episodes.withColumn("pattern", lit(name))
        for name, episodes in detections.items()
    ]
    shared_accounts = (
        _filter_logins(events)
        .groupBy("user_id", "date")
        .count()
        .groupBy("user_id")
        .agg((avg("count") >= rules.shared_daily_logins).alias("shared_account"))
        .where("shared_account")
    )
    return (
        reduce(DataFrame.unionByName, tagged)
        .join(broadcast_if_small(shared_accounts), "user_id", "left")
        .fillna({"shared_account": False})
        .select(
            "pattern", "user_id", "started_at", "ended_at", "evidence", "shared_account"
        )
    )


def detect_scripted_browsing(
    events: DataFrame, rules: AbuseRules = AbuseRules()
) -> DataFrame:
    """Detect long bursts of actions too rapid for a human. ``evidence`` counts the actions."""
    actions = filter_user_events(events, USERS_TOPIC).where(
        col("event_type") == "USER_ACTIVITY"
    )
    deduplicated = actions.select("user_id", "event_at", "event_id").distinct()
    bursts = find_bursts(deduplicated, rules.script_pause, evidence=lit(True))
    return bursts.where(col("evidence") >= rules.script_actions)


def card_testing(events: DataFrame, rules: AbuseRules = AbuseRules()) -> DataFrame:
    """Detect bursts of small card payments in which most orders fail.

    ``evidence`` counts the failed orders. With no successful payments as a baseline, no payment
    qualifies as small.
    """
    succeeded = col("payment_status") == "SUCCESS"
    outcomes = checkpointed(
        filter_user_events(events, PAYMENTS_TOPIC)
        .where(succeeded | (col("payment_status") == "FAILED"))
        .groupBy("user_id", "order_id", "payment_status", "payment_method")
        .agg(
            F.min("event_at").alias("event_at"),
            F.min(_to_cents("payment_amount")).alias("cents"),
        )
        .dropna(subset=["order_id", "cents"])
    )
    threshold = compute_exact_percentiles(
        outcomes.where(succeeded), [], "cents", [rules.small_percent]
    ).first()
    orders = (
        outcomes.where(
            col("payment_method").isin(*CARD_METHODS) & (col("cents") <= threshold[0])
        )
        .groupBy("user_id", "order_id")
        .agg(F.min("event_at").alias("event_at"), bool_or(succeeded).alias("paid"))
    )
    bursts = find_bursts(
        orders, rules.testing_pause, evidence=~col("paid"), paid=col("paid")
    )
    num_failed = col("evidence")
    return bursts.where(
        (num_failed >= rules.testing_orders) & (num_failed > col("paid"))
    ).drop("paid")


def detect_account_takeovers(
    events: DataFrame, rules: AbuseRules = AbuseRules()
) -> DataFrame:
    """Detect high-value orders soon after a login whose platform and country are both unusual.

    ``evidence`` counts those orders.
    """
    orders = checkpointed(
        filter_user_events(events, ORDERS_TOPIC)
        .where(col("order_status") == "CREATED")
        .groupBy("user_id", "order_id", "currency")
        .agg(
            F.min("event_at").alias("event_at"),
            F.max(_to_cents("order_amount")).alias("cents"),
        )
        .dropna()
    )
    thresholds = compute_exact_percentiles(
        orders, ["currency"], "cents", [rules.costly_percent]
    )
    high_value = orders.join(
        broadcast_if_small(thresholds.toDF("currency", "usual")), "currency"
    )
    high_value = high_value.where("cents > usual").select("user_id", "event_at")
    logins = _flag_unusual_logins(events)
    joined = asof_join(
        high_value, logins, "user_id", col("event_at"), rules.login_reach
    )
    return find_bursts(
        joined.where("mark.strange"), rules.login_reach, evidence=lit(True)
    )


def _flag_unusual_logins(events: DataFrame) -> DataFrame:
    """Flag logins as ``strange`` when both platform and country differ from the user's baseline.

    The baseline is the value seen on the most dates, with ties broken by earliest use. A login with
    an unknown platform or country is never flagged.
    """
    normalized = {
        attr: nullif(upper(trim(attr)), lit("")) for attr in _LOGIN_ATTRIBUTES
    }
    value_stats = (
        filter_user_events(events, USERS_TOPIC)
        .withColumns(normalized)
        .unpivot(
            ["user_id", "date", "event_at"], list(_LOGIN_ATTRIBUTES), "trait", "value"
        )
        .dropna()
        .groupBy("user_id", "trait", "value")
        .agg(count_distinct("date").alias("dates"), F.min("event_at").alias("since"))
    )
    sort_key = struct(-col("dates"), "since", "value")
    baselines = value_stats.groupBy("user_id").agg(
        *[
            F.min(when(col("trait") == attr, sort_key))["value"].alias(f"usual_{attr}")
            for attr in _LOGIN_ATTRIBUTES
        ]
    )
    platform_differs, country_differs = (
        normalized[attr] != col(f"usual_{attr}") for attr in _LOGIN_ATTRIBUTES
    )
    # With no aggregate directly before or after the join, Spark can split partitions skewed by
    # shared accounts.
    flagged_logins = checkpointed(
        _filter_logins(events)
        .join(broadcast_if_small(baselines), "user_id")
        .select(
            "user_id", "event_at", (platform_differs & country_differs).alias("strange")
        )
    )
    return flagged_logins.groupBy("user_id", "event_at").agg(
        bool_or("strange").alias("strange")
    )


def _filter_logins(events: DataFrame) -> DataFrame:
    return filter_user_events(events, USERS_TOPIC).where(
        col("event_type") == "USER_LOGIN"
    )


def _to_cents(amount_col: str) -> Column:
    """Convert an amount to cents, returning null if it is negative or overflows a bigint."""
    return when(col(amount_col) >= 0, F.round(col(amount_col) * 100).try_cast("bigint"))
