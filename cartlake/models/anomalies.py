"""Anomaly detection for user-days that suggest bots, account takeover or card testing.

The baseline is each signal's empirical distribution over all user-days. A value's surprisal is the
negative log of its upper-tail probability, and a pattern's score is the sum of its signals'
surprisals (Li et al., "ECOD", 2022). No labels or thresholds are needed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    desc,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    log2,
    posexplode,
    struct,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from cartlake.functions.columns import count_equal
from cartlake.functions.times import MINUTE, time_bucket
from cartlake.operators.abuse import CARD_METHODS
from cartlake.operators.sequences import with_rank
from cartlake.operators.users import filter_user_events
from cartlake.schemas import ORDERS_TOPIC, PAYMENTS_TOPIC, USERS_TOPIC
from cartlake.session import broadcast_if_small, checkpointed

# Signals per pattern. A user-day is scored for a pattern only if its first signal is positive.
PATTERNS = {
    "bot": ("actions_per_order", "top_pace", "mean_pace"),
    "account_takeover": ("new_countries", "new_platforms", "login_surge", "top_order"),
    "card_testing": ("excess_failures", "failed_orders", "failed_card_orders"),
}
SIGNALS = tuple(signal for signals in PATTERNS.values() for signal in signals)
_USER_DAY_KEY = ["user_id", "date"]


def rank_anomalous_days(events: DataFrame) -> DataFrame:
    """Build a review queue of the user-days matching each pattern, ranked by anomaly score."""
    user_days = checkpointed(daily_signals(events))
    surprisal = _fit_surprisal(user_days)
    scores = [
        struct(
            lit(pattern).alias("pattern"),
            when(col(signals[0]) > 0, sum(surprisal[name] for name in signals)).alias(
                "score"
            ),
        )
        for pattern, signals in PATTERNS.items()
    ]
    scored = user_days.select("*", inline(array(*scores))).where(
        col("score").isNotNull()
    )
    ranked = with_rank(scored, "pattern", desc("score"), "user_id", "date")
    return ranked.select("pattern", "rank", "user_id", "date", "score", *SIGNALS)


def daily_signals(events: DataFrame) -> DataFrame:
    """Return one row per user and date with the value of each signal.

    Volume is only one signal per pattern, since legitimate users also have long sessions and retry
    often. Spikes are relative to the user's other days, so a consistently busy account has none.
    """
    user_days = filter_user_events(events).groupBy(_USER_DAY_KEY)
    user_days = user_days.agg(
        count_equal("topic", USERS_TOPIC).alias("actions"),
        count_equal("event_type", "USER_LOGIN").alias("logins"),
        count_equal("order_status", "CREATED").alias("orders"),
        count_equal("payment_status", "FAILED").alias("failures"),
        count_equal("payment_status", "SUCCESS").alias("successes"),
    )
    for compute_signals in (
        _activity_rate,
        _novelty_signals,
        _max_order_ratio,
        _failed_orders,
    ):
        user_days = user_days.join(compute_signals(events), _USER_DAY_KEY, "left")
    return (
        user_days.fillna(0)
        .withColumn("actions_per_order", expr("actions DIV (orders + 1)"))
        .withColumn("excess_failures", expr("greatest(failures - successes, 0)"))
        .withColumn("login_surge", _relative_spike("logins"))
        .select(*_USER_DAY_KEY, *SIGNALS)
    )


def _activity_rate(events: DataFrame) -> DataFrame:
    """Compute the maximum and mean active seconds per active minute for each user-day."""
    active_seconds = expr("bit_count(bit_or(shiftleft(1L, second(event_at))))").alias(
        "seconds"
    )
    return (
        filter_user_events(events, USERS_TOPIC)
        .groupBy(*_USER_DAY_KEY, time_bucket("event_at", MINUTE))
        .agg(active_seconds)
        .groupBy(_USER_DAY_KEY)
        .agg(F.max("seconds").alias("top_pace"), avg("seconds").alias("mean_pace"))
    )


def _novelty_signals(events: DataFrame) -> DataFrame:
    """Count first-seen countries and platforms per user-day, if the user has an earlier one."""
    attributes = posexplode(array("location_country", "platform")).alias(
        "trait", "value"
    )
    attribute_window = Window.partitionBy("user_id", "trait")
    first_seen = F.min("date").over(Window.partitionBy("user_id", "trait", "value"))
    is_new = (col("date") > F.min("date").over(attribute_window)) & (
        col("date") == first_seen
    )
    return (
        filter_user_events(events, USERS_TOPIC)
        .select(*_USER_DAY_KEY, attributes)
        .withColumn("value", upper(trim("value")))
        .where(col("value") != "")
        .distinct()
        .withColumn("new_trait", when(is_new, col("trait")))
        .groupBy(_USER_DAY_KEY)
        .agg(
            count_if(col("new_trait") == 0).alias("new_countries"),
            count_if(col("new_trait") == 1).alias("new_platforms"),
        )
    )


def _max_order_ratio(events: DataFrame) -> DataFrame:
    """Compute each user-day's largest new order as a multiple of its currency's geometric mean."""
    is_new_order = (col("order_status") == "CREATED") & (col("order_amount") > 0)
    orders = (
        filter_user_events(events, ORDERS_TOPIC)
        .where(is_new_order)
        .withColumn("size", ln("order_amount"))
    )
    baselines = orders.groupBy("currency").agg(avg("size").alias("usual"))
    return (
        orders.groupBy(*_USER_DAY_KEY, "currency")
        .agg(F.max("size").alias("size"))
        .join(broadcast_if_small(baselines), "currency")
        .groupBy(_USER_DAY_KEY)
        .agg(F.round(exp(F.max(col("size") - col("usual"))), 2).alias("top_order"))
    )


def _failed_orders(events: DataFrame) -> DataFrame:
    """Count distinct orders per user-day with any failed payment and with a failed card payment."""
    return (
        filter_user_events(events, PAYMENTS_TOPIC)
        .where(col("payment_status") == "FAILED")
        .groupBy(*_USER_DAY_KEY, "order_id")
        .agg(bool_or(col("payment_method").isin(*CARD_METHODS)).alias("by_card"))
        .groupBy(_USER_DAY_KEY)
        .agg(
            F.count("*").alias("failed_orders"),
            count_if("by_card").alias("failed_card_orders"),
        )
    )


def _relative_spike(count_col: str) -> Column:
    """Return a day's excess over the user's leave-one-out mean, divided by that mean plus one."""
    user_window = Window.partitionBy("user_id")
    other_days_total = F.sum(count_col).over(user_window) - col(count_col)
    baseline = zeroifnull(
        try_divide(other_days_total, F.count("*").over(user_window) - 1)
    )
    return greatest((col(count_col) - baseline) / (baseline + 1), lit(0.0))


def _log_bucket(value: Column) -> Column:
    """Bucket a value on a log scale, with eight buckets per doubling and at most 8,193 in total."""
    # The largest finite double is just below 2 ** 1024, and infinity shares its bucket.
    return floor(8 * least(log2(value + 1), lit(1024))).cast("int")


def _fit_surprisal(user_days: DataFrame) -> dict[str, Column]:
    """Build a surprisal expression for each signal from its histogram over all user-days."""
    values = user_days.unpivot([], list(SIGNALS), "signal", "value")
    histogram = values.groupBy("signal", _log_bucket(col("value"))).count().collect()
    surprisal = {}
    for signal in SIGNALS:
        counts = {
            bucket: count for name, bucket, count in histogram if name == signal
        } or {0: 1}
        tail_counts = [
            sum(count for bucket, count in counts.items() if bucket >= threshold)
            for threshold in range(max(counts) + 1)
        ]
        lookup = lit([math.log(tail_counts[0] / count) for count in tail_counts])
        surprisal[signal] = lookup[_log_bucket(col(signal))]
    return surprisal
