"""Risk models for payment failure, order cancellation and user churn.

Each model trains only on events before the ``cutoff`` date, scores the period that follows, and
returns the actual outcome alongside the score for evaluation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    expr,
    floor,
    greatest,
    hour,
    lead,
    least,
    lit,
    log,
    log1p,
    pmod,
    when,
    zeroifnull,
)

from cartlake.functions.columns import extract_struct_fields, nulls_last_sort_key
from cartlake.models.scoring import score, with_history_features
from cartlake.operators.events import prune_date_partitions, filter_timestamped_events
from cartlake.operators.orders import filter_valid_order_events
from cartlake.operators.payments import has_status
from cartlake.operators.users import filter_user_events
from cartlake.schemas import PAYMENTS_TOPIC, USERS_TOPIC
from cartlake.session import broadcast_if_small, checkpointed


def payment_failure_scores(events: DataFrame, cutoff: date) -> DataFrame:
    """Score each payment's failure risk from its method, amount, time of day and user history.

    The first SUCCESS or FAILED event determines the outcome. Ties resolve to FAILED.
    """
    fields = (
        "event_at",
        "payment_status",
        "payment_method",
        "payment_amount",
        "user_id",
    )
    payments = checkpointed(
        filter_timestamped_events(events, PAYMENTS_TOPIC)
        .where(col("payment_id").isNotNull() & has_status("SUCCESS", "FAILED"))
        .groupBy("payment_id")
        .agg(F.min(nulls_last_sort_key(*fields)).alias("first"))
        .select("payment_id", *extract_struct_fields("first", *fields))
        .withColumn("label", has_status("FAILED"))
    )
    history_flags = {"user_failures": col("label"), "user_successes": ~col("label")}
    # Payments have no currency, so risk is not monotonic in the amount. Binning allows for that.
    derived_features = {
        "amount_band": floor(_log_magnitude("payment_amount")).cast("string"),
        "time_of_day": floor(hour("event_at") / 3).cast("string"),
    }
    examples = checkpointed(
        with_history_features(
            payments, payments, "user_id", **history_flags
        ).withColumns(derived_features)
    )
    before_cutoff = col("event_at") < cutoff
    feature_cols = ["payment_method", *derived_features, *history_flags]
    scored = score(
        examples.where(before_cutoff), examples.where(~before_cutoff), feature_cols
    )
    return scored.select("payment_id", col("label").alias("failed"), "score")


def cancellation_scores(events: DataFrame, cutoff: date) -> DataFrame:
    """Score each order's cancellation risk at creation from its size and the user's order history.

    Amounts are measured relative to a per-currency baseline.
    """
    fields = ("event_at", "user_id", "order_amount", "currency", "order_items_count")
    status = col("order_status")
    before_cutoff = col("event_at") < cutoff
    order_events = filter_valid_order_events(events)
    orders = checkpointed(
        order_events.where(status.isin("CREATED", "CANCELLED"))
        .groupBy("order_id")
        .agg(
            F.min(when(status == "CREATED", nulls_last_sort_key(*fields))).alias(
                "creation"
            ),
            bool_or(status == "CANCELLED").alias("cancelled"),
            bool_or((status == "CANCELLED") & before_cutoff).alias("label"),
        )
        .where(col("creation").isNotNull())
        .select(
            "order_id",
            "cancelled",
            "label",
            *extract_struct_fields("creation", *fields)
        )
    )
    log_amount = _log_magnitude("order_amount")
    baselines = (
        orders.where(before_cutoff)
        .groupBy("currency")
        .agg(avg(log_amount).alias("usual"))
    )
    deviation = zeroifnull(log_amount - col("usual"))
    history_flags = {
        "user_cancellations": status == "CANCELLED",
        "user_completions": status == "COMPLETED",
    }
    derived_features = {
        "above_usual": greatest(deviation, lit(0.0)),
        "below_usual": least(deviation, lit(0.0)),
        "items": _log_magnitude("order_items_count"),
    }
    examples = checkpointed(
        with_history_features(orders, order_events, "user_id", **history_flags)
        .join(broadcast_if_small(baselines), "currency", "left")
        .withColumns(derived_features)
    )
    scored = score(
        examples.where(before_cutoff),
        examples.where(~before_cutoff),
        [*derived_features, *history_flags],
    )
    return scored.select("order_id", "cancelled", "score")


def churn_scores(events: DataFrame, cutoff: date) -> DataFrame:
    """Score the risk that users active in the week before ``cutoff`` are inactive the next week.

    The model is trained on the same task shifted back one week. Features are the frequency and
    recency of a user's activity in that week and whether they had just registered.
    """
    day_offset = datediff("date", lit(cutoff))
    user_weeks = (
        filter_user_events(prune_date_partitions(events, cutoff, 14, 6), USERS_TOPIC)
        .where(day_offset.between(-14, 6))
        .withColumns(
            {"week": floor(day_offset / 7), "weekday": pmod(day_offset, lit(7))}
        )
        .groupBy("user_id", "week")
        .agg(
            log(count("*")).alias("events"),
            log(expr("bit_count(bit_or(shiftleft(1, weekday)))")).alias("active_days"),
            (F.max("weekday") / 6).alias("recency"),
            bool_or(col("event_type").eqNullSafe("USER_REGISTERED")).alias("is_new"),
        )
    )
    next_week = lead("week").over(Window.partitionBy("user_id").orderBy("week"))
    examples = checkpointed(
        user_weeks.withColumn("label", ~next_week.eqNullSafe(col("week") + 1)).where(
            "week < 0"
        )
    )
    feature_cols = ["events", "active_days", "recency", "is_new"]
    scored = score(
        examples.where("week = -2"), examples.where("week = -1"), feature_cols
    )
    return scored.select("user_id", col("label").alias("churned"), "score")


def _log_magnitude(col_name: str) -> Column:
    return log1p(F.abs(col(col_name).cast("double")))
