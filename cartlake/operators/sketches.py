"""Approximate aggregations that use fixed-size sketches to avoid shuffling the full dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from cartlake.operators.events import filter_timestamped_events
from cartlake.operators.users import filter_user_events
from cartlake.schemas import ORDERS_TOPIC, Columns

USER_SKETCH_COLUMNS: Columns = {"events": "bigint", "sketch": "binary", "date": "date"}


def build_daily_user_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of user ids for each date.

    At the default precision a sketch takes about 8 KiB and has a standard error below 1%. Ids are
    hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("user_id"), precision).alias("sketch")
    return (
        filter_user_events(events)
        .groupBy("date")
        .agg(count("*").alias("events"), sketch)
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week (starting Monday) and overall from daily sketches."""
    periods = create_map(
        lit("day"),
        col("date"),
        lit("week"),
        trunc("date", "week"),
        lit("all"),
        lit(None),
    )
    return (
        sketches.select(
            "events", "sketch", explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def estimate_order_amount_quantiles(
    events: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts of created orders per date and currency.

    Each estimate is an observed amount with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("order_amount", list(quantiles.values()), accuracy)
    return (
        filter_timestamped_events(events, ORDERS_TOPIC)
        .where((col("order_status") == "CREATED") & col("order_amount").isNotNull())
        .groupBy("date", "currency")
        .agg(
            count("*").alias("amounts"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find each topic's most frequent accounts, such as guests and bots, with estimated counts.

    Returns accounts with at least ``min_share`` of the topic's events. A frequent-items sketch uses
    a fixed number of counters per task, enough to keep the error below a quarter of that share.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(15 / min_share)
    top_users = expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked})")
    return (
        events.where(col("user_id").isNotNull())
        .groupBy("topic")
        .agg(count("*").alias("topic_events"), top_users.alias("leaders"))
        .select("topic", inline("leaders").alias("user_id", "events"), "topic_events")
        .where(col("events") >= min_share * col("topic_events"))
    )
