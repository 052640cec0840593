"""Ordered per-key operations that stay parallel under data skew.

A plain window sends all rows of a key to one task, and e-commerce data always has hot keys, such as
the guest account or the health check's order. Here a key's rows are split into short time buckets.
Windows run within a bucket, and only one summary row per bucket is used across buckets, so the
largest group is bounded by the length of the key's history rather than by its event volume.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    floor,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from cartlake.functions.times import MINUTE, time_bucket
from cartlake.session import broadcast_if_small, checkpointed

TIME_BUCKET_SIZE = 5 * MINUTE
NUM_SALT_BUCKETS = 4096


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: Column,
    tolerance: int,
    forward: bool = False,
) -> DataFrame:
    """As-of join ``right`` to ``left``, adding the match as the struct ``mark`` (null if none).

    The match is the latest ``right`` row with the same key at most ``tolerance`` microseconds
    before ``left_time`` or, if ``forward``, the earliest after it. Both bounds are inclusive.
    ``right`` must be unique on the key and ``event_at``. Null keys never match.
    """
    # A forward join is a backward join on negated timestamps.
    direction = -1 if forward else 1
    right_position = (unix_micros("event_at") * direction).alias("position")
    left_position = (unix_micros(left_time) * direction).alias("position")
    has_key = col(key).isNotNull()
    right_rows = right.where(has_key).select(
        key,
        right_position,
        struct(right_position, *right.drop(key).columns).alias("mark"),
    )
    left_rows = left.select(key, left_position, struct("*").alias("probe"))
    timeline = right_rows.unionByName(left_rows, allowMissingColumns=True).withColumn(
        "slice", floor(col("position") / TIME_BUCKET_SIZE)
    )

    bucket_window = Window.partitionBy(key, "slice").orderBy("position")
    candidate = coalesce("in_own_slice", "carried")
    within_tolerance = col("position") - candidate["position"] <= tolerance
    return (
        timeline.withColumn("in_own_slice", F.max("mark").over(bucket_window))
        .where(col("probe").isNotNull())
        .join(_get_prior_bucket_matches(timeline, key), [key, "slice"], "left")
        .select(
            "probe.*",
            when(within_tolerance, candidate.dropFields("position")).alias("mark"),
        )
    )


def collapse_runs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Collapse a key's consecutive rows of equal, non-null ``value`` into numbered intervals.

    Rows are ordered by ``event_at``, with ties broken by descending value. The result has the key,
    a 1-based ``run``, the value, ``run_start``, and ``run_end``, which is null for the last run.
    """
    run_starts = _find_run_starts(df, key, value)
    # Use a left join even though every run start has a context row. An inner join would add a
    # filter to one side only, preventing Spark from reusing the shuffles common to both sides.
    return (
        run_starts.join(
            _compute_bucket_context(run_starts, key, value), [key, "slice"], "left"
        )
        .where(~(col("continues") & (col("place") == 1)))
        .select(
            key,
            (col("offset") + col("place")).alias("run"),
            value,
            col("event_at").alias("run_start"),
            coalesce("next_at", "later_start").alias("run_end"),
        )
    )


def with_group_total(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggregate: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add ``total``, the ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over the row's key.

    Groups are salted by the ``salt_by`` column so that a hot key is spread across tasks.
    """
    salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)))
    totals = (
        salted.groupBy(key, "salt")
        .agg(aggregate(value).alias("total"))
        .withColumn("total", aggregate(col("total")).over(Window.partitionBy(key)))
    )
    return salted.join(totals, [key, "salt"]).drop("salt")


def with_rank(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Add ``rank``, the 1-based row number within each key. Intended for a few very large groups.

    Rows are sorted within range partitions, and only per-partition counts are combined across them.
    """
    sorted_rows = checkpointed(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"split": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(key).orderBy("split"))
    rank_offsets = (
        sorted_rows.groupBy(key, "split")
        .agg(count("*").alias("count"), F.max("serial").alias("last"))
        .select(key, "split", (cumulative_count - col("last")).alias("shift"))
    )
    ranked = sorted_rows.join(broadcast_if_small(rank_offsets), [key, "split"])
    return ranked.select(*df.columns, (col("serial") + col("shift")).alias("rank"))


def _get_prior_bucket_matches(timeline: DataFrame, key: str) -> DataFrame:
    """For each bucket with a left row, return the key's last right row from earlier buckets."""
    prior_buckets = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.groupBy(key, "slice")
        .agg(F.max("mark").alias("mark"), bool_or(isnull("mark")).alias("probed"))
        .withColumn("carried", F.max("mark").over(prior_buckets))
        .where("probed")
        .select(key, "slice", "carried")
    )


def _find_run_starts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each bucket's run starts with their row number (``place``) and the next start time."""
    bucket_window = Window.partitionBy(key, "slice").orderBy("event_at", desc(value))
    return (
        df.select(key, "event_at", value)
        .distinct()
        .withColumn("slice", time_bucket("event_at", TIME_BUCKET_SIZE))
        .withColumn("repeats", lag(value).over(bucket_window).eqNullSafe(col(value)))
        .where(~col("repeats"))
        .withColumn("place", row_number().over(bucket_window))
        .withColumn("next_at", lead("event_at").over(bucket_window))
    )


def _compute_bucket_context(run_starts: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the per-bucket context needed to merge a key's runs across bucket boundaries.

    ``continues`` is true if the bucket's first run extends the previous bucket's last run,
    ``offset`` converts ``place`` to a run number, and ``later_start`` is the start time of the
    first run that begins after the bucket.
    """

    def get_first_value(name: str) -> Column:
        return F.min(when(col("place") == 1, col(name)))

    buckets = run_starts.groupBy(key, "slice").agg(
        count("*").alias("openers"),
        get_first_value(value).alias("first_value"),
        get_first_value("event_at").alias("first_at"),
        get_first_value("next_at").alias("second_at"),
        max_by(value, "place").alias("last_value"),
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    later_buckets = key_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = lag("last_value").over(key_window).eqNullSafe(col("first_value"))
    cumulative_runs = F.sum(col("openers") - col("continues").cast("int")).over(
        key_window
    )
    first_start = when(col("continues"), col("second_at")).otherwise(col("first_at"))
    return buckets.withColumn("continues", is_continuation).select(
        key,
        "slice",
        "continues",
        (cumulative_runs - col("openers")).alias("offset"),
        F.min(first_start).over(later_buckets).alias("later_start"),
    )
