"""Hourly order volume forecasting for capacity planning."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    lit,
    pmod,
    timestamp_add,
    try_divide,
    when,
    zeroifnull,
)

from cartlake.operators.events import prune_date_partitions, filter_timestamped_events
from cartlake.schemas import ORDERS_TOPIC

_HOURS_PER_WEEK = 7 * 24


def order_volume_forecast(
    events: DataFrame, cutoff: date, training_weeks: int = 2
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` order event counts for the week from ``cutoff``.

    The forecast is the weekday's mean total times the hour's share of daily volume, both estimated
    from the preceding weeks. This needs 31 parameters instead of 168, so a short history is enough.
    """
    start_offset = -training_weeks * _HOURS_PER_WEEK
    offset = col("offset")
    hourly_counts = (
        filter_timestamped_events(
            prune_date_partitions(events, cutoff, 7 * training_weeks, 6), ORDERS_TOPIC
        )
        .select((datediff("date", lit(cutoff)) * 24 + col("hour")).alias("offset"))
        .where(offset.between(start_offset, _HOURS_PER_WEEK - 1))
        .groupBy("offset")
        .agg(count("*").alias("actual"))
    )
    time_spine = events.sparkSession.range(
        start_offset, _HOURS_PER_WEEK, numPartitions=1
    ).toDF("offset")
    train_sum = F.sum(when(offset < 0, col("actual")))
    day_window = Window.partitionBy("day")
    weekday_mean = col("on_this_weekday") / training_weeks
    hourly_share = try_divide("in_this_hour", F.sum("in_this_hour").over(day_window))
    return (
        time_spine.join(hourly_counts, "offset", "left")
        .fillna(0)
        .withColumn("day", floor(offset / 24))
        .withColumn(
            "on_this_weekday", train_sum.over(Window.partitionBy(pmod("day", lit(7))))
        )
        .withColumn(
            "in_this_hour", train_sum.over(Window.partitionBy(pmod(offset, lit(24))))
        )
        .where(col("day") >= 0)
        .select(
            timestamp_add("HOUR", offset, lit(cutoff).cast("timestamp")).alias(
                "hour_start"
            ),
            "actual",
            zeroifnull(weekday_mean * hourly_share).alias("forecast"),
        )
    )
