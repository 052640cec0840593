"""Exact percentiles of groups that are too large to sort or collect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    when,
)

from cartlake.session import broadcast_if_small

_BIN_BITS = 20


def compute_exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    percentiles: list[int],
    **count_conditions: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer column ``value`` for each group.

    Each ``p<percent>`` column holds the value at rank ceiling(percent * n / 100). The first pass
    builds a histogram with bins about a million wide to locate each rank's bin. The second pass
    counts individual values in those bins only. Only counts are shuffled.

    Keys and values must not be null. Rows matching each of ``count_conditions`` are counted in the
    first pass, which saves the caller a third pass.
    """
    group_window = Window.partitionBy(*keys)
    bin_id = shiftright(value, _BIN_BITS).alias("bin")
    count_exprs = [
        count_if(condition).alias(name) for name, condition in count_conditions.items()
    ]
    bin_counts = (
        df.groupBy(*keys, bin_id)
        .agg(count("*").alias("count"), *count_exprs)
        .withColumns(
            {name: F.sum(name).over(group_window) for name in count_conditions}
        )
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn("percent", explode(lit(percentiles)))
        .withColumn("rank", expr("(percent * size + 99) DIV 100"))
    )
    value_counts = (
        df.select(*keys, value, bin_id)
        .join(
            broadcast_if_small(_find_bin_at_rank(bin_counts, keys, "bin")),
            [*keys, "bin"],
        )
        .groupBy(*keys, *count_conditions, "percent", "rank", value)
        .count()
    )
    return (
        _find_bin_at_rank(value_counts, keys, value)
        .groupBy(*keys, *count_conditions)
        .agg(
            *[
                F.min(when(col("percent") == p, col(value))).alias(f"p{p}")
                for p in percentiles
            ]
        )
    )


def _find_bin_at_rank(
    histogram: DataFrame, keys: list[str], bin_column: str
) -> DataFrame:
    """Find the histogram bin containing ``rank`` and make ``rank`` relative to that bin."""
    cumulative_window = Window.partitionBy(*keys, "percent").orderBy(bin_column)
    preceding_count = F.sum("count").over(cumulative_window) - col("count")
    return (
        histogram.withColumn("rank", col("rank") - preceding_count)
        .where(col("rank").between(1, col("count")))
        .drop("count")
    )
