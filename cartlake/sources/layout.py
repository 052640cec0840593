"""Repartitioning strategies that control the number of output files per partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from cartlake.session import broadcast_if_small

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]


def rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to write few files per partition, without scanning the data first.

    Unlike ``repartition``, rebalancing splits a partition that is too large for one task.
    """
    return rows.hint("rebalance", *partition_by)


def make_size_based_layout(row_size: Column, target_size: int) -> Layout:
    """Build a layout that writes only as many files as each partition's size requires.

    ``target_size`` is the desired total ``row_size`` per file. Rebalancing cannot guarantee this
    file count, since it also splits small partitions that share a task with a large one. This
    layout costs one extra pass to compute the partition sizes.
    """

    def repartition_by_size(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        keyed_df = rows.withColumn("partition", struct(*partition_by))
        sizes_df = broadcast_if_small(
            keyed_df.groupBy("partition").agg(F.sum(row_size).alias("weight"))
        )
        total_size = sizes_df.agg(F.sum("weight")).first()[0] or 0
        num_tasks = max(
            total_size // target_size, rows.sparkSession.sparkContext.defaultParallelism
        )
        # Salt with the input partition id: it spreads duplicate rows and is stable on task retry.
        salt = xxhash64(spark_partition_id(), *rows.columns)
        file_number = pmod(
            "ticket", greatest(ceil(col("weight") / target_size), lit(1))
        )
        return (
            keyed_df.withColumn("ticket", salt)
            .join(sizes_df, "partition")
            .repartition(num_tasks, "partition", file_number)
            .select(*rows.columns)
        )

    return repartition_by_size
