"""Recovery from partial writes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)


def find_missing_rows(expected_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``expected_df`` and the file-backed ``existing_df``.

    ``exceptAll`` gives the same result, but generates all duplicates of a row in one task, and a
    stuck producer can send billions. To avoid that skew, duplicates are counted per input
    partition, and existing rows are subtracted from the lowest-numbered partitions first.
    """
    if not existing_df.inputFiles():
        return expected_df
    row = struct(*expected_df.columns).alias("row")
    positive_df = expected_df.select(
        row, spark_partition_id().alias("split"), lit(1).alias("copies")
    )
    negative_df = existing_df.select(
        row, lit(-1).alias("split"), lit(-1).alias("copies")
    )
    running_total = F.sum("copies").over(Window.partitionBy("row").orderBy("split"))
    return (
        positive_df.union(negative_df)
        .groupBy("row", "split")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("missing", least("copies", running_total))
        .where(col("missing") > 0)
        .repartition(
            int(expected_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .withColumn("copy", explode(sequence(lit(1), "missing")))
        .select("row.*")
    )
