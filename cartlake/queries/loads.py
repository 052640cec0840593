"""Helpers that reconstruct the original raw files or incremental batches from an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.times import utc_literal
from cartlake.operators.bronze import explode_lines
from cartlake.sources.dataset import read_table
from cartlake.sources.lake import Lake

WEEKLY_CUTOFFS = ("2025-12-29", "2026-01-05")


def split_by_time(
    df: DataFrame, timestamp_column: str, *cutoffs: str
) -> list[DataFrame]:
    """Split ``df`` into one batch before each ascending UTC cutoff, plus one for the remainder."""
    batches = []
    for cutoff in cutoffs:
        batches.append(df.where(col(timestamp_column) < utc_literal(cutoff)))
        df = df.where(col(timestamp_column) >= utc_literal(cutoff))
    return [*batches, df]


def create_lake_with_raw_files(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the exported lines in their original raw layer partitions."""
    lake = Lake.scratch(spark)
    lake.raw.append(
        explode_lines(read_table(spark, data_dir, "bronze_objects")), "export"
    )
    return lake
