"""Helpers for reading and writing Hive-style ``key=value`` partitions."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col

from cartlake.schemas import Columns, to_ddl
from cartlake.session import CHECKSUM_FILES_KEY
from cartlake.sources.folders import Location

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Stop Hadoop from writing a checksum file next to each data file on a mounted disk.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def get_date_partitions(df: DataFrame) -> set[str]:
    """Return the date partitions in ``df``. Date cardinality is bounded, so collecting is safe."""
    dates_df = df.select("date").distinct().select(col("date").cast("string"))
    return {row["date"] or NULL_PARTITION for row in dates_df.collect()}


def get_date_partitions_between(start: date, end: date) -> set[str]:
    """Return the date partitions from ``start`` to ``end`` inclusive."""
    if end < start:
        raise ValueError(f"The range ends on {end}, before it starts on {start}.")
    return {
        (start + timedelta(offset)).isoformat()
        for offset in range((end - start).days + 1)
    }


def is_before(partition: str, cutoff: date) -> bool:
    """Check if a date partition precedes ``cutoff``. Years below 0 or above 9999 are signed."""
    return partition[0] == "-" or (
        partition[0].isdigit() and partition < cutoff.isoformat()
    )


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    use_checksums = (
        df.sparkSession.conf.get(CHECKSUM_FILES_KEY, "true").lower() == "true"
    )
    return df.write.partitionBy(*partition_by).options(
        **({} if use_checksums else _NO_CHECKSUM_OPTIONS)
    )


def read_partitions(
    reader: DataFrameReader, base: Location, paths: list[str], columns: Columns
) -> DataFrame:
    """Read the given paths under ``base``, or return an empty DataFrame if there are none."""
    if not paths:
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
        return base.spark.range(1).selectExpr(*null_exprs).limit(0)
    return (
        reader.schema(to_ddl(columns))
        .option("basePath", base.path)
        .load(paths)
        .select(*columns)
    )
