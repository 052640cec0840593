"""Readers for a corpus stored as a directory with one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from cartlake.session import configure
from cartlake.sources.dataset import table_path

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it has too few partitions."""
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * documents.rdd.getNumPartitions() <= parallelism:
        return documents.repartition(parallelism, "doc_id")
    return documents


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out())


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set, which includes every null ``doc_id``."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return coalesce(fold == 0, lit(True))
