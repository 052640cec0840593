"""Reader for JSON scenario documents, stored one document per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at ``path`` into ``body``, with a hash of its file path as ``template_id``."""
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("template_id"), col("value").alias("body")
    )
