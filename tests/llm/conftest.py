"""Fixtures for the vocabulary, the sample corpus and a Spark config that splits small inputs."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cartlake.llm.tokenizer import vocabulary_path


@pytest.fixture(scope="session")
def vocabulary():
    return vocabulary_path()


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture
def fragmented(spark):
    """Yield a session with many partitions and tiny Arrow batches to test boundary handling."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield spark
    for key in spark_conf:
        spark.conf.unset(key)
