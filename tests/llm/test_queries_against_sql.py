"""Run queries that have a SQL equivalent through the CLI and compare their output with DuckDB."""

import duckdb
import pytest

from cartlake.llm import queries
from cartlake.llm.__main__ import main
from tests.compare import to_arrow, assert_same_rows

REFERENCE_SQL = {
    "contamination": queries.CONTAMINATION_SQL,
    "near-embeddings": queries.EMBEDDING_COMPONENTS_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_cli_output_matches_reference_sql(spark, corpus_dir, tmp_path, job):
    main([job, "--data", corpus_dir, "--output", str(tmp_path / job)])
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = to_arrow(connection.sql(REFERENCE_SQL[job]).to_arrow_table())
    actual = to_arrow(spark.read.parquet(str(tmp_path / job)))
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)
