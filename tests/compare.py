"""Helpers for comparing results across engines, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.sources.dataset import TABLES, table_path
from cartlake.sources.folders import Location


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to Arrow with naive UTC timestamps, regardless of the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, using floats only to break ties."""
    if isinstance(result, DataFrame | pa.Table):
        result = zip(
            *[column.to_pylist() for column in to_arrow(result).columns], strict=True
        )

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            0 if isinstance(value, float | None) else value for value in row
        ]
        float_values = [value for value in row if isinstance(value, float)]
        return [value is None for value in row], exact_values, float_values

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str | Path
) -> None:
    actual = to_arrow(result)
    expected = to_arrow(run_sql(statement, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert_same_rows(actual, expected)


def snapshot_data_files(directory: Location | Path) -> dict[str, tuple[int, bytes]]:
    """Map each data file's relative path to its modification time and contents."""
    root = Path(directory.path if isinstance(directory, Location) else directory)
    files = {path.relative_to(root): path for path in root.rglob("*") if path.is_file()}
    return {
        str(rel_path): (path.stat().st_mtime_ns, path.read_bytes())
        for rel_path, path in files.items()
        if not any(
            part.startswith(("_", ".")) and part != "_writes" for part in rel_path.parts
        )
    }


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
