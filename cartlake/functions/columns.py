"""General-purpose column expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnull,
    struct,
    transform,
)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that it is evaluated only once per row when selected.

    Catalyst inlines a column's expression into every filter on that column, which doubles the cost
    of parsing. It does not inline through a generator, and this one yields exactly one row.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def is_blank(col_name: str) -> Column:
    """Check whether a string column is null or empty."""
    return col(col_name).isNull() | (col(col_name) == "")


def nulls_last_sort_key(*col_names: str) -> Column:
    """Build a struct of the columns that sorts like ``ORDER BY ... NULLS LAST``.

    Aggregating it with ``min`` selects a group's first row. Unlike a ranking window, this allows
    partial aggregation before the shuffle, so hot keys do not cause skew.
    """
    fields = []
    for col_name in col_names:
        fields += [isnull(col_name).alias(f"{col_name}_is_null"), col_name]
    return struct(*fields)


def extract_struct_fields(struct_col: str, *field_names: str) -> list[Column]:
    """Return the named fields of a struct as separate columns."""
    return [col(f"{struct_col}.{name}") for name in field_names]


def count_equal(col_name: str, value: str) -> Column:
    """Count the rows in a group where the column equals ``value``."""
    return count_if(col(col_name) == value)
