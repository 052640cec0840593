"""Column functions for arrays of spans: structs representing half-open ``[start, end)`` ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_prepend,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    # With starts and ends sorted separately, there is a gap wherever an end precedes the next start.
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    prev_ends = array_prepend(ends, -1)
    next_starts = F.slice(starts, 2, size(starts))
    merged_starts = zip_with(
        starts, prev_ends, lambda start, end: when(end < start, start)
    )
    merged_ends = zip_with(
        ends, next_starts, lambda end, start: when(start.isNull() | (end < start), end)
    )
    return zip_with(
        array_compact(merged_starts),
        array_compact(merged_ends),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def total_length(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
