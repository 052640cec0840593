"""Run NumPy code on size-limited batches in Spark tasks and materialize intermediate results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cartlake.llm.ragged import Ragged, chunk_bounds, run_bounds
from cartlake.session import checkpointed, configure, get_shared_folder
from cartlake.sources.folders import Location

MEGABYTE = 1 << 20
BATCH_BYTES = 8 * MEGABYTE
ROW_KEY = ["key_id", "key_hash"]

Batches = Iterator[pa.RecordBatch]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[str], Column]:
    """Create an Arrow UDF that applies ``func`` to text batches of about ``batch_bytes``.

    Texts are cleaned with ``sanitize_text`` first and are never split across batches.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_bounds(
                Ragged.from_binary(texts).offsets, batch_bytes
            ):
                yield func(texts[start:end])

    prepare_session(SparkSession.active())
    # Mark as nondeterministic so Spark does not evaluate it for a filter and again for the output.
    text_udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda col_name: text_udf(sanitize_text(col_name))


def sanitize_text(col_name: str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(col_name, lit("")))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this package available to the executors."""
    prepare_session(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    payload: str,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups with about 1 MB of ``payload`` per batch.

    The caller must bound the group size. Unlike ``applyInArrow``, this avoids the overhead of
    transferring each small group separately.
    """

    def apply_to_groups(batches: Batches) -> Batches:
        for batch in _align_batches_to_groups(batches, keys):
            bounds = group_bounds(batch, keys)
            offsets = Ragged.from_binary(batch[payload]).offsets[bounds]
            for start, end in chunk_bounds(offsets, MEGABYTE):
                yield from func(batch[bounds[start] : bounds[end]])

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys), apply_to_groups, schema
    )


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_bounds(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))


def rebatch_by_bytes(batches: Batches, payload: str, batch_bytes: int) -> Batches:
    """Split batches to limit the ``payload`` column to about ``batch_bytes`` per batch."""
    for batch in batches:
        for start, end in chunk_bounds(
            Ragged.from_binary(batch[payload]).offsets, batch_bytes
        ):
            yield batch[start:end]


def rebatch_by_rows(batches: Batches, rows: int) -> Batches:
    """Combine batches until each has at least ``rows`` rows. The last may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= rows:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def materialize_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, then clean up the upstream shuffle files."""
    rows = rows.select("*")
    result = checkpointed(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return result


def with_global_offset(rows: DataFrame, size_col: str) -> DataFrame:
    """Convert ``start`` from a partition-local offset to a global offset.

    On input, ``start`` is the sum of ``size_col`` over the preceding rows in the same ``part``.
    Only one total per partition is collected to the driver.
    """
    totals = (
        rows.groupBy("part")
        .agg(F.sum(size_col).alias("total"))
        .toArrow()
        .sort_by("part")
    )
    sizes = totals["total"].to_numpy()
    partition_offsets = pa.table(
        {"part": totals["part"], "before": np.cumsum(sizes) - sizes}
    )
    return (
        rows.join(
            broadcast(rows.sparkSession.createDataFrame(partition_offsets)), "part"
        )
        .withColumn("start", col("start") + col("before"))
        .drop("part", "before")
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Build a non-null join key that avoids skew from duplicate texts and separates reused IDs."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return [doc_id.alias("key_id"), xxhash64(text_or_empty()).alias("key_hash")]


def row_as_struct() -> Column:
    """Nest all input columns in a ``document`` struct to avoid column name collisions."""
    return struct("*").alias("document")


@cache
def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size if not already configured."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if configure(spark).conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Location(spark, get_shared_folder(spark))
    zip_name = f"cartlake-{uuid.uuid4().hex}.zip"
    folder.write_file(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / zip_name).uri)


def _align_batches_to_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    """Realign the boundaries of sorted batches so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = group_bounds(batch, keys)[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending
