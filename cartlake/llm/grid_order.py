"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors have cosine similarity >= c if and only if their distance is <= epsilon = sqrt(2 - 2c).
Vectors are sorted by cell in an epsilon-width grid over the leading principal axes, and intervals
of the sorted order are joined recursively. Projection never increases distance, so interval pairs
whose projected bounding boxes are more than epsilon apart can be pruned. The join is exact.

Spark runs the recursion down to block pairs, and each task continues it within a pair. Pruning is
data-dependent: vectors distributed uniformly over many dimensions need an all-pairs comparison.
A block is replicated once per block it is paired with, so larger blocks reduce shuffle volume.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from cartlake.llm.execution import (
    MEGABYTE,
    Batches,
    group_bounds,
    map_batches,
    materialize_and_free_shuffles,
    with_global_offset,
)
from cartlake.llm.links import (
    TILE_REPORT_SCHEMA,
    LinkMatrix,
    build_tile_report_from_matrices,
    with_components,
)
from cartlake.llm.training import bounded_sample

_FAN_OUT = 16
_LEAF_VECTORS = 128
_MATRIX_CELLS = 1 << 20
_AXIS_COMPONENTS = 1024
_CELL_ASSIGNMENT_SCHEMA = (
    "family string, node long, copies long, embedding array<double>, cell array<int>"
)
_BLOCK_SCHEMA = (
    "family string, start long, low array<double>, high array<double>, "
    "nodes binary, copies binary, vectors binary, dtype string"
)


@dataclass(frozen=True)
class EmbeddingJoinConfig:
    """Configuration for linking vectors whose cosine similarity is at least ``threshold``.

    The grid uses ``axes`` principal axes, fitted on at most ``sample_vectors`` vectors. Both affect
    only pruning, never the result. A block holds at most ``block_vectors`` vectors and is also
    limited to approximately ``block_bytes``.
    """

    threshold: float = 0.93
    axes: int = 12
    sample_vectors: int = 4096
    block_vectors: int = 10_000
    block_bytes: int = 4 * MEGABYTE

    @property
    def epsilon(self) -> float:
        """The distance threshold, padded slightly so that rounding error cannot prune a link."""
        return math.sqrt(2 - 2 * self.threshold + 1e-9)


def link_embeddings(
    embeddings: DataFrame, settings: EmbeddingJoinConfig = EmbeddingJoinConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Only vectors with the same length and ``label`` are compared. A row has no links if its label is
    null, or if its ``embedding`` is null, empty, all zeros or contains a null or non-finite value.
    Duplicate rows are linked to each other. The component id is the minimum id in the component,
    and rows with that id are kept; null ids sort last.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    family = concat(size(vector).cast("string"), lit(":"), col("label").cast("string"))
    rows = embeddings.select(
        "vec_id", when(is_valid, family).alias("family"), "embedding"
    )
    valid_rows = rows.where(col("family").isNotNull())
    nodes = materialize_and_free_shuffles(
        valid_rows.groupBy("family", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    components = with_components(nodes, _similarity_join(nodes, settings))
    result = (
        valid_rows.join(components, ["family", "embedding"])
        .select("vec_id", "n_links", col("class_id").alias("component_id"))
        .union(rows.where(col("family").isNull()).select("vec_id", lit(0), "vec_id"))
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


@dataclass(frozen=True)
class Grid:
    """An epsilon grid with orthonormal ``axes`` as columns and a cell width from ``settings``."""

    axes: np.ndarray
    settings: EmbeddingJoinConfig

    @classmethod
    def fit(cls, sample: list[np.ndarray], settings: EmbeddingJoinConfig) -> "Grid":
        n_dims = min(max(map(len, sample), default=1), _AXIS_COMPONENTS)
        vectors = np.zeros((max(len(sample), 1), n_dims))
        for row, vector in zip(vectors, sample, strict=False):
            row[: len(vector)] = _l2_normalize(vector[None])[0, :n_dims]
        vectors -= vectors.mean(axis=0)
        _, axes = np.linalg.eigh(vectors.T @ vectors)
        return cls(axes[:, ::-1][:, : settings.axes].copy(), settings)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _l2_normalize(vectors)[:, : len(self.axes)] @ self.axes[: vectors.shape[1]]
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return np.floor(self.project(vectors) / self.settings.epsilon).astype(np.int32)

    def near_intervals(
        self, points: np.ndarray, left: range, right: range
    ) -> Iterator[tuple]:
        """Yield the pairs of subintervals of ``left`` and ``right`` that may contain a link.

        The longer interval is bisected until either all or none of the leaf pairs are within epsilon.
        """
        (left_low, left_high), (right_low, right_high) = _leaf_bounding_boxes(
            points, left
        ), _leaf_bounding_boxes(points, right)
        gaps = np.maximum(
            left_low[:, None] - right_high, right_low - left_high[:, None]
        ).clip(0)

        def join_intervals(
            left_range: range, right_range: range, is_near: np.ndarray
        ) -> Iterator[tuple]:
            if left_range.start >= right_range.stop or not is_near.any():
                return
            mid_leaf = max(is_near.shape) // 2
            split = mid_leaf * _LEAF_VECTORS
            if is_near.all() and len(left_range) * len(right_range) <= _MATRIX_CELLS:
                yield left_range, right_range
            elif len(left_range) >= len(right_range):
                yield from join_intervals(
                    left_range[:split], right_range, is_near[:mid_leaf]
                )
                yield from join_intervals(
                    left_range[split:], right_range, is_near[mid_leaf:]
                )
            else:
                yield from join_intervals(
                    left_range, right_range[:split], is_near[:, :mid_leaf]
                )
                yield from join_intervals(
                    left_range, right_range[split:], is_near[:, mid_leaf:]
                )

        return join_intervals(
            left, right, np.square(gaps).sum(axis=-1) <= self.settings.epsilon**2
        )

    def links(
        self, vectors: np.ndarray, left: range, right: range
    ) -> Iterator[LinkMatrix]:
        """Yield links between two intervals of sorted vectors, each in the row of its lower index.

        A single-precision prefilter discards pairs that miss the threshold by more than the rounding
        error. Every link is verified in double precision.
        """
        scaled = _rescale_vectors(vectors)
        normalized_f32 = _l2_normalize(vectors).astype(np.float32)
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        threshold = self.settings.threshold
        prefilter_threshold = (
            threshold - (vectors.shape[1] + 4) * np.finfo(np.float32).eps
        )
        for left_range, right_range in self.near_intervals(
            self.project(vectors), left, right
        ):
            cosines = (
                normalized_f32[left_range.start : left_range.stop]
                @ normalized_f32[right_range.start : right_range.stop].T
            )
            candidates = np.flatnonzero(cosines.max(axis=1) >= prefilter_threshold)
            if len(candidates):
                rows = left_range.start + candidates
                columns = right_range.start + np.flatnonzero(
                    cosines[candidates].max(axis=0) >= prefilter_threshold
                )
                norms = np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
                is_linked = scaled[rows] @ scaled[columns].T / norms >= threshold
                yield rows, columns, is_linked & (rows[:, None] < columns)


def _leaf_bounding_boxes(
    points: np.ndarray, interval: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max bounding box corners of each leaf (a small chunk of the interval)."""
    interval_points = points[interval.start : interval.stop]
    starts = range(0, len(interval), _LEAF_VECTORS)
    return np.minimum.reduceat(interval_points, starts), np.maximum.reduceat(
        interval_points, starts
    )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to float32 if no precision is lost."""
    with np.errstate(over="ignore"):
        vectors_f32 = vectors.astype(np.float32)
    return vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and keeps its squared values in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _similarity_join(nodes: DataFrame, settings: EmbeddingJoinConfig) -> DataFrame:
    vectors = nodes.select(
        "family", "node", "copies", col("embedding").cast("array<double>")
    )
    sample = bounded_sample(
        vectors.select("embedding"), settings.sample_vectors, "embedding"
    )
    grid = Grid.fit(list(sample.toArrow()["embedding"].to_numpy()), settings)
    sort_keys = ["family", "cell", "node"]
    cell_assignments = map_batches(
        vectors, partial(_assign_cells, grid), _CELL_ASSIGNMENT_SCHEMA
    )
    sorted_vectors = cell_assignments.repartitionByRange(
        *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = map_batches(
        sorted_vectors, partial(_split_into_blocks, grid), _BLOCK_SCHEMA
    )
    blocks = materialize_and_free_shuffles(
        blocks.withColumns({"part": spark_partition_id(), "size": lit(1)})
    )
    n_blocks = blocks.count()
    blocks = with_global_offset(blocks, "size").withColumnRenamed("start", "number")

    def select_blocks(side: str) -> DataFrame:
        payload = struct("nodes", "copies", "vectors", "dtype").alias(f"{side}_block")
        return blocks.select(col("number").alias(side), payload)

    pairs = _near_pairs(blocks, n_blocks, settings.epsilon)
    tiles = pairs.join(select_blocks("left"), "left").join(
        select_blocks("right"), "right"
    )
    return map_batches(tiles, partial(_join_blocks, grid), TILE_REPORT_SCHEMA)


def _near_pairs(boxes: DataFrame, count: int, epsilon: float) -> DataFrame:
    """Find candidate pairs among ``count`` numbered intervals by recursing on their parent boxes."""
    parents = boxes.groupBy(
        "family", floor(col("number") / _FAN_OUT).alias("number")
    ).agg(collect_list(struct("number", "low", "high")).alias("children"))
    if count <= _FAN_OUT:
        pairs = parents.selectExpr("family", "children AS left", "children AS right")
    else:
        parents = materialize_and_free_shuffles(parents)
        corners = {
            "low": _parent_box_corner("low", least),
            "high": _parent_box_corner("high", greatest),
        }
        pairs = _near_pairs(
            parents.withColumns(corners), math.ceil(count / _FAN_OUT), epsilon
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                parents.toDF("family", side, "children"), ["family", side]
            )
            pairs = pairs.drop(side).withColumnRenamed("children", side)
    return (
        pairs.withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .where("left.number <= right.number")
        .where(
            _squared_gap("left", "right") + _squared_gap("right", "left") <= epsilon**2
        )
        .selectExpr("family", "left.number AS left", "right.number AS right")
    )


def _parent_box_corner(corner: str, reducer: Callable[..., Column]) -> Column:
    """Return one corner of the bounding box that encloses all child boxes."""

    def merge_corners(acc: Column, child_corner: Column) -> Column:
        return zip_with(acc, child_corner, lambda a, b: reducer(a, b))

    return aggregate(f"children.{corner}", col("children")[0][corner], merge_corners)


def _squared_gap(upper: str, lower: str) -> Column:
    """Return the squared distance between two boxes on axes where ``upper`` is above ``lower``."""
    gaps = zip_with(
        f"{upper}.low", f"{lower}.high", lambda a, b: greatest(a - b, lit(0))
    )
    return aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap)


def _iter_family_runs(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch's contiguous runs of the same ``family``, with their vectors as a matrix."""
    for batch in batches:
        for start, end in pairwise(group_bounds(batch, ["family"])):
            run = batch[start:end]
            yield run, run["embedding"].flatten().to_numpy().reshape(len(run), -1)


def _assign_cells(grid: Grid, batches: Batches) -> Batches:
    for run, vectors in _iter_family_runs(batch.sort_by("family") for batch in batches):
        cells = grid.cells(vectors)
        offsets = np.arange(len(run) + 1) * cells.shape[1]
        yield run.append_column(
            "cell", pa.ListArray.from_arrays(offsets, cells.ravel())
        )


def _split_into_blocks(grid: Grid, batches: Batches) -> Batches:
    block_index = 0
    for run, vectors in _iter_family_runs(batches):
        vectors = _downcast_if_lossless(vectors)
        block_size = min(
            grid.settings.block_vectors,
            grid.settings.block_bytes // vectors[0].nbytes + 1,
        )
        for rows in np.array_split(
            np.arange(len(run)), math.ceil(len(run) / block_size)
        ):
            points = grid.project(vectors[rows])
            yield pa.record_batch(
                {
                    "family": run["family"][:1],
                    "start": [block_index],
                    "low": [points.min(axis=0)],
                    "high": [points.max(axis=0)],
                    "nodes": [run["node"].to_numpy()[rows].tobytes()],
                    "copies": [run["copies"].to_numpy()[rows].tobytes()],
                    "vectors": [vectors[rows].tobytes()],
                    "dtype": [vectors.dtype.str],
                }
            )
            block_index += 1


def _join_blocks(grid: Grid, batches: Batches) -> Batches:
    for tile in (tile for batch in batches for tile in batch.to_pylist()):
        sides = ["left"] if tile["left"] == tile["right"] else ["left", "right"]
        nodes, copies, vectors = zip(
            *(_unpack_block(tile, side) for side in sides), strict=True
        )
        n_nodes = sum(map(len, nodes))
        intervals = range(len(nodes[0])), range(n_nodes - len(nodes[-1]), n_nodes)
        links = grid.links(np.concatenate(vectors), *intervals)
        yield build_tile_report_from_matrices(
            np.concatenate(nodes), np.concatenate(copies), links
        )


def _unpack_block(tile: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize the node ids, copy counts and vectors of one of a tile's blocks."""
    block = tile[f"{side}_block"]
    nodes, copies = (
        np.frombuffer(block[field], np.int64) for field in ("nodes", "copies")
    )
    return (
        nodes,
        copies,
        np.frombuffer(block["vectors"], block["dtype"]).reshape(len(nodes), -1),
    )
