"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from cartlake.llm import grid_order, queries
from cartlake.llm.grid_order import Grid, EmbeddingJoinConfig, link_embeddings
from cartlake.llm.links import build_tile_report_from_matrices, build_tile_report
from cartlake.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import brute_force_components

SCHEMA = "vec_id long, embedding array<double>, label int"
EDGE_CASE_VECTORS = [
    *[
        (n, vector, 1)
        for n, vector in enumerate([None, None, [], [0.0, 0.0], [0.0, -0.0]], 9000)
    ],
    *[
        (n, [1.0, invalid], 1)
        for n, invalid in enumerate(2 * [None, math.nan, math.inf], 9010)
    ],
    *[
        (n, [3 * scale, 4 * scale], 1)
        for n, scale in enumerate([1.0, 1.0, 1e-200, 1e200, -1.0], 9020)
    ],
    (9030, [3.0, 4.0], None),
    (9031, [3.0, 4.0], None),
    (9032, [3.0, 4.0], 2),
    (9032, [3.0, 4.0], 2),
    (9033, [3.0, 4.0, 0.0], 1),
    (None, [3.0, 4.1], 1),
    (None, [5.0], 1),
]


def brute_force_embedding_components(rows, threshold=0.93):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    unit_vectors = [normalize(row[1]) for row in rows]
    labels = [row[2] for row in rows]

    def is_linked(left, right):
        is_comparable = labels[left] is not None and labels[left] == labels[right]
        is_comparable = is_comparable and len(unit_vectors[left]) == len(
            unit_vectors[right]
        )
        return is_comparable and unit_vectors[left] @ unit_vectors[right] >= threshold

    components = brute_force_components([row[0] for row in rows], is_linked)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, min_id, degree in components
    ]


def generate_vectors(count, dimensions):
    """Generate vectors near a three-dimensional subspace, so the grid has pairs to prune."""
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(dimensions, 3)))[0]
    return rng.normal(size=(count, 3)) @ basis.T + 0.05 * rng.normal(
        size=(count, dimensions)
    )


def test_query_matches_brute_force(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "embeddings").collect()
    assert_same_rows(
        queries.embedding_components(spark, corpus_dir),
        brute_force_embedding_components(rows),
    )


@pytest.mark.parametrize(
    "settings",
    [EmbeddingJoinConfig(), EmbeddingJoinConfig(0.98, axes=3, block_vectors=5)],
)
def test_handles_transitive_links_duplicates_and_edge_case_vectors(spark, settings):
    rows = [
        (n, vector, n % 3 // 2)
        for n, vector in enumerate(generate_vectors(450, 16).tolist())
    ]
    rows += [(500 + n, rows[0][1], 0) for n in range(100)] + EDGE_CASE_VECTORS
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS family", "2 AS node")
    assert_same_rows(
        link_embeddings(df, settings),
        brute_force_embedding_components(rows, settings.threshold),
    )


def test_near_threshold_cosines_use_double_precision(spark):
    rng, rows = np.random.default_rng(5), []
    for vec_id in range(0, 200, 2):
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.93 + (1e-12 if vec_id % 4 else -1e-12)
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(vec_id, first.tolist(), 0), (vec_id + 1, second.tolist(), 0)]
    expected = brute_force_embedding_components(rows)
    assert sum(degree for _, degree, _, _ in expected) == 100
    assert_same_rows(link_embeddings(spark.createDataFrame(rows, SCHEMA)), expected)


def test_links_large_near_duplicate_cluster_across_small_blocks(spark):
    vectors = (1 + 0.01 * np.random.default_rng(7).normal(size=(5000, 8))).astype(
        np.float32
    )
    df = spark.createDataFrame(
        [(n, vec, 0) for n, vec in enumerate(vectors.tolist())], SCHEMA
    )
    expected = [(n, 4999, 0, n == 0) for n in range(5000)]
    assert_same_rows(
        link_embeddings(df, EmbeddingJoinConfig(block_bytes=10_000)), expected
    )


def test_prunes_distant_block_pairs(spark, monkeypatch):
    counts = []
    original_near_pairs = grid_order._near_pairs

    def near_pairs_spy(boxes, block_count, epsilon):
        pairs_df = original_near_pairs(boxes, block_count, epsilon)
        counts.append((block_count, pairs_df.count()))
        return pairs_df

    monkeypatch.setattr(grid_order, "_near_pairs", near_pairs_spy)
    rows = [
        (n, vector, 0) for n, vector in enumerate(generate_vectors(1500, 16).tolist())
    ]
    link_embeddings(
        spark.createDataFrame(rows, SCHEMA), EmbeddingJoinConfig(0.99, block_vectors=15)
    )
    num_blocks, num_pairs = max(counts)
    assert num_pairs < num_blocks**2 / 2 / 4


def test_prunes_distant_intervals_within_block():
    vectors = generate_vectors(8000, 16)
    grid = Grid.fit(list(vectors[:500]), EmbeddingJoinConfig(0.99))
    points = grid.project(vectors[np.lexsort(grid.cells(vectors).T[::-1])])
    candidate_pairs = grid.near_intervals(points, range(8000), range(8000))
    assert (
        sum(len(left) * len(right) for left, right in candidate_pairs) < 8000**2 / 2 / 4
    )


@pytest.mark.parametrize(
    "left, right", [(range(2500),) * 2, (range(1100), range(1100, 2500))]
)
def test_interval_pruning_preserves_all_links(left, right):
    vectors = generate_vectors(2500, 4)
    grid = Grid.fit(list(vectors[:500]), EmbeddingJoinConfig(0.99))
    vectors = vectors[np.lexsort(grid.cells(vectors).T[::-1])]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(unit_vectors[left] @ unit_vectors[right].T >= 0.99) + [
        left.start,
        right.start,
    ]
    nodes = np.arange(2500, 0, -1)
    copy_counts = np.arange(2500) % 3 + 1
    expected = build_tile_report(
        nodes, copy_counts, *pairs[pairs[:, 0] < pairs[:, 1]].T
    )
    assert len(expected) > 50
    assert (
        build_tile_report_from_matrices(
            nodes, copy_counts, grid.links(vectors, left, right)
        )
        == expected
    )


def test_handles_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
