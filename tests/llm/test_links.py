"""Test connected components that span multiple tiles."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cartlake.llm import links
from tests.compare import assert_same_rows


@pytest.mark.parametrize("bridges_per_task", [1_000_000, 20])
def test_merges_long_chain_with_one_link_per_tile(
    fragmented, monkeypatch, bridges_per_task
):
    monkeypatch.setattr(links, "_BRIDGES_PER_TASK", bridges_per_task)
    chain = random.Random(2).sample(range(200), 200)
    tile_reports = [
        links.build_tile_report(
            np.array(pair), np.array([2, 2]), np.array([0]), np.array([1])
        )
        for pair in pairwise(chain)
    ]
    nodes_df = fragmented.range(201).selectExpr(
        "id AS node", "2L AS copies", "1000 - id AS first_id"
    )
    components_df = links.with_components(
        nodes_df, fragmented.createDataFrame(pa.Table.from_batches(tile_reports))
    )
    expected = [
        (n, 3 if n in (chain[0], chain[-1]) else 5, 801, n == 199) for n in chain
    ]
    assert_same_rows(
        components_df.drop("copies", "first_id"), [*expected, (200, 1, 800, True)]
    )
