"""Test that skew-handling operators match naive results and spread hot keys across partitions."""

import math
from itertools import groupby, pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cartlake.functions.times import MINUTE
from cartlake.operators.components import component_roots
from cartlake.operators.percentiles import compute_exact_percentiles
from cartlake.operators.sequences import asof_join, collapse_runs, with_group_total
from tests.brute_force import group_by
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import make_df, timestamp_at

KEY_TIME_COLUMNS = {"key": "string", "event_at": "timestamp"}


def generate_keyed_timestamps(rng, count, keys=("busy", "busy", "a", "b")):
    """Generate (key, timestamp) pairs around whole minutes to cover ties and bucket boundaries."""
    timestamps = [
        timestamp_at(minutes=minute, microseconds=offset)
        for minute in range(200)
        for offset in (-1, 0, 1)
    ]
    return [(rng.choice(keys), rng.choice(timestamps)) for _ in range(count)]


@pytest.fixture
def large_cluster(spark):
    """Return a session with auto-broadcast and AQE coalescing disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row_within_tolerance(spark, forward):
    rng, keys = Random(2), ("busy", "busy", "a", None)
    left_rows = generate_keyed_timestamps(rng, 600, keys)
    right_rows = set(generate_keyed_timestamps(rng, 50, keys))

    def find_nearest(key, left_ts):
        distances = {
            ts: (ts - left_ts if forward else left_ts - ts).total_seconds()
            for right_key, ts in right_rows
            if key is not None and right_key == key
        }
        within_tolerance = [
            ts for ts, seconds in distances.items() if 0 <= seconds <= 12 * 60
        ]
        return min(within_tolerance, key=distances.get, default=None)

    input_dfs = make_df(spark, KEY_TIME_COLUMNS, left_rows), make_df(
        spark, KEY_TIME_COLUMNS, right_rows
    )
    joined_df = asof_join(*input_dfs, "key", col("event_at"), 12 * MINUTE, forward)
    expected = [(*row, find_nearest(*row)) for row in left_rows]
    assert_same_rows(
        joined_df.selectExpr("key", "event_at", "mark.event_at AS found"), expected
    )


def test_collapse_runs_merges_across_time_buckets(spark):
    rng = Random(3)
    rows = [(*row, rng.choice("xxxxyz")) for row in generate_keyed_timestamps(rng, 500)]
    expected = []
    for key, history in group_by(rows, itemgetter(0)).items():
        sorted_rows = sorted(history, key=lambda row: (row[1], -ord(row[2])))
        run_starts = [next(run)[1:] for _, run in groupby(sorted_rows, itemgetter(2))]
        for run_number, ((start, value), (end, _)) in enumerate(
            pairwise([*run_starts, (None, None)]), 1
        ):
            expected.append((key, run_number, value, start, end))
    history = make_df(spark, KEY_TIME_COLUMNS | {"value": "string"}, rows)
    assert_same_rows(collapse_runs(history, "key", "value"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *[(1500, leaf) for leaf in range(1000, 2000)],
        *[(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        component_roots(make_df(spark, {"a": "int", "b": "int"}, edges)), expected
    )


def test_percentiles_are_exact_with_duplicates_and_outliers(spark):
    rng = Random(5)
    groups = {
        "single": [7],
        "repeated": [5] * 200 + [rng.randint(-9, 9) for _ in range(100)],
        "wide": [
            rng.randint(-(10**16), 10**16) >> rng.randrange(50) for _ in range(501)
        ],
    }
    percents = [1, 50, 99, 100]
    expected = [
        (
            key,
            *[
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in percents
            ],
        )
        for key, values in groups.items()
    ]
    rows = [(key, value) for key, values in groups.items() for value in values]
    values_df = make_df(spark, {"key": "string", "value": "bigint"}, rows)
    assert_same_rows(
        compute_exact_percentiles(values_df, ["key"], "value", percents), expected
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: asof_join(df, df, "key", col("event_at"), MINUTE),
        lambda df: collapse_runs(df, "key", "value"),
        lambda df: with_group_total(df, "key", "value", F.min, col("value")),
    ],
    ids=["as-of join", "runs", "group total"],
)
def test_hot_key_is_distributed_across_partitions(large_cluster, operator):
    skewed_df = large_cluster.range(60_000).selectExpr(
        "string(id DIV 60000) AS key",
        "timestamp_seconds(id) AS event_at",
        "id AS value",
    )
    partition_ids_df = operator(skewed_df).select(
        spark_partition_id().alias("task"), F.hash("*").alias("used")
    )
    partition_stats_df = partition_ids_df.groupBy("task").agg(
        F.count("*"), F.max("used")
    )
    partition_sizes = [size for _, size, _ in to_sorted_rows(partition_stats_df)]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000
