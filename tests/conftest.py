"""Shared fixtures: the Spark session, test datasets and an empty lake."""

import os
import sys
from contextlib import closing
from pathlib import Path

import pytest

from cartlake import Lake, build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_dataset
from tests.runner import QueryRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    if sys.platform == "linux":
        # Hadoop spawns a chmod process for every local file, and vfork launches them faster.
        spark_conf["spark.driver.extraJavaOptions"] = (
            "-Djdk.lang.Process.launchMechanism=vfork"
        )
    # Retry failed tasks once, to mimic a cluster.
    return build_session("local[*, 2]", spark_conf)


@pytest.fixture
def lake(spark):
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(samples, tmp_path_factory):
    return {
        "sample": str(samples / "sf0.001"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


@pytest.fixture(scope="session")
def run(spark, datasets):
    with closing(QueryRunner(spark, datasets.values())) as runner:
        yield runner
