"""Test Spark session configuration and shared directory helpers."""

from threading import Event
from unittest.mock import Mock

import pytest

from cartlake import session
from cartlake.operators.events import filter_timestamped_events
from cartlake.sources.dataset import read_events
from tests.compare import to_sorted_rows
from tests.rows import order, write_dataset


def test_event_hour_is_utc_regardless_of_session_time_zone(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    data_dir = write_dataset(tmp_path, {"order_events": [order("A", "CREATED")]})
    assert to_sorted_rows(
        filter_timestamped_events(read_events(new_session, data_dir)).select("hour")
    ) == [(10,)]


def test_configure_preserves_existing_tuning(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "77")
    assert (
        session.configure(new_session).conf.get("spark.sql.shuffle.partitions") == "77"
    )


def test_untuned_cluster_gets_high_initial_shuffle_partition_count():
    mock_spark = Mock(sparkContext=Mock(master="yarn", defaultParallelism=4000))
    mock_spark.conf.get.return_value = None
    settings = dict(
        call.args for call in session.configure(mock_spark).conf.set.call_args_list
    )
    assert (
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == 32_000
    )
    assert "spark.sql.shuffle.partitions" not in settings
    assert "spark.sql.adaptive.coalescePartitions.minPartitionSize" not in settings
    assert session.CHECKSUM_FILES_KEY not in settings


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = session.new_scratch_path(spark)
    second_path = session.new_scratch_path(spark)
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)


@pytest.mark.parametrize(("count", "hinted"), [(10, True), (11, False)])
def test_broadcast_hint_applies_only_within_row_limit(spark, capsys, count, hinted):
    session.broadcast_if_small(spark.range(count), limit=10).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == hinted


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    failure_event, results = Event(), []

    def run_job(should_fail):
        if should_fail:
            failure_event.set()
            raise KeyError
        failure_event.wait()
        results.append(spark.range(3).count())

    with pytest.raises(KeyError):
        session.run_concurrently(spark, run_job, [True, False])
    assert results == [3]
