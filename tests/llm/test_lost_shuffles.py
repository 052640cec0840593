"""Test that query results are unchanged when an executor's shuffle output is lost."""

import uuid

import pytest

from cartlake.llm import queries
from tests.compare import assert_same_rows

SHUFFLE_QUERIES = [
    queries.packed_pieces,
    queries.stored_tokens,
    queries.near_duplicate_classes,
    queries.repeated_passages,
]


def simulate_shuffle_loss(df):
    """Run the shuffle stages of ``df``, then unregister their output and that of earlier shuffles."""
    df._jdf.queryExecution().toRdd()
    tracker = df.sparkSession.sparkContext._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(df.sparkSession.conf.get("spark.executor.id"))
    return df


def run_and_count_tasks(spark, action):
    """Run ``action`` and return its result and the number of completed Spark tasks."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    )
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return result, sum(stage.numCompletedTasks for stage in stages if stage)


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_result_is_unchanged_after_shuffle_loss(spark, corpus_dir, monkeypatch, query):
    expected, baseline_task_count = run_and_count_tasks(
        spark, lambda: query(spark, corpus_dir).collect()
    )
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: original_checkpoint(simulate_shuffle_loss(df)),
    )
    actual, task_count = run_and_count_tasks(
        spark, lambda: simulate_shuffle_loss(query(spark, corpus_dir)).collect()
    )
    assert_same_rows(actual, expected)
    assert task_count > baseline_task_count, "No work had to be repeated."
