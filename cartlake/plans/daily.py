"""Daily batch pipeline: crawl bronze, build and register silver, build the three gold summaries.

No raw file is crawled or loaded twice. By default, a run creates missing tables and leaves existing
ones unchanged. In ``incremental`` mode, silver and gold are also refreshed from new raw files.
"""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from cartlake.operators.events import decode
from cartlake.operators.gold import SUMMARIES, SummaryTable
from cartlake.operators.silver import (
    ValidationResult,
    validate_events,
    validate_messages,
    validate_events_strict,
)
from cartlake.plans.crawl import bronze_table_name, crawl_raw, register_event_tables
from cartlake.plans.layers import (
    create_gold,
    create_silver,
    create_silver_from_raw,
    refresh_from_raw,
    register_silver,
    validate_messages_single_pass,
)
from cartlake.schemas import TOPICS
from cartlake.sources.dataset import read_catalog_events
from cartlake.sources.lake import Lake

RETRY_DELAY_SECONDS = 300

Tasks = dict[str, Callable[[], object]]

_log = logging.getLogger(__name__)


def tasks_for_raw(lake: Lake, strict: bool = False, incremental: bool = False) -> Tasks:
    """Return the tasks for the lake's raw files. If ``strict``, malformed times fail the build."""

    def validate(lines: DataFrame) -> ValidationResult:
        if strict:
            return validate_events_strict(decode(lines))
        # An incremental refresh creates its own checkpoint.
        return (
            validate_messages(lines)
            if incremental
            else validate_messages_single_pass(lake, lines)
        )

    build_silver = refresh_from_raw if incremental else create_silver_from_raw
    return _build_tasks(
        lake, partial(crawl_raw, lake), partial(build_silver, lake, validate)
    )


def tasks_for_dataset(
    lake: Lake, data_dir: str, summaries: Sequence[SummaryTable] = SUMMARIES
) -> Tasks:
    """Return the tasks for a dataset's typed event tables, which are read through the catalog."""

    def build_silver() -> None:
        bronze_tables = {topic: bronze_table_name(lake, topic) for topic in TOPICS}
        create_silver(
            lake, validate_events(read_catalog_events(lake.spark, bronze_tables))
        )

    return _build_tasks(
        lake, partial(register_event_tables, lake, data_dir), build_silver, summaries
    )


def run_daily(
    lake: Lake,
    tasks: Tasks | None = None,
    run_id: str | None = None,
    retries: int = 1,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run the tasks in order, defaulting to those from ``tasks_for_raw``.

    A failed task is retried after ``retry_delay`` seconds; once retries are exhausted, its error is
    re-raised. Calling again with the same ``run_id`` resumes the run, skipping completed tasks.
    """
    journal = RunJournal(lake, run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    for task, action in (tasks or tasks_for_raw(lake)).items():
        if journal.count(task, "succeeded"):
            continue
        for retries_left in range(retries, -1, -1):
            try:
                journal.attempt(task, action)
                break
            except Exception:
                if not retries_left:
                    raise
                _log.warning(
                    "Task %s failed; retrying in %s seconds.", task, retry_delay
                )
                time.sleep(retry_delay)


class RunJournal:
    """Persistent run log that writes one small file for each task start and outcome."""

    def __init__(self, lake: Lake, run_id: str):
        self._folder = lake.root / "runs" / run_id

    def attempt(self, task: str, action: Callable[[], object]) -> None:
        attempt_number = self.count(task, "started") + 1
        self._record(task, attempt_number, "started")
        try:
            action()
        except Exception as error:
            self._record(task, attempt_number, "failed", str(error))
            raise
        self._record(task, attempt_number, "succeeded")

    def count(self, task: str, state: str) -> int:
        return sum(name.startswith(f"{task}.{state}.") for name in self._folder.names())

    def read(self) -> DataFrame:
        schema = "task string, attempt int, state string, at timestamp, error string"
        return self._folder.spark.read.schema(schema).json(self._folder.path)

    def _record(
        self, task: str, attempt: int, state: str, error: str | None = None
    ) -> None:
        timestamp = datetime.now(UTC).isoformat()
        record = {
            "task": task,
            "attempt": attempt,
            "state": state,
            "at": timestamp,
            "error": error,
        }
        self._folder.write_record(f"{task}.{state}.{attempt}.json", record)


def _build_tasks(
    lake: Lake,
    crawl_bronze: Callable,
    build_silver: Callable,
    summaries: Sequence[SummaryTable] = SUMMARIES,
) -> Tasks:
    return {
        "bronze_crawl": crawl_bronze,
        "silver_build": build_silver,
        "silver_crawl": partial(register_silver, lake, again=False),
        **{
            f"gold_{summary.label}": partial(create_gold, lake, summary)
            for summary in summaries
        },
    }
