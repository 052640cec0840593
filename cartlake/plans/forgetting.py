"""Data retention and erasure: expire old partitions and process user erasure requests.

These jobs identify obsolete data, but the library never deletes from a caller's lake itself. Each
obsolete file or folder is passed to the ``remove`` callback, so the caller controls how it is
deleted and with which permissions. The path must no longer exist when the callback returns. A job
that fails partway can be completed by rerunning it.
"""

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, input_file_name, substring_index

from cartlake.operators.gold import SUMMARIES, SummaryTable
from cartlake.plans import policies
from cartlake.plans.layers import gold_table, register_silver
from cartlake.plans.repairs import released_table
from cartlake.session import checkpointed, run_concurrently
from cartlake.sources.folders import Location
from cartlake.sources.lake import Lake
from cartlake.sources.partitions import NULL_PARTITION, get_date_partitions, is_before
from cartlake.sources.tables import AppendTable

RemoveCallback = Callable[[Location], object]


def expire_silver(lake: Lake, cutoff: date, remove: RemoveCallback) -> None:
    """Expire silver partitions before ``cutoff``. Their gold summaries are retained indefinitely.

    Events that arrive later for those dates are quarantined as ``expired``, and refreshes and
    backfills skip those gold partitions. The cutoff never moves backward.
    """
    if not all(gold_table(lake, summary).exists() for summary in SUMMARIES):
        raise ValueError(
            "Build the gold summaries first; they are all that will be left."
        )
    policies.record_cutoff(lake, cutoff)
    for name in lake.silver_folder.names():
        if is_before(name.removeprefix("date="), cutoff):
            _remove_obsolete(lake.silver_folder / name, remove)
    register_silver(lake)


def erase_users(lake: Lake, users: DataFrame, remove: RemoveCallback) -> None:
    """Erase each ``user_id`` from silver, quarantine and gold, and exclude it from future loads.

    Only files containing matching rows are rewritten. The raw layer and streaming tables are not
    modified, nor are the order and payment totals for expired dates, which contain no user ids.
    """
    tables = [lake.silver, lake.quarantine, released_table(lake)]
    # Finish pending rewrites before adding users, or they would drop rows still counted in gold.
    run_concurrently(lake.spark, partial(_finish_rewrites, lake, remove=remove), tables)

    requested_users = users.select("user_id").dropna().distinct()
    new_requests = checkpointed(
        policies.filter_by_erasure(lake, requested_users, erased=False)
    )
    if not new_requests.isEmpty():
        policies.erased_users_table(lake).append(new_requests, uuid.uuid4().hex)

    scan_results = run_concurrently(
        lake.spark, partial(_find_files_with_erased_rows, lake), tables
    )
    affected_files = {
        table.name: rows for table, rows in zip(tables, scan_results, strict=True)
    }
    # Update gold first, because the silver rows are needed to identify its affected dates.
    update_gold = partial(
        _erase_from_gold,
        lake,
        in_silver=affected_files[lake.silver.name],
        remove=remove,
    )
    run_concurrently(lake.spark, update_gold, SUMMARIES)
    run_concurrently(
        lake.spark,
        lambda table: _rewrite_files(lake, table, affected_files[table.name], remove),
        tables,
    )
    register_silver(lake)


def _find_files_with_erased_rows(lake: Lake, table: AppendTable) -> list[Row]:
    """Return each ``file`` and ``topic`` with rows to erase, plus partition values as strings."""
    df = table.read().withColumn("file", input_file_name())
    relative_path = substring_index("file", "/", -len(table.partition_by) - 1).alias(
        "file"
    )
    keys = [col(name).cast("string") for name in sorted({"topic", *table.partition_by})]
    # Safe to collect: these are a subset of the files Spark just listed to plan the scan.
    return (
        policies.filter_by_erasure(lake, df, erased=True)
        .select(relative_path, *keys)
        .distinct()
        .collect()
    )


def _erase_from_gold(
    lake: Lake, summary: SummaryTable, in_silver: list[Row], remove: RemoveCallback
) -> None:
    table = gold_table(lake, summary)
    if not table.exists():
        return
    exclude_erased = partial(policies.filter_by_erasure, lake, erased=False)
    if "user_id" in summary.columns:
        # A per-user summary also contains user ids for dates that have expired from silver.
        if dates := get_date_partitions(
            policies.filter_by_erasure(lake, table.read(), erased=True)
        ):
            table.replace(exclude_erased(table.read(dates)), dates)
    elif dates := {
        row.date or NULL_PARTITION for row in in_silver if row.topic == summary.topic
    }:
        table.replace(summary.build(exclude_erased(lake.silver.read(dates))), dates)
    table.register()
    for folder in table.superseded():
        _remove_obsolete(Location(lake.spark, folder), remove)


def _rewrite_files(
    lake: Lake, table: AppendTable, affected_files: list[Row], remove: RemoveCallback
) -> None:
    """Rewrite the affected files without the erased rows, logging the file list beforehand."""
    if files := sorted({unquote(row.file) for row in affected_files}):
        _erasure_log_folder(table, "begun").write_record(
            f"erasure-{uuid.uuid4().hex}", {"files": files}
        )
        _finish_rewrites(lake, table, remove)


def _finish_rewrites(lake: Lake, table: AppendTable, remove: RemoveCallback) -> None:
    started_log = _erasure_log_folder(table, "begun")
    finished_log = _erasure_log_folder(table, "finished")
    for erasure_id in set(started_log.names()).difference(finished_log.names()):
        files = started_log.read_record(erasure_id)["files"]
        if not table.has_load(erasure_id):
            table.append(
                policies.filter_by_erasure(lake, table.read_files(files), erased=False),
                erasure_id,
            )
        for path in files:
            _remove_obsolete(table.folder / path, remove)
            while (path := path.rpartition("/")[0]) and not (
                table.folder / path
            ).names():
                _remove_obsolete(table.folder / path, remove)
        (finished_log / erasure_id).touch()


def _erasure_log_folder(table: AppendTable, state: str) -> Location:
    return table.folder / "_erasures" / state


def _remove_obsolete(location: Location, remove: RemoveCallback) -> None:
    if location.exists():
        remove(location)
        if location.exists():
            raise OSError(f"{location.path} is obsolete, but was not removed.")
