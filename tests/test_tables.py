"""Tests for idempotent table loads and table consistency after job failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    input_file_name,
    lit,
    spark_partition_id,
    udf,
)

from cartlake import Lake
from cartlake.sources import upserted
from cartlake.sources.folders import Location
from cartlake.sources.lake import LayerLocation
from cartlake.sources.layout import make_size_based_layout
from cartlake.sources.recovery import find_missing_rows
from tests.compare import assert_same_rows, snapshot_data_files, to_sorted_rows
from tests.faults import (
    crash_after_snapshot_commit,
    crash_before_snapshot_commit,
    crash_before_load_commit,
    inject_crash,
)
from tests.rows import make_df

COLUMNS = {"key": "string", "date": "date"}
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (5, 6, 7))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, values)


@pytest.fixture
def growing(lake):
    return lake.append_table("growing", COLUMNS, ["date"])


@pytest.fixture
def revised(lake, rows):
    table = lake.revised_table("revised", COLUMNS)
    table.replace(rows(("a", MONDAY), ("b", TUESDAY)))
    return table


def test_unwritten_table_reads_as_empty(growing):
    assert not growing.exists()
    assert growing.read().dtypes == list(COLUMNS.items()) and growing.read().isEmpty()


def test_append_is_idempotent_per_load_id(growing, rows):
    load_df = rows(("a", MONDAY), ("a", MONDAY))
    assert growing.append(load_df, "first/load")
    files_before = snapshot_data_files(growing.folder)
    assert not growing.append(load_df, "first/load")
    assert snapshot_data_files(growing.folder) == files_before

    assert growing.append(load_df, "second")
    assert snapshot_data_files(growing.folder).items() > files_before.items()
    assert (growing.read().count(), growing.read_load("second").count()) == (4, 2)


def test_retry_completes_partial_load_without_duplicating_rows(growing, rows):
    records = [("a", MONDAY), ("a", MONDAY), (None, TUESDAY), ("c", None)]
    with crash_before_load_commit():
        growing.append(rows(records[0], records[2]), "load")
    assert not growing.has_load("load")
    partial_files = snapshot_data_files(growing.folder)

    growing.append(rows(*records), "load")
    assert_same_rows(growing.read(), records)
    assert snapshot_data_files(growing.folder).items() > partial_files.items()


def test_find_missing_rows_distributes_skewed_duplicates_across_tasks(
    spark, growing, rows
):
    growing.append(rows(*150 * [("a", MONDAY)], ("unwanted", None)), "load")
    source_df = (
        spark.range(0, 4000, numPartitions=40)
        .select(lit("a"), lit(MONDAY))
        .toDF(*COLUMNS)
    )
    missing_df = find_missing_rows(source_df, growing.read())
    rows_per_task = [
        count
        for _, count in to_sorted_rows(missing_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 3850 and max(rows_per_task) < 1000


def test_append_does_not_commit_orphaned_task_output(growing, rows):
    orphaned_path = Path(
        growing.folder.path, "_temporary/0/task_202601050000_0001_m_000000"
    )
    rows(("ghost", MONDAY)).write.parquet(str(orphaned_path), partitionBy="date")
    growing.append(rows(("a", MONDAY)), "load")
    assert to_sorted_rows(growing.read()) == [("a", MONDAY)]


def test_discards_output_of_failed_task_attempt(spark, lake):
    @udf("string")
    def fail_first_attempt(row_id):
        if row_id == 4000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")
        return f"{row_id} in attempt {TaskContext.get().attemptNumber()}"

    table = replace(
        lake.append_table("keys", {"key": "string"}, []), layout=lambda rows, _: rows
    )
    ids_df = spark.range(0, 5000, numPartitions=1)
    table.append(ids_df.select(fail_first_attempt("id").alias("key")), "load")
    assert_same_rows(
        table.read(), [(f"{row_id} in attempt 1",) for row_id in range(5000)]
    )


def test_read_prunes_date_partitions(growing, rows):
    growing.append(rows(("a", MONDAY), ("b", TUESDAY)), "load")
    [file] = growing.read({"2026-01-06", "2030-01-01"}).inputFiles()
    assert "date=2026-01-06" in file


def test_size_based_layout_splits_only_large_partitions(spark, growing, rows):
    duplicates_df = spark.range(0, 900, numPartitions=30).select(lit("a"), lit(MONDAY))
    load_df = rows(*[(f"key {i}", TUESDAY) for i in range(50)], ("c", None)).union(
        duplicates_df
    )
    replace(growing, layout=make_size_based_layout(lit(1), 300)).append(load_df, "load")

    stored_df = growing.read().withColumn("file", input_file_name())
    partition_stats_df = stored_df.groupBy("date").agg(
        F.count("*"), count_distinct("file")
    )
    assert_same_rows(
        partition_stats_df, [(MONDAY, 900, 3), (TUESDAY, 50, 1), (None, 1, 1)]
    )


def test_replace_overwrites_given_partitions_for_readers_and_catalog(
    spark, revised, rows
):
    files_before = snapshot_data_files(revised.folder)
    revised.replace(rows(("c", TUESDAY), ("d", WEDNESDAY), ("e", None)))
    revised.replace(rows(("f", None)), clear={"2026-01-07"})

    expected = [("a", MONDAY), ("c", TUESDAY), ("f", None)]
    assert_same_rows(revised.read(), expected)
    assert_same_rows(spark.table(revised.name), expected)
    assert snapshot_data_files(revised.folder).items() > files_before.items()


def test_superseded_lists_only_unreferenced_directories(revised, rows):
    [old_tuesday_file] = revised.read({"2026-01-06"}).inputFiles()
    revised.replace(rows(("c", TUESDAY)))
    assert [Path(directory) for directory in revised.superseded()] == [
        Path(old_tuesday_file).parent
    ]


def test_crash_before_commit_preserves_previous_snapshot(spark, revised, rows):
    updates_df = rows(("c", MONDAY), ("d", WEDNESDAY))
    with crash_before_snapshot_commit():
        revised.replace(revised.read().union(updates_df), load_id="load")
    for df in (revised.read(), spark.table(revised.name)):
        assert to_sorted_rows(df) == [("a", MONDAY), ("b", TUESDAY)]

    for _ in range(2):
        revised.replace(revised.read().union(updates_df), load_id="load")
    assert [key for key, _ in to_sorted_rows(revised.read())] == ["a", "b", "c", "d"]


def test_retry_syncs_catalog_after_post_commit_crash(spark, revised, rows):
    with crash_after_snapshot_commit():
        revised.replace(rows(("c", MONDAY)), load_id="load")
    revised.replace(rows(("c", MONDAY)), load_id="load")
    assert to_sorted_rows(spark.table(revised.name)) == [("b", TUESDAY), ("c", MONDAY)]


def test_failed_load_can_be_retried_after_another_load_commits(revised, rows):
    with crash_before_snapshot_commit():
        revised.replace(rows(("c", MONDAY)), load_id="failed at first")
    revised.replace(rows(("d", TUESDAY)), load_id="other")
    revised.replace(rows(("c", MONDAY)), load_id="failed at first")
    assert to_sorted_rows(revised.read()) == [("c", MONDAY), ("d", TUESDAY)]


def test_supports_more_than_1000_revisions(revised, rows):
    [first_revision] = Path(revised.folder.path).glob("_revisions/*/0*.json")
    first_revision.with_name("0000000999-copy.json").write_bytes(
        first_revision.read_bytes()
    )
    revised.replace(rows(("c", MONDAY)))
    revised.replace(rows(("d", TUESDAY)))
    assert to_sorted_rows(revised.read()) == [("c", MONDAY), ("d", TUESDAY)]


def test_drop_keeps_data_files_and_allows_recreating_table(spark, revised, rows):
    files_before = snapshot_data_files(revised.folder)
    revised.drop()
    assert not revised.exists() and not spark.catalog.tableExists(revised.name)
    assert snapshot_data_files(revised.folder) == files_before
    revised.replace(rows(("c", WEDNESDAY)))
    assert to_sorted_rows(spark.table(revised.name)) == [("c", WEDNESDAY)]


def test_registering_in_another_catalog_exposes_current_snapshot(
    spark, lake, revised, rows
):
    revised.replace(rows(("c", MONDAY)))
    table = Lake(spark, lake.root.path, f"{lake.database}_2").revised_table(
        "revised", COLUMNS
    )
    table.register()
    assert to_sorted_rows(spark.table(table.name)) == [("b", TUESDAY), ("c", MONDAY)]


def test_drop_rejects_table_name_registered_at_another_location(lake, revised):
    with pytest.raises(ValueError, match="already names something other"):
        replace(revised, folder=lake.root / "elsewhere").drop()


def test_supports_paths_with_spaces_commas_and_quotes(spark, tmp_path, rows):
    lake = Lake(spark, str(tmp_path / "the shop's lake, v2"), "oddly_placed")
    table = lake.revised_table("revised", COLUMNS)
    for key in "ab":
        table.replace(rows((key, MONDAY)))
    assert (
        to_sorted_rows(table.read())
        == to_sorted_rows(spark.table(table.name))
        == [("b", MONDAY)]
    )


def test_published_directory_matches_table_after_crash_recovery(
    spark, lake, tmp_path, rows
):
    table = lake.revised_table(
        "plain", COLUMNS, LayerLocation(str(tmp_path), lake.database)
    )
    table.replace(rows(("a", MONDAY), ("b", TUESDAY), ("c", WEDNESDAY)))
    unaffected_files = snapshot_data_files(table.folder / "date=2026-01-05")
    with inject_crash(
        Location,
        "rename",
        lambda _, target: target.path.endswith("plain/date=2026-01-06"),
    ):
        table.replace(rows(("d", TUESDAY)), {"2026-01-07"}, "load")
    table.replace(rows(("d", TUESDAY)), {"2026-01-07"}, "load")
    for df in (spark.read.parquet(table.folder.path), spark.table(table.name)):
        assert to_sorted_rows(df) == [("a", MONDAY), ("d", TUESDAY)]
    assert snapshot_data_files(table.folder / "date=2026-01-05") == unaffected_files


def get_latest_dates(rows):
    return rows.groupBy("key").agg(F.max("date").alias("date"))


def test_upsert_writes_only_incoming_rows(spark, lake, rows):
    table = lake.upserted_table("state", COLUMNS, get_latest_dates)
    date_col = date_sub(lit(MONDAY), (col("id") % 21).cast("int"))
    table.merge(
        spark.range(100_000).select(col("id").cast("string"), date_col).toDF(*COLUMNS),
        "all",
    )
    files_before = snapshot_data_files(table.parts.folder)
    table.merge(
        rows(*[(str(key), TUESDAY) for key in range(0, 100_000, 10_001)]), "ten"
    )

    new_files = snapshot_data_files(table.parts.folder).keys() - files_before.keys()
    assert (
        spark.read.parquet(
            *[(table.parts.folder / file).path for file in new_files]
        ).count()
        == 10
    )
    assert to_sorted_rows(
        table.read().selectExpr("count(*)", f"count_if(date = '{TUESDAY}')")
    ) == [(100_000, 10)]


def test_compaction_limits_number_of_parts_to_read(lake, rows, monkeypatch):
    monkeypatch.setattr(upserted, "PARTS_PER_FOLD", 2)
    table = lake.upserted_table("state", COLUMNS, get_latest_dates)
    for i, day in enumerate([MONDAY, WEDNESDAY, TUESDAY, MONDAY, MONDAY]):
        table.merge(rows(("a", day), (f"only in {i}", day)), f"load {i}")
    assert sorted(partition[0] for partition in table.parts.partitions()) == ["0", "2"]
    assert table.read().count() == 6 and to_sorted_rows(table.read())[0] == (
        "a",
        WEDNESDAY,
    )
