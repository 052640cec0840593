"""Append-only tables with idempotent writes, keyed by load id.

Rows are written by Spark's standard file writer, so its committer handles failed tasks. File names
are tagged with their load, which lets a retried job detect what was already written. As with any
plain file-based table, only one job may write to a table at a time.
"""

import re
import secrets
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cartlake.schemas import Columns
from cartlake.session import run_concurrently
from cartlake.sources import catalog
from cartlake.sources.folders import Location, load_tag
from cartlake.sources.layout import Layout, rebalance_partitions
from cartlake.sources.partitions import partitioned_writer, read_partitions
from cartlake.sources.recovery import find_missing_rows

INITIAL_LOAD_ID = "initial"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in the Hive-style ``key=value`` layout, readable by any engine."""

    name: str
    folder: Location
    columns: Columns
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    layout: Layout = rebalance_partitions

    def exists(self) -> bool:
        return bool(self.folder.names()) or self.has_load(INITIAL_LOAD_ID)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load has been fully written."""
        return self._marker(load_id, "finished").exists()

    def has_begun(self, load_id: str) -> bool:
        """Return whether the load has started, and so may have written some rows."""
        return self._marker(load_id, "begun").exists()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given top-level ``partitions`` without listing the others."""
        return self._scan(self._paths(partitions))

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by one load, identified by file name prefix."""
        return self._scan(self._paths(None), pathGlobFilter=f"{load_tag(load_id)}-*")

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read ``files``, given as paths relative to the table directory."""
        # Spark treats paths as glob patterns, and external writers may use any file name.
        escaped_files = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
        return self._scan([(self.folder / file).path for file in escaped_files])

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` unless this load has already finished. Return whether the load is new."""
        return append_together([(self, df)], load_id)

    @contextmanager
    def loading(self, load_id: str) -> Iterator[None]:
        """Group several loads under one id, which is marked finished when the block succeeds."""
        self._marker(load_id, "begun").touch()
        yield
        self._marker(load_id, "finished").touch()

    def register(self, again: bool = True) -> None:
        """Register the table and recover its partitions, only once unless ``again`` is set."""
        catalog.register(
            self.name,
            self.folder,
            self.columns,
            self.partition_by,
            self.file_format,
            self.options,
        )
        if self.partition_by:
            catalog.recover_partitions(self.folder.spark, self.name, again)

    def _marker(self, load_id: str, state: str) -> Location:
        return self.folder / "_loads" / f"{load_tag(load_id)}.{state}"

    def _paths(self, partitions: Collection[str] | None) -> list[str]:
        names = self.folder.names()
        if partitions is None:
            return [self.folder.path] if names else []
        return [
            (self.folder / name).path
            for name in names
            if name.partition("=")[2] in partitions
        ]

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        reader = self.folder.spark.read.format(self.file_format).options(
            **self.options, **options
        )
        return read_partitions(reader, self.folder, paths, self.columns)

    def _complete(self, df: DataFrame, load_id: str) -> None:
        """Write a load's rows, skipping any already written by an interrupted attempt."""
        df = df.select(*self.columns)
        if self.has_begun(load_id):
            df = find_missing_rows(df, self.read_load(load_id))
        else:
            self._marker(load_id, "begun").touch()
        self._write(df, load_id)

    def _write(self, df: DataFrame, load_id: str) -> None:
        committer_conf = {
            "mapreduce.output.basename": load_tag(load_id),
            # Use a unique attempt id to avoid committing task output left by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        df = self.layout(df, self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = partitioned_writer(df, self.partition_by).options(
            **self.options, **committer_conf
        )
        writer.save(self.folder.path, self.file_format, mode="append")


def append_together(
    parts: Sequence[tuple[AppendTable, DataFrame]], load_id: str
) -> bool:
    """Idempotently append one load to several tables. Return whether it was new to any of them.

    No table is marked finished until all writes succeed. Retry a failed load to complete it.
    """
    pending = [(table, df) for table, df in parts if not table.has_load(load_id)]

    def write_part(part: tuple[AppendTable, DataFrame]) -> None:
        table, df = part
        table._complete(df, load_id)

    run_concurrently(parts[0][0].folder.spark, write_part, pending)
    for table, _ in pending:
        table._marker(load_id, "finished").touch()
    return bool(pending)
