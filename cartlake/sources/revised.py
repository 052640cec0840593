"""Parquet tables that support atomic replacement of whole partitions, usually dates.

Overwriting a partition in place deletes its old files before the new ones are committed, so a crash
in between would lose rows. Instead, new rows are written to a new hidden directory, and the table's
partitions are repointed to it once the write completes.
"""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from cartlake.schemas import Columns
from cartlake.sources import catalog
from cartlake.sources.folders import Location, load_tag
from cartlake.sources.layout import rebalance_partitions
from cartlake.sources.partitions import (
    NULL_PARTITION,
    partitioned_writer,
    read_partitions,
)


@dataclass(frozen=True)
class SnapshotTable:
    """A table with snapshot isolation: ``read`` never sees a partially applied change.

    If ``published`` is set, the table directory also holds a copy of the current rows as Hive-style
    partitions, for engines that read files directly instead of using the catalog.
    """

    name: str
    folder: Location
    columns: Columns
    partition_by: str = "date"
    published: bool = False

    def exists(self) -> bool:
        return self._history.writes(self._history.latest()) is not None

    def partitions(self) -> set[str]:
        """Return the partitions that currently contain rows."""
        return set(self._paths(self._history.latest()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        current = self._paths(self._history.latest())
        paths = [
            path
            for value, path in current.items()
            if partitions is None or value in partitions
        ]
        reader = self.folder.spark.read.format("parquet")
        df = read_partitions(
            reader, self._writes, paths, self.columns | {"write": "string"}
        )
        return df.drop("write")

    def replace(
        self, df: DataFrame, clear: Collection[str] = (), load_id: str = ""
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``clear``.

        Passing a ``load_id`` makes the call idempotent.
        """
        if self.published and self.folder.names() and self._history.latest() is None:
            raise ValueError(
                f"{self.folder.path} already holds other data; name a new folder."
            )
        if not self._history.has_load(load_id):
            base_revision = self._history.latest()
            write_name = self._write(df)
            base_writes = self._history.writes(base_revision) or {}
            retained = {
                value: name for value, name in base_writes.items() if value not in clear
            }
            written = dict.fromkeys(
                _list_partition_values(self._writes / write_name), write_name
            )
            self._history.add(base_revision, retained | written, load_id)
        self.register()

    def drop(self) -> None:
        """Mark the table as dropped so the next run recreates it. Data files are not deleted."""
        catalog.unregister(self.name, self.folder)
        self._history.add(self._history.latest(), None)

    def superseded(self) -> list[str]:
        """List partition directories outside the current snapshot, for retention cleanup.

        This includes in-progress writes, so the retention policy must skip recent directories.
        """
        if self._history.latest() is None:
            raise ValueError(f"{self.folder.path} is not a table of replaceable dates.")
        all_paths = {
            f"{self._writes.uri}/{write_name}/{partition}"
            for write_name in self._writes.names()
            for partition in (self._writes / write_name).names()
        }
        return sorted(all_paths - set(self._paths(self._history.latest()).values()))

    def register(self) -> None:
        """Sync the catalog entry, and the published copy if any, to the latest revision."""
        spark = self.folder.spark
        catalog.register(self.name, self.folder, self.columns, [self.partition_by])
        registered = catalog.get_property(spark, self.name, "revision")
        latest = self._history.latest()
        if registered != latest:
            catalog.repoint_partitions(
                spark, self.name, self._specs(registered), self._specs(latest)
            )
            catalog.set_property(spark, self.name, "revision", latest)
        if self.published:
            self._publish(latest)

    @cached_property
    def _history(self) -> "_History":
        return _History(self.folder / "_revisions", self.folder / "_loads")

    @cached_property
    def _writes(self) -> Location:
        return self.folder / "_writes"

    def _write(self, df: DataFrame) -> str:
        write_name = _generate_write_folder_name()
        keys = [self.partition_by]
        writer = partitioned_writer(
            rebalance_partitions(df.select(*self.columns), keys), keys
        )
        writer.parquet((self._writes / write_name).path)
        return write_name

    def _publish(self, revision: str) -> None:
        """Publish copies of the changed partitions and archive the old ones under ``_writes``."""
        markers_dir = self.folder / "_published"
        before = self._paths(max(markers_dir.names(), default=None))
        after = self._paths(revision)
        published = _list_partition_values(self.folder)
        unchanged = {
            value
            for value in published & after.keys()
            if before.get(value) == after[value]
        }
        if unchanged == published == after.keys():
            return
        staging_dir = self._writes / self._write(self.read(after.keys() - unchanged))
        archive_dir = self._writes / _generate_write_folder_name()
        archive_dir.make_folder()
        for value in (published | after.keys()) - unchanged:
            name = f"{self.partition_by}={value}"
            if value in published:
                (self.folder / name).rename(archive_dir / name)
            if value in after:
                (staging_dir / name).rename(self.folder / name)
        (markers_dir / revision).touch()

    def _paths(self, revision: str | None) -> dict[str, str]:
        return {
            value: f"{self._writes.uri}/{write_name}/{self.partition_by}={value}"
            for value, write_name in (self._history.writes(revision) or {}).items()
        }

    def _specs(self, revision: str | None) -> dict[str, str]:
        return {
            f"{self.partition_by}={'null' if value == NULL_PARTITION else repr(value)}": path
            for value, path in self._paths(revision).items()
        }


def _generate_write_folder_name() -> str:
    return f"write={uuid.uuid4().hex}"


def _list_partition_values(folder: Location) -> set[str]:
    return {name.partition("=")[2] for name in folder.names()}


@dataclass(frozen=True)
class _History:
    """A commit log with one numbered manifest per revision, mapping partitions to their writes.

    Manifests are grouped into directories of 1,000, so finding the latest stays fast even for
    long-running streams.
    """

    records: Location
    loads: Location

    def latest(self) -> str | None:
        for prefix in reversed(self.records.names()):
            if revisions := (self.records / prefix).names():
                return revisions[-1]
        return None

    def writes(self, revision: str | None) -> dict[str, str] | None:
        """Return each partition's write directory at ``revision``, or None if no table existed."""
        return (
            self._folder_of(revision).read_record(revision)["dates"]
            if revision
            else None
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether any revision attempted by this load was committed."""
        attempted = (self.loads / load_tag(load_id)).names() if load_id else []
        return any(
            (self._folder_of(revision) / revision).exists() for revision in attempted
        )

    def add(
        self,
        base_revision: str | None,
        writes: dict[str, str] | None,
        load_id: str = "",
    ) -> None:
        if self.latest() != base_revision:
            raise RuntimeError(
                f"Another job added to {self.records.path}; run this one again."
            )
        version = int(base_revision.partition("-")[0]) + 1 if base_revision else 1
        revision = f"{version:010d}-{load_tag(load_id)}.json"
        if load_id:
            (self.loads / load_tag(load_id) / revision).touch()
        self._folder_of(revision).write_record(
            revision, {"load_id": load_id, "dates": writes}
        )

    def _folder_of(self, revision: str) -> Location:
        return self.records / revision[:7]
