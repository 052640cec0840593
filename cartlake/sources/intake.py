"""Incremental raw file tracking, so each job run processes only newly arrived files."""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame

from cartlake.sources.folders import Location
from cartlake.sources.raw import RawLayer, get_input_files
from cartlake.sources.replacements import get_unread_files

FILES_PER_LOAD = 50_000


class RawLoad(NamedTuple):
    """A batch of raw files, with their lines and their (topic, date, hour) partitions."""

    load_id: str
    lines: DataFrame
    folders: set[tuple[str, ...]]


class RawFileTracker:
    """Tracks a job's progress through the raw layer using one file manifest per load."""

    def __init__(self, raw: RawLayer, folder: Location):
        self._raw = raw
        self._begun = folder / "begun"
        self._finished = folder / "finished"

    def has_begun(self) -> bool:
        return bool(self._begun.names())

    def __iter__(self) -> Iterator[RawLoad]:
        """Yield interrupted loads, then new ones. Advancing past a load marks it finished."""
        all_lines_df = self._raw.lines()
        existing_files = get_input_files(all_lines_df)
        loads = {
            load_id: self._begun.read_record(load_id)["files"]
            for load_id in self._begun.names()
        }
        unread_files = get_unread_files(
            self._raw, existing_files, set().union(*loads.values())
        )
        for files in batched(sorted(unread_files), FILES_PER_LOAD):
            load_id = f"raw-{len(loads) + 1:08d}"
            self._begun.write_record(load_id, {"files": files})
            loads[load_id] = files
        for load_id in sorted(loads.keys() - self._finished.names()):
            files = loads[load_id]
            lines_df = (
                all_lines_df
                if existing_files == set(files)
                else self._raw.lines_in(files)
            )
            yield RawLoad(load_id, lines_df, set(map(_folder_of, files)))
            (self._finished / load_id).touch()


def _folder_of(file: str) -> tuple[str, ...]:
    return tuple(segment.partition("=")[2] for segment in file.split("/")[:-1])
