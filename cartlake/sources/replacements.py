"""Raw file compaction history, which keeps compacted files from being ingested as new events.

Each topic and date stores its history in a hidden file in its partition directory, so the history
moves with the data.
"""

from collections import defaultdict
from collections.abc import Iterable

from cartlake.sources.raw import RawLayer

_HISTORY_FILE = "_replacements.json"


def record_replacements(
    source: RawLayer,
    old_files: Iterable[str],
    target: RawLayer,
    new_files: Iterable[str],
) -> None:
    """Record, per hour, that ``new_files`` in the target contain the lines of ``old_files``."""
    old_by_hour = _group_by_folder(old_files)
    new_by_hour = _group_by_folder(new_files)
    for day, hours in _group_by_folder(new_by_hour).items():
        if not (target.folder / day / _HISTORY_FILE).exists():
            steps = [
                {"old": old_by_hour[hour], "new": new_by_hour[hour]} for hour in hours
            ]
            (target.folder / day).write_record(
                _HISTORY_FILE, {"steps": _history(source, day) + steps}
            )


def get_unread_files(
    layer: RawLayer, existing: set[str], processed: set[str]
) -> set[str]:
    """Return the files to process so that every line in ``existing`` is read exactly once.

    A compacted file is skipped if all of its source files were processed or still exist. If only
    some were or do, ``ValueError`` is raised, since its new lines cannot be told from duplicates.
    """
    unread = existing - processed
    covered = existing | processed
    for day in _group_by_folder(_group_by_folder(unread)):
        for step in _history(layer, day):
            old_files = set(step["old"])
            new_files = set(step["new"])
            if old_files <= covered:
                covered |= new_files
                unread -= new_files
            elif old_files & covered and not new_files <= processed:
                raise ValueError(
                    "These raw files were compacted away before they were read. Put them back "
                    f"beside their copy for one run: {', '.join(sorted(old_files - covered))}"
                )
    return unread


def _history(layer: RawLayer, day: str) -> list[dict]:
    folder = layer.folder / day
    return (
        folder.read_record(_HISTORY_FILE)["steps"]
        if (folder / _HISTORY_FILE).exists()
        else []
    )


def _group_by_folder(paths: Iterable[str]) -> dict[str, list[str]]:
    paths_by_folder = defaultdict(list)
    for path in sorted(paths):
        paths_by_folder[path.rpartition("/")[0]].append(path)
    return paths_by_folder
