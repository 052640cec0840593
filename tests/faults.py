"""Fault injection helpers that simulate a crash at a specific step of a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pytest

from cartlake.sources import catalog
from cartlake.sources.folders import Location

CRASH_MESSAGE = "made-up crash"


@contextmanager
def inject_crash(
    target: object, method: str, predicate: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch ``method`` to raise on calls matching ``predicate`` (all calls by default).

    Asserts that the ``with`` block fails with the injected error.
    """
    original = getattr(target, method)

    def maybe_raise(*args, **kwargs):
        if predicate is None or predicate(*args, **kwargs):
            raise OSError(CRASH_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(target, method, maybe_raise)
        yield


crash_before_load_commit = partial(
    inject_crash, Location, "touch", lambda marker: marker.path.endswith(".finished")
)
crash_before_snapshot_commit = partial(inject_crash, Location, "write_record")
crash_after_snapshot_commit = partial(inject_crash, catalog, "repoint_partitions")
