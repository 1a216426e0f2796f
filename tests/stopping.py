"""Fault injection that fails a job after it writes its data but before it commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from rosterflow.storage.versions import VersionedFolder


class SimulatedFailure(Exception):
    def __init__(self):
        super().__init__("stopped by the test")


@contextmanager
def stop_at_commit(path: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the first commit to `path`, and assert that the block raises it."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder: VersionedFolder, *args, **kwargs) -> None:
        if folder.path != path or after_commit:
            original_commit(folder, *args, **kwargs)
        if folder.path == path:
            raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionedFolder, "commit", failing_commit)
        yield
