"""Fault injection helpers that simulate a job crash just before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from churnlab.sources.versioned import VersionedFolder

_original_writing = VersionedFolder.writing


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_commit(table: str = ""):
    """Patch writes to ``table`` to fail after all files are written but before the commit."""

    @contextmanager
    def write_then_fail(self, *args, **kwargs) -> Iterator[str]:
        with _original_writing(self, *args, **kwargs) as output_dir:
            yield output_dir
            if self.path.endswith(table):
                raise Stopped

    return patch.object(VersionedFolder, "writing", write_then_fail)


def fail_after_commit(table: str = ""):
    """Patch writes to ``table`` to commit successfully but fail before returning to the caller."""

    @contextmanager
    def commit_then_fail(self, *args, **kwargs) -> Iterator[str]:
        with _original_writing(self, *args, **kwargs) as output_dir:
            yield output_dir
        if self.path.endswith(table):
            raise Stopped

    return patch.object(VersionedFolder, "writing", commit_then_fail)
