"""Fault injection helpers for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from parcelwatch.sources.versioned import VersionedTable


class Stop(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at_commit(path_ending: str, after: bool = False) -> Iterator[None]:
    """Raise ``Stop`` just before (or just after) a commit to a table whose path ends with ``path_ending``."""
    original_commit = VersionedTable.commit

    def commit_with_fault(
        table: VersionedTable, version: int, note: dict | None = None
    ) -> None:
        is_target = table.path.endswith(path_ending)
        if after or not is_target:
            original_commit(table, version, note)
        if is_target:
            raise Stop

    with patch.object(VersionedTable, "commit", commit_with_fault):
        yield
