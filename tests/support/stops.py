"""Fault injection that fails a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from sirenway.storage.versions import VersionLog


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure at commit `number` (1-based) and assert that the block raises it."""
    original_commit = VersionLog.commit
    attempts = count(1)

    def commit_or_fail(version_log: VersionLog, record: dict) -> None:
        if next(attempts) == number:
            raise OSError("stopped on purpose")
        original_commit(version_log, record)

    with patch.object(VersionLog, "commit", commit_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
