"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner: object, method: str) -> Iterator[None]:
    """Patch ``method`` on ``owner`` to raise, and assert that the block fails with that error."""
    failure_patch = mock.patch.object(
        owner, method, side_effect=RuntimeError("simulated stop")
    )
    with failure_patch, pytest.raises(Exception, match="simulated stop"):
        yield
