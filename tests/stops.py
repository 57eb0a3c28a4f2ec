"""Fault injection: fail a job at a chosen write to simulate a cluster failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from playlake.storage.table import Table


@contextmanager
def stopped_before(method: str, table: Table) -> Iterator[None]:
    """Inject a failure when `method` is called on `table`, and assert that the block raises it."""
    original = getattr(Table, method)

    def fail_on_target_table(self: Table, *args, **kwargs):
        if self.path == table.path:
            raise InterruptedError("stopped on purpose")
        return original(self, *args, **kwargs)

    with mock.patch.object(Table, method, fail_on_target_table), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
