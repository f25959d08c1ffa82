"""Fault injection for interrupting a job or stream mid-run."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from kerbclock.sources.stored_table import StoredTable


@contextmanager
def stopped_after_writing(table_name: str) -> Iterator[None]:
    """Inject a failure right after a write to ``table_name`` and expect the block to raise it."""

    def inject_failure(write: Callable) -> Callable:
        def write_then_fail(
            table: StoredTable, *args: object, **kwargs: object
        ) -> None:
            write(table, *args, **kwargs)
            if table.path.endswith(f"/{table_name}"):
                raise RuntimeError("stopped on purpose")

        return write_then_fail

    method_names = ("append", "replace_partitions")
    patched_methods = {
        name: inject_failure(getattr(StoredTable, name)) for name in method_names
    }
    with (
        patch.multiple(StoredTable, **patched_methods),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield
