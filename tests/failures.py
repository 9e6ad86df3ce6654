"""Fault injection for crash recovery tests."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from quakehouse.sources.table import Table


@contextmanager
def crash_in_mid_swap() -> Iterator[None]:
    """Inject and expect a crash in the first partition swap, after deleting old partitions but before adding new ones."""
    original_replace_partitions = Table.replace_partitions

    def delete_partitions_and_fail(table: Table, *args, **kwargs):
        if not table._pending():
            return original_replace_partitions(table, *args, **kwargs)
        for partition in table._pending():
            shutil.rmtree(table._folder(partition), ignore_errors=True)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Table, "replace_partitions", delete_partitions_and_fail)
        yield
