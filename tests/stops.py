"""Fault injection helpers that crash a job in the middle of a batch."""

from contextlib import contextmanager

import pytest

from tillwise import files


def crash_before_commit(table: str):
    """Inject and expect a crash after a batch of `table` is written but before it is committed."""
    return _crash_before_marker(f"/{table}/_commits/")


def crash_before_publish():
    """Inject and expect a crash after result tables are written but before they are published."""
    return _crash_before_marker("/_releases/")


@contextmanager
def _crash_before_marker(marker: str):
    original_touch = files.touch

    def touch_or_raise(spark, path):
        if marker in path:
            raise RuntimeError("made-up power cut")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up power cut"
    ):
        patch.setattr(files, "touch", touch_or_raise)
        yield
