"""Fault injection that crashes a job at its batch commit point."""

from contextlib import contextmanager

import pytest

from daytally import filesystem


@contextmanager
def stopping(error_type, *, after_completing):
    """Fail the next batch just before or after its commit marker is written, and expect the error."""
    create_marker = filesystem.create_marker

    def failing_create_marker(spark, path):
        if after_completing:
            create_marker(spark, path)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error_type, match="power cut"
    ):
        patch.setattr(filesystem, "create_marker", failing_create_marker)
        yield
