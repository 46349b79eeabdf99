"""Fault injection for interrupting a run when it commits a release."""

from contextlib import contextmanager

import pytest

from hopledger.sources import files
from hopledger.sources.releases import COMPLETE_MARKER, RELEASE_PREFIX


@contextmanager
def stop_at_release(folder, number, after_commit=False):
    """Raise `InterruptedError` once a release's tables are written, just before or after it is marked complete."""
    original_create_text = files.create_text

    def create_text_or_interrupt(spark, path, text=""):
        is_target_marker = (
            path == f"{folder}/{RELEASE_PREFIX}{number:08d}/{COMPLETE_MARKER}"
        )
        if after_commit or not is_target_marker:
            original_create_text(spark, path, text)
        if is_target_marker:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(files, "create_text", create_text_or_interrupt)
        yield
