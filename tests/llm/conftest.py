"""Fixtures that force large-corpus query plans on small test data."""

import pytest

from linkreel.llm import frames


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
