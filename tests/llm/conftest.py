"""Fixtures for the corpus operator tests."""

import pytest

from tocsin.operators import joins


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch) -> None:
    """Run a test with both lookup join strategies: broadcast and salted (for large corpora)."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
