"""Autouse fixture that validates broadcast variables in all corpus tests."""

from __future__ import annotations

import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_hold_plain_data(monkeypatch):
    """Reject broadcasts that reference ``adswing``: test workers can import it, but cluster executors may not have it."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert isinstance(value, bytes) or b"adswing" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
