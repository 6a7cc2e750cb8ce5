"""Tests that assert_same_table, which most other tests rely on, detects every kind of mismatch."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.sql_check import assert_same_table

EXPECTED = {"name": ["a", None], "figure": [1.0, 2.0]}


def test_ignores_row_order_and_floating_point_error():
    assert_same_table(
        pa.table({"name": [None, "a"], "figure": [2.0 + 1e-15, 1.0]}),
        pa.table(EXPECTED),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"name": ["a", ""]},
        {"figure": [1.0, 2.000001]},
        {"figure": [2.0, 1.0]},
        {"figure": [1.0, None]},
        {"figure": [1, 2]},
        {"extra": [1, 2]},
        {"name": ["a", None, None], "figure": [1.0, 2.0, 2.0]},
    ],
)
def test_detects_data_or_schema_mismatch(change):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table(EXPECTED | change), pa.table(EXPECTED))
