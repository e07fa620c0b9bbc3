"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pyarrow as pa
import pytest

from tests.compare import assert_same


@pytest.mark.parametrize(
    "other",
    [
        {"id": ["a", "b"], "x": [1.0, 2.001]},
        {"id": ["a", "b"], "x": [1.0, None]},
        {"id": ["a", "c"], "x": [1.0, 2.0]},
        {"id": ["a", "b"], "x": [1, 2]},
        {"id": ["a"], "x": [1.0]},
    ],
)
def test_assert_same_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same(pa.table({"id": ["b", "a"], "x": [2.0, 1.0]}), pa.table(other))
