"""Test that a saved index is built and read with few shuffles. All data is synthetic."""

import pytest

from broadsheet.operators import joins
from tests.helpers import make_df, collect_sorted_rows


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_drops_only_exact_duplicate_rows(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = [(key % 300, "a") for key in range(400)] + [
        (1, "b"),
        (None, "a"),
        (None, "a"),
    ]
    rows = make_df(spark, rows, "key LONG, value STRING")
    assert collect_sorted_rows(
        joins.drop_rare_duplicates(rows, "key")
    ) == collect_sorted_rows(rows.distinct())
