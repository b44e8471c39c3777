"""Test that posting lists are packed and joined in one shuffle, unless a feature overflows a task."""

import pytest

from broadsheet.operators import sparse_tiles
from broadsheet.operators.sparse_join import SparseJoin
from broadsheet.workspace import materialize
from tests.helpers import assert_same_rows
from tests.test_query_plans import get_query_plan
from tests.test_sparse_join import (
    brute_force_matches,
    entries,
    first,
    make_skewed_vectors,
)


@pytest.mark.parametrize(
    ("tile_entries", "task_rows", "shuffles"),
    [(10_000, 10_000, 3), (10_000, 50, 3), (40, 50, 5)],
)
def test_posting_lists_are_reshuffled_only_for_oversized_feature(
    spark, monkeypatch, capsys, tile_entries, task_rows, shuffles
):
    monkeypatch.setattr(sparse_tiles, "TILE_SOURCE_ENTRIES", tile_entries)
    monkeypatch.setattr(sparse_tiles, "TASK_ROWS", task_rows)
    matrix = make_skewed_vectors(1, True)
    vectors = materialize(entries(spark, matrix))
    actual = SparseJoin(vectors, vectors).top(5)
    assert get_query_plan(actual, capsys).count("Exchange") == shuffles
    assert_same_rows(actual, first(brute_force_matches(matrix, matrix), 5))
