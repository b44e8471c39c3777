"""Test blocked alternating least squares (ALS) against a dense reference implementation."""

import numpy as np
import pytest

from broadsheet.functions import vectors
from tests.dense import Matrix
from tests.helpers import assert_same_rows

RATINGS_SCHEMA = "user_id STRING, doc_id STRING, rating DOUBLE"
HISTORIES = {"u1": "abc", "u2": "ab", "u3": "bcde", "u4": "d", "u5": "f"}
CLICKS = [(user, doc, 1.0) for user, docs in HISTORIES.items() for doc in docs]


def make_skewed_ratings(hot_rating: float) -> list[tuple]:
    rng = np.random.default_rng(3)
    return [
        (f"u{u}", f"d{i}", hot_rating if 0 in (u, i) else float(rng.integers(1, 6)))
        for u in range(30)
        for i in range(40)
        if 0 in (u, i) or rng.random() < 0.15
    ]


def assert_matches_dense_reference(state, params, ratings):
    matrix = Matrix(ratings)
    factors = matrix.als(
        params.n_factors, state.n_iter, params.user_reg, params.item_reg
    )
    assert_same_rows(
        state.model(params).rows.drop("bias"), matrix.factor_rows(*factors), 1e-8
    )


@pytest.mark.parametrize("gathered", [1, 20, 1 << 16])
def test_sparse_matmul_matches_dense_for_any_batch_size(monkeypatch, gathered):
    monkeypatch.setattr(vectors, "GATHERED_VALUES", gathered)
    rng = np.random.default_rng(1)
    # Row density ranges from empty to fully populated.
    nonzero_mask = rng.random((40, 30)) < np.linspace(0, 1, 40)[:, None] ** 3
    matrix = nonzero_mask * rng.normal(size=(40, 30))
    dense = rng.normal(size=(3, 30)).T
    rows, columns = rng.permutation(np.argwhere(nonzero_mask)).astype(np.int32).T
    product = vectors.sparse_dense_matmul(rows, columns, matrix[rows, columns], dense)
    np.testing.assert_allclose(product, matrix @ dense, atol=1e-12)
