"""Compare the pruned sparse join with dense products, using low limits to cover every code path."""

import numpy as np
import pyarrow as pa
import pytest

from broadsheet.operators.sparse_join import Limits, SparseJoin
from tests.helpers import assert_same_rows

TIGHT_LIMITS = Limits(
    rare_targets=6, cheap_products=0, source_entries=15, chunk_targets=3, stand_ins=2
)


def make_skewed_vectors(seed: int, weighted: bool) -> np.ndarray:
    """Generate L2-normalized vectors with skewed feature frequencies.

    Includes a fully dense vector, duplicates, and vectors with only the most frequent feature.
    """
    rng = np.random.default_rng(seed)
    matrix = (rng.random((90, 60)) < 0.7 / np.arange(1, 61)).astype(float)
    matrix[7] = 1
    if weighted:
        matrix *= rng.integers(1, 5, matrix.shape)
    matrix[10:70:3] = matrix[9]
    matrix[11:50:3] = np.eye(60)[0]
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def entries(spark, matrix):
    ids, features = matrix.nonzero()
    return spark.createDataFrame(
        pa.table({"id": ids, "feature": features, "weight": matrix[ids, features]})
    )


def brute_force_matches(sources, targets, exclusion_mask=False):
    scores = np.where(exclusion_mask, 0, sources @ targets.T)
    shared_counts = (sources > 0).astype(int) @ (targets > 0).T
    ranks = np.argsort(np.argsort(-scores.round(9), kind="stable")) + 1
    src, dst = scores.nonzero()
    metrics = {"shared": shared_counts, "score": scores, "rank": ranks}
    return pa.table(
        {"src": src, "dst": dst, **{k: v[src, dst] for k, v in metrics.items()}}
    )


def first(matches, k):
    return matches.filter(matches["rank"].to_numpy() <= k)


@pytest.mark.parametrize(("graded", "k"), [(False, 4), (True, 1), (True, 30)])
def test_top_k_matches_brute_force(spark, graded, k):
    matrix = make_skewed_vectors(k, graded)
    vectors_df = entries(spark, matrix)
    result_df = SparseJoin(vectors_df, vectors_df, limits=TIGHT_LIMITS).top(k)
    assert_same_rows(result_df, first(brute_force_matches(matrix, matrix), k))


def test_top_k_between_two_tables_skips_excluded_pairs(spark):
    rng = np.random.default_rng(0)
    sources = make_skewed_vectors(1, True) * rng.integers(1, 9, (90, 1))
    targets = make_skewed_vectors(2, False)
    exclusion_mask = rng.random((90, 90)) < rng.random((90, 1))
    excluded_df = spark.createDataFrame(
        pa.table(list(exclusion_mask.nonzero()), ["src", "dst"])
    )
    join = SparseJoin(
        entries(spark, sources), entries(spark, targets), excluded_df, TIGHT_LIMITS
    )
    assert_same_rows(
        join.top(5), first(brute_force_matches(sources, targets, exclusion_mask), 5)
    )


@pytest.mark.parametrize(
    ("graded", "threshold"), [(False, 0.5), (True, 0.2), (True, 0)]
)
def test_returns_all_pairs_at_or_above_threshold(spark, graded, threshold):
    matrix = make_skewed_vectors(3, graded)
    vectors_df = entries(spark, matrix)
    pairs = brute_force_matches(matrix, matrix).drop_columns("rank").to_pandas()
    expected = pairs[(pairs.src < pairs.dst) & (pairs.score.round(9) >= threshold)]
    result_df = SparseJoin(vectors_df, vectors_df, limits=TIGHT_LIMITS).pairs(
        threshold, "src < dst"
    )
    assert_same_rows(result_df, pa.Table.from_pandas(expected, preserve_index=False))


@pytest.mark.parametrize("share", [0.9, 0.5])
def test_approximate_top_k_has_exact_scores_within_bound_at_every_rank(spark, share):
    matrix = make_skewed_vectors(4, True)
    vectors_df = entries(spark, matrix)
    approx_pdf = (
        SparseJoin(vectors_df, vectors_df, limits=TIGHT_LIMITS).top(5, share).toPandas()
    )
    np.testing.assert_allclose(
        approx_pdf.score, (matrix @ matrix.T)[approx_pdf.src, approx_pdf.dst]
    )
    joined_pdf = (
        first(brute_force_matches(matrix, matrix), 5)
        .to_pandas()
        .merge(approx_pdf, "left", ["src", "rank"])
    )
    assert (joined_pdf.score_y >= share * joined_pdf.score_x).all()


def test_feature_shared_by_all_vectors_does_not_cause_cross_join(spark):
    # An all-pairs comparison of these vectors would take ten billion products.
    vectors_df = spark.range(100_000).selectExpr(
        "id", "explode(array(-1, id DIV 2)) AS feature", "sqrt(0.5D) AS weight"
    )
    result_df = SparseJoin(vectors_df, vectors_df).top(3)
    expected_dst_expr = "IF(rank < 3, src - src % 2 + rank - 1, IF(src < 2, 2, 0))"
    assert result_df.selectExpr(
        "count(*)", f"count_if(dst = {expected_dst_expr})"
    ).first() == (300_000, 300_000)
