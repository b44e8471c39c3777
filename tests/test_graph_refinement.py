"""Test k-NN graph refinement against brute-force similarities. All users are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from broadsheet.operators import graph_refinement
from broadsheet.operators.graph_refinement import refine_neighbours
from broadsheet.plans.collaborative import recommend_by_neighbours
from broadsheet.queries import neighbours_sql
from broadsheet.sources.tables import table_path
from broadsheet.workspace import materialize
from tests.helpers import assert_same_rows, run_sql


def make_reader_matrix(
    num_users: int, num_articles: int, reads_per_user: int
) -> np.ndarray:
    """Build a matrix of equally active users over a small catalog, so every article is popular."""
    rng = np.random.default_rng(1)
    popularity = np.arange(1, num_articles + 1) ** -0.3
    matrix = np.zeros((num_users, num_articles), np.float32)
    for row in matrix:
        row[
            rng.choice(
                num_articles,
                reads_per_user,
                replace=False,
                p=popularity / popularity.sum(),
            )
        ] = 1
    return matrix


def run_refinement(spark, matrix: np.ndarray, k: int, **options):
    """Return the refinement result and each user's true recall, treating ties as equivalent."""
    rows, columns = matrix.nonzero()
    read_counts = matrix.sum(axis=1, dtype=float)
    entries = pa.table(
        {"id": rows, "feature": columns, "weight": read_counts[rows] ** -0.5}
    )
    result = refine_neighbours(
        materialize(spark.createDataFrame(entries)), k, **options
    )
    edges = result.nearest.toPandas().sort_values(["src", "rank"])
    assert not edges.duplicated(["src", "dst"]).any()

    recalls = np.zeros(len(matrix))
    overlaps = matrix @ matrix.T
    np.fill_diagonal(overlaps, 0)
    offsets = np.searchsorted(edges.src, np.arange(1, len(matrix)))
    neighbour_lists = zip(
        *(np.split(edges[column].to_numpy(), offsets) for column in ("dst", "score"))
    )
    for user, (neighbour_ids, scores) in enumerate(neighbour_lists):
        cosines = overlaps[user] / np.sqrt(read_counts[user] * read_counts)
        assert (
            np.abs(scores - cosines[neighbour_ids]).max() < 1e-12
            and (np.diff(scores) < 1e-9).all()
        )
        top_k = np.partition(cosines, -k)[-k:]
        num_above = (scores > top_k[0] + 1e-9).sum()
        num_tied = (abs(scores - top_k[0]) < 1e-9).sum()
        recalls[user] = (num_above + min(num_tied, (top_k < top_k[0] + 1e-9).sum())) / k
    return result, recalls


def test_meets_recall_target_with_many_users_and_small_catalog(spark, configure):
    configure({"spark.sql.shuffle.partitions": "13"})
    result, recalls = run_refinement(spark, make_reader_matrix(12_000, 600, 20), 50)
    assert not result.is_exact and recalls.mean() >= 0.9
    assert result.recalls[-1] == pytest.approx(recalls.mean(), abs=0.02)


def test_meets_recall_target_with_duplicate_vectors_and_dense_vector(spark):
    matrix = make_reader_matrix(1500, 100, 8)
    matrix[:500], matrix[-1] = matrix[0], 1
    result, recalls = run_refinement(spark, matrix, 10, recall=0.95, max_entries=50)
    assert not result.is_exact and recalls.mean() >= 0.95 and recalls[-1] == 1


def test_premature_convergence_falls_back_to_exact_search(spark, monkeypatch):
    monkeypatch.setattr(graph_refinement, "MIN_DEGREE", 1)
    monkeypatch.setattr(graph_refinement, "LEAST_PROGRESS", 0.3)
    result, recalls = run_refinement(spark, make_reader_matrix(600, 100, 8), 1)
    assert result.is_exact and result.recalls[-1] < 0.9 and recalls.min() == 1


def test_recommendations_from_refined_neighbours_are_exact_on_small_dataset(
    spark, awkward_site, tmp_path
):
    events_path = table_path(awkward_site, "page_views")
    recommendations = recommend_by_neighbours(
        spark, events_path, str(tmp_path), "user", recall=0.999
    )
    assert_same_rows(
        recommendations, run_sql(awkward_site, neighbours_sql.USER_CF_RECOMMEND)
    )
