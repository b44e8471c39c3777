"""Tests that terms unique to one article are collapsed for similarity search, on synthetic text."""

from broadsheet.operators import content, tfidf
from broadsheet.operators.sparse_join import SparseJoin
from tests.helpers import assert_same_rows, collect_sorted_rows


def corpus(spark):
    text_expr = (
        "concat('topic', id % 3, ' own', id, ' word', id, ' place', id % 7) AS text"
    )
    return spark.range(40).selectExpr("string(id) AS doc_id", text_expr)


def test_unshared_terms_collapse_to_one_entry_without_changing_neighbours(
    spark, monkeypatch
):
    target_row_counts = []

    def sparse_join_spy(sources, targets, *args):
        target_row_counts.append(targets.count())
        return SparseJoin(sources, targets, *args)

    monkeypatch.setattr(content, "SparseJoin", sparse_join_spy)
    neighbours_df = content.ContentIndex(corpus(spark)).neighbours()
    full_vectors_df = tfidf.compute_tfidf(corpus(spark)).selectExpr(
        "doc_id AS id", "term AS feature", "weight"
    )
    assert (target_row_counts, full_vectors_df.count()) == ([3 * 40], 7 * 40)
    select_exprs = "src AS doc_id", "rank", "dst AS neighbour_id", "score AS cosine"
    expected_df = (
        SparseJoin(full_vectors_df, full_vectors_df).top(5).selectExpr(*select_exprs)
    )
    assert_same_rows(neighbours_df.select(expected_df.columns), expected_df.toArrow())


def test_new_document_matches_article_on_unshared_term(spark):
    new_doc_df = spark.sql("SELECT 'new' AS doc_id, 'own7' AS text")
    neighbours_df = content.ContentIndex(corpus(spark)).neighbours_of_new(new_doc_df)
    assert collect_sorted_rows(neighbours_df, "neighbour_id") == [("7",)]
