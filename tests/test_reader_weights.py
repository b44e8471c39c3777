"""Tests for size-based partitioning of per-user TF-IDF weights, using synthetic text."""

from broadsheet.operators import joins, tfidf
from tests.helpers import assert_same_rows


def site(spark):
    id_exprs = "string(id DIV 10) AS user_id", "string(id % 53) AS doc_id"
    events_df = spark.range(2_000).selectExpr(
        *id_exprs, "id AS event_id", "id AS event_time"
    )
    text_expr = "concat('news topic', id % 3, ' place', id % 7) AS text"
    return events_df, spark.range(53).selectExpr("string(id) AS doc_id", text_expr)


def test_partition_count_scales_with_term_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 1_000)
    weights_df = tfidf.compute_user_tfidf(*site(spark)).selectExpr(
        "spark_partition_id() AS task", "weight"
    )
    partition_sizes = weights_df.toPandas().groupby("task").size()
    assert partition_sizes.sum() == 10_000 and partition_sizes.max() < 1_000


def test_similar_articles_match_for_regular_and_heavy_user_paths(spark, monkeypatch):
    single_task_result = tfidf.find_similar_to_last_read(*site(spark), 3).toArrow()
    monkeypatch.setattr(tfidf, "MAX_ARTICLES_IN_ONE_TASK", 1)
    assert len(single_task_result) == 600
    assert_same_rows(
        tfidf.find_similar_to_last_read(*site(spark), 3), single_task_result
    )
