"""Queries for neighbourhood-based collaborative filtering on the train split."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import errors
from broadsheet.operators.neighbourhood import Kind, Neighbourhood
from broadsheet.plans import collaborative
from broadsheet.queries.holdout import read_holdout
from broadsheet.sources.tables import table_path
from broadsheet.workspace import new_scratch_path

MIN_USER_COSINE = 0.2
# Estimates can be too high or too low, so the threshold is set slightly below the 0.3 target.
MIN_ESTIMATED_COSINE = 0.25
SWEPT_NEIGHBOUR_COUNTS = [5, 10, 20, 50]


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs with a cosine similarity of at least 0.2."""
    pairs_df = _build_model(spark, data_dir).similar_pairs("user", MIN_USER_COSINE)
    return pairs_df.selectExpr(
        "user_id AS user_a",
        "neighbour_id AS user_b",
        "shared AS shared_articles",
        "cosine",
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every article pair with at least one user in common."""
    pairs_df = _build_model(spark, data_dir).similar_pairs("item")
    return pairs_df.selectExpr(
        "doc_id AS doc_a", "neighbour_id AS doc_b", "shared AS shared_users", "cosine"
    )


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs with high user overlap and their estimated cosine similarity."""
    pairs_df = _build_model(spark, data_dir).estimate_similar_pairs(
        "item", MIN_ESTIMATED_COSINE
    )
    return pairs_df.selectExpr(
        "doc_id AS doc_a", "neighbour_id AS doc_b", "cosine AS estimate"
    )


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 50 nearest neighbours, including the self-match."""
    neighbours_df = _build_model(spark, data_dir).neighbours("user")
    return neighbours_df.select("user_id", "rank", "neighbour_id", "cosine")


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's 50 nearest neighbours by user overlap, including the self-match."""
    neighbours_df = _build_model(spark, data_dir).neighbours("item")
    return neighbours_df.select("doc_id", "rank", "neighbour_id", "cosine")


def approx_user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's 50 nearest other users, at a cost linear in the number of reads."""
    neighbours_df = _build_model(spark, data_dir).approximate_neighbours("user")
    return neighbours_df.select("user_id", "neighbour_id", "rank", "cosine")


def refined_user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 50 nearest other users with at least 90% recall, using graph refinement."""
    events_path = table_path(data_dir, "page_views")
    return collaborative.refine_neighbours(
        spark, events_path, new_scratch_path(spark, "neighbours")
    )


def predict_user_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test reads using the similarity-weighted reads of all users."""
    return _predict_full(spark, data_dir, "user")


def predict_item_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test reads using the article's similarity to every article in the user's history."""
    return _predict_full(spark, data_dir, "item")


def predict_user_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test reads using the user's 50 nearest neighbours."""
    return _predict_top_k(spark, data_dir, "user")


def predict_item_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test reads by which of the article's 50 nearest neighbours are in the user's history."""
    return _predict_top_k(spark, data_dir, "item")


def user_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unread articles per user with user-based collaborative filtering."""
    events_path = table_path(data_dir, "page_views")
    return collaborative.recommend_by_neighbours(
        spark, events_path, new_scratch_path(spark, "lists"), "user"
    )


def item_cf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unread articles per user with item-based collaborative filtering."""
    events_path = table_path(data_dir, "page_views")
    return collaborative.recommend_by_neighbours(
        spark, events_path, new_scratch_path(spark, "lists"), "item"
    )


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unread articles per user, weighting item-based CF and content scores equally."""
    return collaborative.recommend_hybrid(
        spark,
        events=table_path(data_dir, "page_views"),
        metadata=table_path(data_dir, "article_meta"),
        output=new_scratch_path(spark, "lists"),
        stop_words=table_path(data_dir, "stop_words"),
    )


def cf_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of the four neighbourhood predictors."""
    holdout = read_holdout(spark, data_dir)
    return errors.compare_predictors(Neighbourhood(holdout.train), holdout.test)


def neighbour_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error and coverage of both top-k predictors for each neighbourhood size."""
    holdout = read_holdout(spark, data_dir)
    model = Neighbourhood(holdout.train)
    return errors.sweep_neighbour_counts(model, holdout.test, SWEPT_NEIGHBOUR_COUNTS)


def _build_model(spark: SparkSession, data_dir: str) -> Neighbourhood:
    return Neighbourhood(read_holdout(spark, data_dir).train)


def _predict_full(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    holdout = read_holdout(spark, data_dir)
    scores_df = Neighbourhood(holdout.train).predict_full(holdout.test, [kind])
    return scores_df.selectExpr("user_id", "doc_id", f"{kind}_score AS score")


def _predict_top_k(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    holdout = read_holdout(spark, data_dir)
    return Neighbourhood(holdout.train).predict_top_k(kind, holdout.test).drop("k")
