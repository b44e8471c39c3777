"""Queries that train matrix factorization models and score with trained or stored factors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from broadsheet.operators import errors
from broadsheet.operators.factorization import algebra, als, scoring
from broadsheet.operators.factorization.model import (
    FactorModel,
    get_factor_count,
    initialize_model,
)
from broadsheet.operators.interactions import get_distinct_reads, compute_mean_ratings
from broadsheet.operators.joins import union_all
from broadsheet.plans import collaborative, promotion, training, tuning
from broadsheet.queries.holdout import read_holdout
from broadsheet.sources.tables import read_table, table_path
from broadsheet.workspace import materialize, new_scratch_path

BIASED_MODEL_COLUMNS = ("side", "id", "factors", "bias", "global_bias", "cells")


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic initial factors for every user and article in the train split."""
    return initialize_model(read_holdout(spark, data_dir).train).rows


def factor_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized Gram matrix of each stored factor table."""
    model = _load_stored_model(spark, data_dir)
    n_factors = get_factor_count(model.rows)
    return union_all(
        algebra.gram_matrix(factors_df, n_factors, als.PENALTY).selectExpr(
            f"'{side}' AS side", "*"
        )
        for side, factors_df in (("user", model.users), ("item", model.items))
    )


def als_half_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for every user's factors with the stored article factors held fixed."""
    item_factors_df = _load_stored_model(spark, data_dir).items
    n_factors = get_factor_count(item_factors_df)
    contributions = algebra.read_contributions(item_factors_df, n_factors, als.PENALTY)
    return algebra.fold_in_users(
        _load_all_reads(spark, data_dir), contributions, n_factors
    )


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default ALS model (120 factors, 2 iterations) on the train clicks."""
    model_df = training.fit_als(
        spark, table_path(data_dir, "page_views"), new_scratch_path(spark, "als")
    )
    return model_df.drop("bias")


def als_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the stored model for ten ALS iterations on the train clicks."""
    events_path = table_path(data_dir, "page_views")
    factors_path = table_path(data_dir, "article_factors")
    return training.resume_als(
        spark, events_path, factors_path, new_scratch_path(spark, "als")
    ).drop("bias")


def refresh_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, refresh it with the next event batch, and return its recommendations."""
    events_path = table_path(data_dir, "page_views")
    batch_paths = [table_path(data_dir, "event_lines")]
    output_path = new_scratch_path(spark, "als")
    model_path = f"{output_path}/model"
    training.fit_als(
        spark,
        events_path,
        output_path,
        n_factors=40,
        user_reg=0.01,
        item_reg=0.1,
        test_days=0,
    )
    training.refresh_als(spark, events_path, model_path, output_path, batch_paths)
    return collaborative.recommend_by_saved_model(
        spark, events_path, model_path, output_path, batch_paths
    )


def als_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train and test error of a 40-factor ALS model from 1 to 100 iterations."""
    return tuning.trace_als(spark, table_path(data_dir, "page_views"))


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 7 factor counts, 4 regularization values and 8 iteration counts, flagging the best."""
    return tuning.search_als(
        spark, table_path(data_dir, "page_views"), new_scratch_path(spark, "search")
    )


def sgd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with bias terms on the graded ratings using SGD."""
    ratings_path = table_path(data_dir, "article_ratings")
    return training.fit_sgd(spark, ratings_path, new_scratch_path(spark, "sgd")).select(
        *BIASED_MODEL_COLUMNS
    )


def sgd_fit_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the biased model on the ratings with stratified SGD, matching the result of sequential SGD."""
    ratings_path = table_path(data_dir, "article_ratings")
    output_path = new_scratch_path(spark, "sgd")
    return training.fit_sgd(spark, ratings_path, output_path, sequential=True).select(
        *BIASED_MODEL_COLUMNS
    )


def sgd_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the stored model for ten SGD epochs on the graded ratings."""
    return training.resume_sgd(
        spark,
        ratings=table_path(data_dir, "article_ratings"),
        user_factors=table_path(data_dir, "user_factors"),
        article_factors=table_path(data_dir, "article_factors"),
        output=new_scratch_path(spark, "sgd"),
    ).select(*BIASED_MODEL_COLUMNS)


def sgd_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train and holdout error of the biased model from 1 to 10 epochs."""
    return training.trace_sgd(spark, table_path(data_dir, "article_ratings"))


def sgd_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 7 factor counts, 4 regularization values, 3 learning rates and 5 epoch counts, flagging the best."""
    ratings_path = table_path(data_dir, "article_ratings")
    return tuning.search_sgd(spark, ratings_path, new_scratch_path(spark, "search"))


def sgd_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unread articles per returning user with the biased model trained on clicks."""
    events_path = table_path(data_dir, "page_views")
    return training.recommend_by_sgd(spark, events_path, new_scratch_path(spark, "sgd"))


def mf_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unread articles per returning user with the default model, including title and URL."""
    events_path = table_path(data_dir, "page_views")
    return collaborative.recommend_by_factors(
        spark, events_path, new_scratch_path(spark, "lists")
    )


def mf_tuned_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 unread articles per returning user with the best model from the grid search."""
    events_path = table_path(data_dir, "page_views")
    return tuning.recommend_by_tuned_factors(
        spark, events_path, new_scratch_path(spark, "search")
    )


def promote_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new 40-factor model with the stored one on the 30 days to 26 March and report the winner."""
    return promotion.promote_factor_model(
        spark,
        events=table_path(data_dir, "page_views"),
        user_factors=table_path(data_dir, "user_factors"),
        article_factors=table_path(data_dir, "article_factors"),
        output=new_scratch_path(spark, "promotion"),
        last_day="2017-03-26",
    )


def mf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default model's mean recall, error and F1 over returning users."""
    holdout = read_holdout(spark, data_dir)
    model = als.fit_als(holdout.train)
    return scoring.training_report(model, holdout.train, holdout.returning_users)


def mf_predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rated user-article pair with the stored model, with and without bias terms."""
    ratings_df = materialize(
        compute_mean_ratings(read_table(spark, data_dir, "article_ratings"))
    )
    (global_mean,) = ratings_df.agg(avg("rating")).first()
    model = replace(_load_stored_model(spark, data_dir), global_bias=global_mean)
    return model.predict(
        ratings_df.withColumn("global_bias", lit(global_mean).cast("double"))
    ).selectExpr(
        "* EXCEPT (score, biased_score)",
        "score AS plain_score",
        "biased_score",
        "score IS NULL AS is_cold",
    )


def mf_predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's audience across all users in the stored model."""
    return scoring.predicted_audience(_load_stored_model(spark, data_dir))


def predicted_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served recommendations that the stored model predicts will be read, with scores."""
    served_df = read_table(spark, data_dir, "served_lists")
    return scoring.predicted_reads(_load_stored_model(spark, data_dir), served_df)


def top_n_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unread articles for each user in the stored model."""
    return collaborative.recommend_by_stored_factors(
        spark,
        events=table_path(data_dir, "page_views"),
        user_factors=table_path(data_dir, "user_factors"),
        article_factors=table_path(data_dir, "article_factors"),
        output=new_scratch_path(spark, "lists"),
    )


def approx_top_n_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top 20 unread articles per user in the stored model using shared candidate sets."""
    model = _load_stored_model(spark, data_dir)
    recommendations_df = scoring.recommend_approximately(
        model, materialize(_load_all_reads(spark, data_dir))
    )
    return recommendations_df.select("user_id", "doc_id", "rank", "score")


def masked_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's MSE on observed reads for the train and test splits."""
    predictions_df = _load_stored_model(spark, data_dir).predict(
        read_holdout(spark, data_dir).reads
    )
    return errors.masked_mse(predictions_df, "split")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored model's binary predictions against each user's test reads."""
    test_df = read_holdout(spark, data_dir).test
    return scoring.threshold_metrics(_load_stored_model(spark, data_dir), test_df)


def _load_stored_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel.of(
        read_table(spark, data_dir, "user_factors"),
        read_table(spark, data_dir, "article_factors"),
    )


def _load_all_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_reads(read_table(spark, data_dir, "page_views"))
