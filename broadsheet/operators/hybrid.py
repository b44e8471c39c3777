"""Blend collaborative and content-based candidates into one ranked list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from broadsheet.functions.sql import exprs
from broadsheet.operators.content import ContentIndex, select_seed_events
from broadsheet.operators.interactions import USER_ITEM_KEY
from broadsheet.operators.joins import (
    prefilter_by_keys,
    skew_safe_join,
    split_by_key_match,
)
from broadsheet.operators.neighbourhood import DEFAULT_LIST_LENGTH
from broadsheet.operators.ordering import best_per_user
from broadsheet.workspace import materialize

# Users with at most this many candidates are blended within a single task.
MAX_CANDIDATES_IN_ONE_TASK = 10_000
_SCORE_KINDS = ("cf", "content")


def generate_content_candidates(
    events: DataFrame, reads: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Find articles similar to each user's latest articles in ``corpus``, excluding ``reads``.

    The ``score`` is the maximum cosine similarity to any of these seed articles.
    """
    corpus_events, _ = split_by_key_match(events, corpus.select("doc_id"), "doc_id")
    seeds = materialize(
        select_seed_events(corpus_events).select(*USER_ITEM_KEY).distinct()
    )
    candidates = skew_safe_join(
        seeds, ContentIndex(corpus).neighbours(of=seeds, pad=False), "doc_id"
    )
    candidates = materialize(
        candidates.selectExpr("user_id", "neighbour_id AS doc_id", "cosine")
    )
    prefiltered_reads, _ = prefilter_by_keys(reads, candidates, USER_ITEM_KEY)
    return (
        candidates.groupBy(*USER_ITEM_KEY)
        .agg(expr("max(cosine) AS score"))
        .join(prefiltered_reads, USER_ITEM_KEY, "left_anti")
    )


def blend_candidates(
    collaborative: DataFrame,
    content: DataFrame,
    n: int = DEFAULT_LIST_LENGTH,
    cf_weight: float = 0.5,
) -> DataFrame:
    """Return each user's top ``n`` candidates by a weighted mean of the two recommenders' scores.

    The scores have different scales, so each is first normalized by its per-user maximum. An
    article missing from one recommender's candidates scores 0 for that recommender.
    """
    candidates = materialize(
        collaborative.selectExpr(*USER_ITEM_KEY, "score AS cf", "0D AS content").union(
            content.selectExpr(*USER_ITEM_KEY, "0D", "score")
        )
    )
    # Tied seeds make the candidates per user unbounded, so avoid a window for skewed users.
    is_skewed = f"count > {MAX_CANDIDATES_IN_ONE_TASK} OR user_id IS NULL"
    skewed_users = materialize(candidates.groupBy("user_id").count().filter(is_skewed))
    if skewed_users.isEmpty():
        return _blend_in_place(candidates, n, cf_weight)
    skewed_df, regular_df = prefilter_by_keys(candidates, skewed_users, ["user_id"])
    skewed_df = materialize(_deduplicate_candidates(skewed_df))
    max_scores = skewed_df.groupBy("user_id").agg(
        *(F.max(kind).alias(f"top_{kind}") for kind in _SCORE_KINDS)
    )
    skewed_top_n = _top_n_blended(
        skew_safe_join(skewed_df, max_scores, "user_id", "left"), n, cf_weight
    )
    return skewed_top_n.union(_blend_in_place(regular_df, n, cf_weight))


def _blend_in_place(proposed: DataFrame, n: int, cf_weight: float) -> DataFrame:
    """Deduplicate, normalize and rank candidates with a single shuffle by user."""
    max_score_exprs = (
        f"max({kind}) OVER (PARTITION BY user_id) AS top_{kind}"
        for kind in _SCORE_KINDS
    )
    candidates = _deduplicate_candidates(proposed.repartition("user_id"))
    return _top_n_blended(candidates.selectExpr("*", *max_score_exprs), n, cf_weight)


def _deduplicate_candidates(proposed: DataFrame) -> DataFrame:
    return proposed.groupBy(*USER_ITEM_KEY).agg(
        *exprs("max(cf) AS cf", "max(content) AS content")
    )


def _top_n_blended(candidates: DataFrame, n: int, cf_weight: float) -> DataFrame:
    normalized_exprs = (
        f"coalesce(try_divide({kind}, top_{kind}), 0) AS {kind}_score"
        for kind in _SCORE_KINDS
    )
    return (
        candidates.selectExpr(*USER_ITEM_KEY, *normalized_exprs)
        .selectExpr(
            "*", f"{cf_weight}D * cf_score + {1 - cf_weight}D * content_score AS score"
        )
        .transform(best_per_user, n)
        .select("user_id", "rank", "doc_id", "score", "cf_score", "content_score")
    )
