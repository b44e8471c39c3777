"""Ranking of recommendation lists and their evaluation against user clicks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from broadsheet.functions.scores import harmonic_mean
from broadsheet.functions.sql import exprs
from broadsheet.operators.interactions import USER_ITEM_KEY, build_interactions
from broadsheet.operators.joins import union_all, fill_missing_groups
from broadsheet.operators.ordering import with_rank

SERVED_LIST_KEY = ["user_id", "recommender"]


def deduplicate_list_entries(served: DataFrame) -> DataFrame:
    """Deduplicate the articles in each served list, keeping the entry with the lowest slot."""
    return served.groupBy(*SERVED_LIST_KEY, "doc_id").agg(
        *exprs(
            "min(slot) AS slot",
            "min_by(score, slot) AS score",
            "min_by(served_time, slot) AS served_time",
        )
    )


def rank_list_entries(served: DataFrame) -> DataFrame:
    """Deduplicate each served list and add a consecutive ``rank`` in slot order."""
    return with_rank(
        deduplicate_list_entries(served), ", ".join(SERVED_LIST_KEY), "slot"
    )


def get_unseen_entries(served: DataFrame, events: DataFrame) -> DataFrame:
    """Return the entries the user had not clicked before they were served, ranked by score."""
    return (
        flag_hits(deduplicate_list_entries(served), events)
        .filter("NOT hit OR first_time >= served_time")
        .transform(
            with_rank,
            ", ".join(SERVED_LIST_KEY),
            "nanvl(score, NULL) DESC NULLS LAST, slot",
        )
    )


def flag_hits(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``hit`` (whether the user ever clicked the article) and the click's ``first_time``."""
    first_clicks = build_interactions(events).select(*USER_ITEM_KEY, "first_time")
    return recommendations.join(first_clicks, USER_ITEM_KEY, "left").selectExpr(
        "*", "first_time IS NOT NULL AS hit"
    )


def compute_list_metrics(
    recommendations: DataFrame,
    history: DataFrame,
    list_key: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Compute each list's click-through rate, miss rate and recall against the user's history.

    ``recall`` divides hits by the number of history rows, including repeat clicks, while
    ``distinct_recall`` divides by the number of distinct articles. Lists must not contain
    duplicate articles.
    """
    click_counts = (
        history.filter("doc_id IS NOT NULL")
        .groupBy(*USER_ITEM_KEY)
        .agg(expr("count(*) AS visits"))
    )
    user_totals = click_counts.groupBy("user_id").agg(
        *exprs("sum(visits) AS history_rows", "count(*) AS history_articles")
    )
    return (
        recommendations.join(click_counts, USER_ITEM_KEY, "left")
        .groupBy(*list_key)
        .agg(*exprs("count(*) AS listed", "count(visits) AS hits"))
        .join(user_totals, "user_id", "left")
        .selectExpr(
            *list_key,
            "coalesce(history_rows, 0) AS history_rows",
            "listed",
            "hits",
            "hits / listed AS ctr",
            "(listed - hits) / listed AS miss_rate",
            "hits / history_rows AS recall",
            "hits / history_articles AS distinct_recall",
        )
    )


def average_list_metrics(metrics: DataFrame) -> DataFrame:
    """Macro-average the ``compute_list_metrics`` output and add the F1 of mean recall and CTR."""
    return metrics.agg(
        *exprs(
            "count(*) AS users",
            "avg(miss_rate) AS mean_miss_rate",
            "avg(recall) AS mean_recall",
            "avg(ctr) AS mean_ctr",
        )
    ).withColumn("f1", harmonic_mean("mean_recall", "mean_ctr"))


def compute_reciprocal_hit_rank(flagged_entries: DataFrame) -> DataFrame:
    """Compute the hit rate and average reciprocal hit rank (ARHR) of each recommender."""
    return (
        _count_hits_per_list(flagged_entries, SERVED_LIST_KEY)
        .groupBy("recommender")
        .agg(
            *exprs(
                "count(*) AS users",
                "sum(hits) AS hits",
                "count_if(hits > 0) / count(*) AS hit_rate",
                "avg(reciprocal_ranks) AS arhr",
            )
        )
    )


def compare_recommenders(
    lists_by_method: Mapping[str, DataFrame], ground_truth: DataFrame, users: DataFrame
) -> DataFrame:
    """Evaluate each method's ranked lists on the same ``users`` against ``ground_truth``.

    ``ground_truth`` holds distinct user-article pairs. A user for whom a method has no list
    counts as having zero hits.
    """
    flagged_entries = union_all(
        df.select(lit(method).alias("method"), *USER_ITEM_KEY, "rank")
        for method, df in lists_by_method.items()
    ).join(
        ground_truth.selectExpr(*USER_ITEM_KEY, "true AS hit"), USER_ITEM_KEY, "left"
    )
    report = (
        users.join(
            ground_truth.groupBy("user_id").agg(expr("count(*) AS reads")), "user_id"
        )
        .withColumn("method", explode(lit(list(lists_by_method))))
        .join(
            _count_hits_per_list(flagged_entries, ["method", "user_id"]),
            ["method", "user_id"],
            "left",
        )
        .fillna(0, ["listed", "hits", "reciprocal_ranks"])
        .groupBy("method")
        .agg(
            *exprs(
                "count(*) AS users",
                "sum(listed) AS recommendations",
                "sum(hits) AS hits",
                "try_divide(sum(hits), sum(listed)) AS ctr",
                "avg(hits / reads) AS mean_recall",
                "count_if(hits > 0) / count(*) AS hit_rate",
                "avg(reciprocal_ranks) AS arhr",
            )
        )
    )
    return fill_missing_groups(
        report, {"method": list(lists_by_method)}, ["users", "recommendations", "hits"]
    )


def _count_hits_per_list(
    flagged_entries: DataFrame, list_key: Sequence[str]
) -> DataFrame:
    return flagged_entries.groupBy(*list_key).agg(
        *exprs(
            "count(*) AS listed",
            "count_if(hit) AS hits",
            "sum(IF(hit, 1 / rank, 0)) AS reciprocal_ranks",
        )
    )
