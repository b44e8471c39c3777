"""Popularity baseline for evaluating personalized recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from broadsheet.operators.interactions import USER_ITEM_KEY
from broadsheet.operators.joins import skew_safe_join
from broadsheet.operators.ordering import first_per_group, number_rows

POSITIONS_PER_ROW = 4_096


def most_read(interactions: DataFrame, n: int, users: DataFrame) -> DataFrame:
    """Recommend the ``n`` most popular unread articles to each of ``users`` with interactions.

    Ties are broken by lower id. A user who has read m articles needs only the top m + n of the
    popularity ranking, so the cost is linear in the number of interactions.
    """
    popularity_ranking = number_rows(
        interactions.groupBy("doc_id").count(), [desc("count"), "doc_id"], "place"
    ).rows
    return (
        interactions.groupBy("user_id")
        .agg(expr(f"count(*) + {n} AS depth"))
        .join(users, "user_id", "left_semi")
        .selectExpr("*", f"explode(sequence(1L, depth, {POSITIONS_PER_ROW})) AS first")
        .selectExpr(
            "user_id",
            f"explode(sequence(first, least(depth, first + {POSITIONS_PER_ROW - 1}))) AS place",
        )
        .transform(skew_safe_join, popularity_ranking, "place")
        .join(interactions, USER_ITEM_KEY, "left_anti")
        .transform(first_per_group, "user_id", "place", n)
        .selectExpr("user_id", "rank", "doc_id", "double(count) AS score")
    )
