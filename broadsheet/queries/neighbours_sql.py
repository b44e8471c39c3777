"""Reference SQL for the neighbourhood queries."""

from broadsheet.queries.steps_sql import (
    CORPUS_CTES,
    HOLDOUT_CTES,
    top_20_subquery,
    neighbour_scores_subquery,
    neighbourhood_ctes,
    similar,
)

_COSINE_CTES = (
    f"{HOLDOUT_CTES}, {neighbourhood_ctes('user')}, {neighbourhood_ctes('item')}"
)


def _predictions_sql(kind: str, k: int | None, label_columns: str = "") -> str:
    return f"""
SELECT {label_columns} user_id, doc_id, coalesce(score, 0) AS score
FROM warm LEFT JOIN {neighbour_scores_subquery(kind, k)} USING (user_id, doc_id)"""


def _recommendations_sql(kind: str) -> str:
    return top_20_subquery(
        f"{neighbour_scores_subquery(kind, 50)} ANTI JOIN train USING (user_id, doc_id)"
    )


USER_SIMILARITY = f"""
WITH {_COSINE_CTES}
SELECT user_id AS user_a, neighbour_id AS user_b, shared AS shared_articles, cosine
FROM user_cosines WHERE user_id < neighbour_id AND round(cosine, 9) >= 0.2"""

ITEM_SIMILARITY = f"""
WITH {_COSINE_CTES}
SELECT doc_id AS doc_a, neighbour_id AS doc_b, shared AS shared_users, cosine
FROM item_cosines WHERE doc_id < neighbour_id"""

USER_NEIGHBOURS = f"""
WITH {_COSINE_CTES} SELECT user_id, rank, neighbour_id, cosine FROM user_cosines WHERE rank <= 50"""

ITEM_NEIGHBOURS = f"""
WITH {_COSINE_CTES} SELECT doc_id, rank, neighbour_id, cosine FROM item_cosines WHERE rank <= 50"""

PREDICT_USER_FULL = f"WITH {_COSINE_CTES} {_predictions_sql('user', None)}"

PREDICT_ITEM_FULL = f"WITH {_COSINE_CTES} {_predictions_sql('item', None)}"

PREDICT_USER_TOPK = f"WITH {_COSINE_CTES} {_predictions_sql('user', 50)}"

PREDICT_ITEM_TOPK = f"WITH {_COSINE_CTES} {_predictions_sql('item', 50)}"

USER_CF_RECOMMEND = f"WITH {_COSINE_CTES} SELECT * FROM {_recommendations_sql('user')}"

ITEM_CF_RECOMMEND = f"WITH {_COSINE_CTES} SELECT * FROM {_recommendations_sql('item')}"

HYBRID_RECOMMEND = f"""
WITH {_COSINE_CTES}, {CORPUS_CTES}, {similar("corpus")},
by_readers AS (
    SELECT user_id, doc_id, score / max(score) OVER (PARTITION BY user_id) AS cf
    FROM {_recommendations_sql("item")}
),
seeds AS (
    FROM split_log SEMI JOIN corpus USING (doc_id) WHERE split = 'train'
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY event_time DESC) <= 3
),
by_wording AS (
    SELECT user_id, doc_id, score / max(score) OVER (PARTITION BY user_id) AS content
    FROM (
        SELECT user_id, neighbour_id AS doc_id, max(cosine) AS score
        FROM seeds JOIN closest USING (doc_id) WHERE rank <= 5 AND cosine > 0 GROUP BY ALL
    ) ANTI JOIN train USING (user_id, doc_id)
),
blended AS (
    SELECT user_id, doc_id, (coalesce(cf, 0) + coalesce(content, 0)) / 2 AS score,
        coalesce(cf, 0) AS cf_score, coalesce(content, 0) AS content_score
    FROM by_readers FULL JOIN by_wording USING (user_id, doc_id)
)
SELECT * FROM {top_20_subquery("blended")}"""

CF_COMPARISON = f"""
WITH {_COSINE_CTES},
scores AS (
    {_predictions_sql("user", None, "'user_full' AS method,")} UNION ALL
    {_predictions_sql("user", 50, "'user_topk',")} UNION ALL
    {_predictions_sql("item", None, "'item_full',")} UNION ALL
    {_predictions_sql("item", 50, "'item_topk',")}
)
SELECT method, count(score) AS warm_pairs, count(user_id) - count(score) AS cold_pairs,
    avg((1 - score) ** 2) AS mse,
    avg((1 - coalesce(score, 0)) ** 2) FILTER (user_id IS NOT NULL) AS mse_cold_as_zero
FROM (VALUES ('user_full'), ('user_topk'), ('item_full'), ('item_topk')) methods(method)
LEFT JOIN test ON true LEFT JOIN scores USING (method, user_id, doc_id) GROUP BY method"""

_SWEEP_PARAMS = [(kind, k) for kind in ("user", "item") for k in (5, 10, 20, 50)]

NEIGHBOUR_COUNT_SWEEP = f"""
WITH {_COSINE_CTES},
scores(kind, k) AS (
    {" UNION ALL ".join(_predictions_sql(kind, k, f"'{kind}', {k},") for kind, k in _SWEEP_PARAMS)}
)
SELECT kind, k, count(score) AS warm_pairs, count(*) FILTER (score > 0) AS covered_pairs,
    avg((1 - score) ** 2) AS mse
FROM (VALUES {", ".join(map(str, _SWEEP_PARAMS))}) swept(kind, k)
LEFT JOIN scores USING (kind, k) GROUP BY ALL"""
