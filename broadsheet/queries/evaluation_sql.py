"""Reference SQL for the queries that evaluate served recommendations."""

_FLAGGED_CTES = """
entries AS (
    FROM served_lists
    QUALIFY row_number() OVER (PARTITION BY user_id, recommender, doc_id ORDER BY slot) = 1
),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, recommender ORDER BY slot)::INT AS rank,
        first_time IS NOT NULL AS hit
    FROM entries LEFT JOIN (
        SELECT user_id, doc_id, min(event_time) AS first_time FROM page_views GROUP BY ALL
    ) USING (user_id, doc_id)
)"""

UNSEEN_CANDIDATES = f"""
WITH {_FLAGGED_CTES}
SELECT user_id, recommender, row_number() OVER (
        PARTITION BY user_id, recommender
        ORDER BY IF(isnan(score), NULL, score) DESC NULLS LAST, slot
    )::INT AS rank, doc_id, slot, score
FROM flagged WHERE (first_time < served_time) IS NOT TRUE"""

FLAG_HITS = f"""
WITH {_FLAGGED_CTES} SELECT user_id, recommender, doc_id, rank, hit, first_time FROM flagged"""

LIST_METRICS = f"""
WITH {_FLAGGED_CTES},
histories AS (
    SELECT user_id, count(*) AS visits, count(DISTINCT doc_id) AS articles
    FROM page_views WHERE doc_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, recommender, count(*) AS listed, count(first_time) AS hits, hits / listed AS ctr,
    (listed - hits) / listed AS miss_rate, hits / max(visits) AS recall,
    hits / max(articles) AS distinct_recall
FROM flagged LEFT JOIN histories USING (user_id) GROUP BY user_id, recommender"""

ARHR = f"""
WITH {_FLAGGED_CTES}
SELECT recommender, count(DISTINCT user_id) AS users, count(first_time) AS hits,
    count(DISTINCT user_id) FILTER (hit) / users AS hit_rate,
    sum(IF(hit, 1 / rank, 0)) / users AS arhr
FROM flagged GROUP BY recommender"""
