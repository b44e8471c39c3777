"""Reference SQL for the final output of each streaming job, computed over the full tables."""

from broadsheet.queries.steps_sql import (
    CORPUS_CTES,
    EVENT_LINE_CTES,
    LOG_CTE,
    top_20_subquery,
    content_lists,
    neighbour_scores_subquery,
    neighbourhood_ctes,
    similar,
)

STREAM_EVENT_FILES = f"""
WITH {EVENT_LINE_CTES}
SELECT * EXCLUDE (file_name, line_no), file_name, line_no,
    count(*) OVER (PARTITION BY event_id) AS deliveries
FROM loaded
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name DESC, line_no DESC) = 1"""

STREAM_ENRICH_EVENTS = f"""
WITH {CORPUS_CTES}
SELECT DISTINCT event_id, user_id, doc_id, event_time, p.title, url, active_time,
    struct_pack(c.keywords, c.title, c.createtime) AS document, words
FROM page_views p JOIN corpus c USING (doc_id)"""

STREAM_INTERACTIONS = """
SELECT user_id, doc_id, 1::DOUBLE AS rating, min(event_time) AS first_time,
    max(event_time) AS last_time
FROM page_views WHERE doc_id IS NOT NULL GROUP BY user_id, doc_id"""

STREAM_DAILY_STATS = f"""
WITH {LOG_CTE}
SELECT local_date, count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (doc_id IS NOT NULL) AS article_events,
    count(DISTINCT user_id) AS users, count(DISTINCT doc_id) AS articles
FROM log GROUP BY local_date"""

STREAM_LIST_CTR = """
WITH impressions AS (
    SELECT DISTINCT user_id, recommender, doc_id, served_time, EXISTS (
        FROM page_views p WHERE p.user_id = s.user_id AND p.doc_id = s.doc_id
            AND p.event_time BETWEEN s.served_time AND s.served_time + 86400
    ) AS is_clicked
    FROM served_lists s
)
SELECT recommender, timezone('Europe/Oslo', to_timestamp(served_time))::DATE AS local_date,
    count(*) AS impressions, count(*) FILTER (is_clicked) AS clicked, clicked / count(*) AS ctr
FROM impressions GROUP BY 1, 2"""

STREAM_CONTENT_RECOMMEND = f"""
WITH {CORPUS_CTES}, {similar("corpus")},
visits AS (SELECT DISTINCT * FROM page_views SEMI JOIN corpus USING (doc_id)),
{content_lists("visits")}
SELECT * EXCLUDE (cosine) FROM content_lists"""

STREAM_ITEM_NEIGHBOURS = f"""
WITH reads AS (SELECT DISTINCT user_id, doc_id FROM page_views WHERE doc_id IS NOT NULL),
{neighbourhood_ctes("item", "reads")}
SELECT doc_id, rank, neighbour_id, shared AS shared_users, cosine
FROM item_cosines WHERE rank <= 50"""

SERVE_STREAMED_NEIGHBOURS = f"""
WITH train AS (SELECT DISTINCT user_id, doc_id FROM page_views WHERE doc_id IS NOT NULL),
{neighbourhood_ctes("item")},
unread AS (FROM {neighbour_scores_subquery("item", 50)} ANTI JOIN train USING (user_id, doc_id))
SELECT * FROM {top_20_subquery("unread SEMI JOIN served_lists USING (user_id)")}"""
