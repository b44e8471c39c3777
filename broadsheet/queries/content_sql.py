"""Reference SQL for the content-based queries."""

from broadsheet.queries.factors_sql import TOP_N_UNSEEN
from broadsheet.queries.ingestion_sql import (
    MERGE_EVENT_DELIVERY,
    UPSERT_ARTICLE_METADATA,
)
from broadsheet.queries.steps_sql import (
    ARTICLE_FILE_CTES,
    CORPUS_CTES,
    EVENT_LINE_CTES,
    METADATA_CTE,
    nearest_articles_ctes,
    content_lists,
    latest,
    prepared,
    similar,
    term_counts_cte,
    vocabulary,
    words,
)
from broadsheet.queries.wording_sql import SIMILAR_ARTICLES

_PREPARED_CTES = f"{CORPUS_CTES}, {prepared('page_views')}"

_CONTENT_LIST_CTES = f"""
read_corpus AS (SELECT * FROM corpus SEMI JOIN history USING (doc_id)),
{similar("read_corpus")}, {content_lists("history")}"""

_METRICS_CTES = f"""{_PREPARED_CTES}, {_CONTENT_LIST_CTES},
metrics AS (
    SELECT user_id, history_rows, count(*) AS listed, count(h.doc_id) AS hits,
        hits / listed AS ctr, (listed - hits) / listed AS miss_rate, hits / history_rows AS recall
    FROM content_lists
    JOIN (SELECT user_id, count(*) AS history_rows FROM history GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT DISTINCT user_id, doc_id FROM history) h USING (user_id, doc_id)
    GROUP BY user_id, history_rows
)"""

SEED_ITEMS = """
SELECT criterion, user_id, event_id, doc_id, value,
    rank() OVER (PARTITION BY criterion, user_id ORDER BY value DESC)::INT AS rank
FROM (
    SELECT *, unnest(['event_time', 'active_time']) AS criterion,
        unnest([event_time::DOUBLE, active_time]) AS value
    FROM page_views
) WHERE doc_id IS NOT NULL AND NOT isnan(value) QUALIFY rank <= 3"""

ARTICLE_CATALOG = f"""
WITH {_PREPARED_CTES}
SELECT doc_id, history.title, event_time AS first_time, text AS words_text
FROM history JOIN corpus USING (doc_id)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq) = 1"""

CONTENT_RECOMMEND = (
    f"WITH {_PREPARED_CTES}, {_CONTENT_LIST_CTES} SELECT * FROM content_lists"
)

CONTENT_REPORT = f"""
WITH {_METRICS_CTES}
SELECT count(*) AS users, avg(miss_rate) AS mean_miss_rate, avg(recall) AS mean_recall,
    avg(ctr) AS mean_ctr, 2 * mean_recall * mean_ctr / nullif(mean_recall + mean_ctr, 0) AS f1
FROM metrics"""

CONTENT_SAMPLE_METRICS = (
    f"WITH {_METRICS_CTES} SELECT * FROM metrics ORDER BY user_id LIMIT 10"
)

CONTENT_HOLDOUT_SWEEP = f"""
WITH {_PREPARED_CTES}, {_CONTENT_LIST_CTES},
settings AS (
    FROM (VALUES ('event_time'), ('active_time')) a(criterion),
        (VALUES (1), (3), (5)) b(n_seeds), (VALUES (5), (10)) c(n_neighbours)
),
seeds AS (
    SELECT settings.*, user_id, doc_id,
        IF(criterion = 'event_time', event_time, active_time) AS value
    FROM settings, history WHERE NOT isnan(value)
    QUALIFY n_seeds >= rank() OVER (
        PARTITION BY criterion, n_seeds, n_neighbours, user_id ORDER BY value DESC
    )
),
later AS (SELECT user_id, doc_id FROM prepared WHERE split = 'test'),
judged AS (
    SELECT criterion, n_seeds, n_neighbours, user_id, count(h.doc_id) / count(*) AS ctr,
        count(h.doc_id) / max(test_rows) AS recall
    FROM (
        SELECT DISTINCT criterion, n_seeds, n_neighbours, user_id, neighbour_id AS doc_id
        FROM seeds JOIN closest USING (doc_id) WHERE rank <= n_neighbours
    )
    JOIN (SELECT user_id, count(*) AS test_rows FROM later GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT DISTINCT * FROM later) h USING (user_id, doc_id)
    GROUP BY ALL
)
SELECT criterion, n_seeds, n_neighbours, count(user_id) AS users, avg(ctr) AS mean_ctr,
    avg(recall) AS mean_recall, 2 * mean_recall * mean_ctr / nullif(mean_recall + mean_ctr, 0) AS f1
FROM settings LEFT JOIN judged USING (criterion, n_seeds, n_neighbours) GROUP BY 1, 2, 3"""

RAW_FILES_TO_RECOMMENDATIONS = f"""
WITH {ARTICLE_FILE_CTES}, {EVENT_LINE_CTES}, {latest("metadata", "exported")},
{words("corpus", "metadata")}, {prepared("loaded", "event_time, event_id, file_name, line_no")},
{_CONTENT_LIST_CTES}
SELECT * FROM content_lists"""

REQUESTED_LISTS = f"""
WITH {EVENT_LINE_CTES}, {METADATA_CTE},
requests AS (
    SELECT unnest(['content', 'factors']) AS method, user_id AS request_id FROM loaded
    UNION SELECT 'similar', doc_id FROM loaded WHERE doc_id IS NOT NULL
),
entries(method, request_id, rank, doc_id, score) AS (
    SELECT 'content', user_id, rank, doc_id, cosine FROM ({CONTENT_RECOMMEND})
    UNION ALL SELECT 'factors', user_id, rank, doc_id, score FROM ({TOP_N_UNSEEN})
    UNION ALL SELECT 'similar', doc_id, rank, neighbour_id, cosine FROM ({SIMILAR_ARTICLES})
)
SELECT method, request_id, coalesce(rank, 0) AS rank, doc_id, score, title
FROM requests LEFT JOIN entries USING (method, request_id) LEFT JOIN metadata USING (doc_id)"""

SERVE_CONTENT_INDEX = f"""
WITH {CORPUS_CTES}, {EVENT_LINE_CTES}, {vocabulary("corpus")},
upserted AS ({UPSERT_ARTICLE_METADATA}), {words("indexed", "upserted")},
{term_counts_cte("indexed_counts", "indexed")}, {nearest_articles_ctes("indexed", "indexed_counts")},
visits AS (
    SELECT * FROM ({MERGE_EVENT_DELIVERY})
    SEMI JOIN indexed USING (doc_id) SEMI JOIN loaded USING (user_id)
),
{content_lists("visits")}
SELECT content_lists.*, title, outcome = 'inserted' AS is_new
FROM content_lists JOIN upserted USING (doc_id)"""

NEXT_READ_REPLAY = f"""
WITH {_PREPARED_CTES}, {similar("corpus")},
trials AS (
    FROM prepared
    QUALIFY row_number() OVER (PARTITION BY user_id, doc_id ORDER BY seq) = 1 AND split = 'test'
),
debuts AS (SELECT doc_id, min(event_time) AS debut FROM prepared GROUP BY doc_id),
seeds AS (
    SELECT t.seq AS trial, t.event_time AS moment, p.doc_id, p.event_time, p.seq
    FROM trials t JOIN prepared p ON p.user_id = t.user_id AND p.event_time < t.event_time
    QUALIFY rank() OVER (PARTITION BY trial ORDER BY p.event_time DESC) <= 3
),
offers AS (
    SELECT trial, d.doc_id, s.event_time, s.seq, row_number() OVER (
            PARTITION BY trial, s.seq ORDER BY round(coalesce(cosine, 0), 9) DESC, d.doc_id
        ) AS place
    FROM seeds s JOIN debuts d ON debut < moment
    LEFT JOIN cosines c ON c.doc_id = s.doc_id AND c.neighbour_id = d.doc_id
    QUALIFY place <= 5
),
lists AS (
    SELECT trial, doc_id,
        row_number() OVER (PARTITION BY trial ORDER BY min((-event_time, seq, place))) AS rank
    FROM offers GROUP BY trial, doc_id
)
SELECT event_id, user_id, t.doc_id, event_time, debut < event_time AS was_known,
    count(rank)::INT AS listed, (min(rank) FILTER (l.doc_id = t.doc_id))::INT AS hit_rank
FROM trials t JOIN debuts USING (doc_id) LEFT JOIN lists l ON trial = seq
GROUP BY ALL"""
