"""Reference SQL for the holdout queries."""

from broadsheet.queries.steps_sql import HOLDOUT_CTES, LOG_CTE

SPLIT_LAST_DAYS = f"""
WITH {HOLDOUT_CTES} SELECT event_id, user_id, doc_id, local_time, local_date, split FROM split_log"""

HOLDOUT_CALENDAR = f"""
WITH {LOG_CTE},
calendar AS (
    SELECT range::INT AS days_back, (SELECT max(local_date) FROM log) - days_back AS local_date
    FROM range(30)
)
SELECT local_date, days_back, count(event_id) AS events, count(DISTINCT user_id) AS users,
    count(DISTINCT doc_id) AS articles
FROM calendar LEFT JOIN log USING (local_date) WHERE local_date IS NOT NULL GROUP BY ALL"""

COMMON_USERS = f"""
WITH {HOLDOUT_CTES}
SELECT user_id, count(*) FILTER (split = 'train') AS train_events,
    count(*) FILTER (split = 'test') AS test_events,
    count(DISTINCT doc_id) FILTER (split = 'train') AS train_reads,
    count(DISTINCT doc_id) FILTER (split = 'test') AS test_reads
FROM split_log GROUP BY user_id HAVING count(DISTINCT split) = 2"""

BUILD_RATING_MATRICES = f"""
WITH {HOLDOUT_CTES},
cells AS (
    SELECT split, user_id, doc_id, min(event_time) AS first_time
    FROM split_log WHERE doc_id IS NOT NULL GROUP BY ALL
),
uids AS (SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) AS uid FROM train),
tids AS (
    SELECT doc_id, row_number() OVER (ORDER BY min(place)) AS tid
    FROM (
        SELECT doc_id, row_number() OVER (ORDER BY user_id, first_time, doc_id) AS place
        FROM cells WHERE split = 'train'
    ) GROUP BY doc_id
),
presence AS (SELECT user_id, count(DISTINCT split) = 2 AS is_common FROM split_log GROUP BY 1)
SELECT split, user_id, doc_id, uid, tid, 1::DOUBLE AS rating, first_time, is_common
FROM cells JOIN presence USING (user_id)
LEFT JOIN uids USING (user_id) LEFT JOIN tids USING (doc_id)"""

MATRIX_STATS = f"""
WITH {HOLDOUT_CTES}
SELECT split, count(DISTINCT user_id) AS users, count(DISTINCT doc_id) AS articles,
    count(*) AS ones, users * articles AS cells, 100 * ones / cells AS density_pct,
    (20000 * ones // nullif(cells - ones, 0) + 1) // 2 / 100 AS ones_per_zero_pct
FROM reads GROUP BY split"""

COLD_START_REPORT = f"""
WITH {HOLDOUT_CTES},
kinds(kind, known_user, known_article) AS (
    VALUES ('warm', true, true), ('cold_user', false, true),
        ('cold_article', true, false), ('cold_both', false, false)
),
judged AS (
    SELECT *, user_id IN (SELECT user_id FROM train) AS known_user,
        doc_id IN (SELECT doc_id FROM train) AS known_article
    FROM test
)
SELECT kind, count(user_id) AS pairs, count(DISTINCT user_id) AS users,
    count(DISTINCT doc_id) AS articles, pairs / nullif((SELECT count(*) FROM test), 0) AS share
FROM kinds LEFT JOIN judged USING (known_user, known_article) GROUP BY kind"""
