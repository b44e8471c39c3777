"""Reference SQL for the preparation queries."""

from broadsheet.queries.steps_sql import CORPUS_CTES, prepared

_PREPARED_CTES = f"{CORPUS_CTES}, {prepared('page_views')}"

PREPARE_EVENTS = f"""
WITH {_PREPARED_CTES}
SELECT p.*, struct_pack(c.keywords, c.title, c.createtime) AS document, c.words
FROM prepared p JOIN corpus c USING (doc_id)"""

PREPARE_EVENTS_DRY_RUN = f"""
WITH {_PREPARED_CTES}
SELECT scope, count(seq) AS events, count(DISTINCT user_id) AS users,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM (VALUES ('all'), ('train'), ('test')) scopes(scope)
LEFT JOIN prepared ON scope IN ('all', split) GROUP BY scope"""

PREPARE_EVENTS_INCREMENTAL = f"""
WITH {_PREPARED_CTES},
first_run AS (
    SELECT seq, IF(row_number() OVER (ORDER BY seq) <= count(*) OVER () * 4 // 5, 'train', 'test')
        AS earlier_split
    FROM prepared
    WHERE log_file NOT IN (SELECT DISTINCT log_file FROM page_views ORDER BY 1 DESC LIMIT 7)
)
SELECT seq, split, earlier_split, event_id, user_id, doc_id, event_time, words
FROM prepared JOIN corpus USING (doc_id) LEFT JOIN first_run USING (seq)"""

SCAN_USER_HISTORY = f"""
WITH {_PREPARED_CTES}
SELECT user_id, row_number() OVER (ORDER BY seq) AS user_seq, event_id, doc_id, event_time, title,
    active_time
FROM history
WHERE user_id = (SELECT user_id FROM history GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

_HISTORY_AGGREGATES = """count(*) AS events, min(event_time) AS first_time, max(event_time) AS last_time,
    list(event_id ORDER BY seq) AS event_ids, list(doc_id ORDER BY seq) AS doc_ids"""

USER_HISTORIES = f"WITH {_PREPARED_CTES} SELECT split, user_id, {_HISTORY_AGGREGATES} FROM prepared GROUP BY ALL"

USER_HISTORY_SEGMENTS = f"""
WITH {_PREPARED_CTES},
pieces AS (
    SELECT *, timezone('Europe/Oslo', to_timestamp(event_time))::DATE AS local_date,
        ceil(row_number() OVER (PARTITION BY split, user_id, local_date ORDER BY seq) / 1000)::INT
            AS piece_no
    FROM prepared
)
SELECT split, user_id, local_date, piece_no, {_HISTORY_AGGREGATES} FROM pieces GROUP BY ALL"""

USER_FILE_MANIFEST = f"""
WITH {_PREPARED_CTES}
SELECT split, replace(user_id, ':', '_') AS file_key,
    list_sort(list(DISTINCT user_id)) AS user_ids, count(*) AS events,
    count(DISTINCT user_id) > 1 AS collides
FROM prepared GROUP BY ALL"""
