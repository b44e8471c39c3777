"""Reference SQL for the ingestion queries."""

from broadsheet.queries.steps_sql import (
    ARTICLE_FILE_CTES,
    EVENT_LINE_CTES,
    LOG_CTE,
    METADATA_CTE,
    latest,
)

EXPORT_ARTICLE_METADATA = f"WITH {ARTICLE_FILE_CTES} SELECT * FROM exported"

EXPORT_ARTICLE_METADATA_QUOTED = f"""
WITH {ARTICLE_FILE_CTES}
SELECT coalesce(ids[1], '') AS doc_id, coalesce(keyword_lists[1], '') AS keywords,
    coalesce(titles[1], '') AS title, coalesce(createtimes[1], '') AS createtime
FROM file_fields"""

ARTICLE_FILE_AUDIT = f"""
WITH {ARTICLE_FILE_CTES},
audited AS (
    SELECT file_name, nullif(ids[-1], '') AS doc_id,
        [('id', ids), ('keywords', keyword_lists), ('title', titles), ('createtime', createtimes)]
            AS needed,
        [n[1] FOR n IN needed IF coalesce(n[2][-1], '') = ''] AS missing_fields,
        [n[1] FOR n IN needed IF len(n[2]) > 1] AS repeated_fields
    FROM file_fields
)
SELECT file_name, status, doc_id, missing_fields, repeated_fields,
    nullif(count(doc_id) OVER (PARTITION BY doc_id), 0) AS files_with_id
FROM file_status LEFT JOIN audited USING (file_name)"""

LOAD_ARTICLE_METADATA = f"WITH {METADATA_CTE} SELECT * FROM metadata"

UPSERT_ARTICLE_METADATA = f"""
WITH {METADATA_CTE}, {ARTICLE_FILE_CTES}, {latest("delivered", "exported")},
judged AS (
    SELECT doc_id,
        struct_pack(s.keywords, s.title, s.createtime) AS kept,
        struct_pack(d.keywords, d.title, d.createtime) AS sent,
        CASE
            WHEN s.records IS NULL THEN 'inserted'
            WHEN d.records IS NULL THEN 'unchanged'
            WHEN coalesce(d.createtime, '') < coalesce(s.createtime, '') THEN 'stale'
            WHEN kept IS DISTINCT FROM sent THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM metadata s FULL JOIN delivered d USING (doc_id)
)
SELECT doc_id, unnest(IF(outcome IN ('inserted', 'updated'), sent, kept)), outcome FROM judged"""

LOAD_EVENT_FILES = f"""
WITH {EVENT_LINE_CTES}
SELECT *, timezone('Europe/Oslo', to_timestamp(event_time)) AS local_time FROM loaded"""

EVENT_LINE_REJECTS = f"""
WITH {EVENT_LINE_CTES}
SELECT file_name, line_no, reason, raw_line FROM checked_lines WHERE reason IS NOT NULL"""

UNION_BATCHES = f"""
WITH {EVENT_LINE_CTES},
valid AS (SELECT * FROM checked_lines WHERE reason IS NULL),
attributes AS (SELECT DISTINCT unnest(json_keys(body)) AS attribute FROM valid)
SELECT file_name, attribute, count(*) AS valid_lines,
    count(json_extract_string(body, '/' || attribute)) AS filled
FROM valid, attributes GROUP BY ALL"""

MERGE_EVENT_DELIVERY = f"""
WITH {EVENT_LINE_CTES},
kept AS (SELECT DISTINCT * EXCLUDE (log_file) FROM page_views),
sent AS (
    SELECT * EXCLUDE (file_name, line_no) FROM loaded
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT sent.*, CASE
        WHEN kept.event_id IS NULL THEN 'inserted'
        WHEN kept IS DISTINCT FROM sent THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM sent LEFT JOIN kept ON sent.event_id = kept.event_id
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN sent USING (event_id)"""

INGEST_STATS = f"""
WITH {LOG_CTE}
SELECT grouping(log_file) = 1 AS is_total, coalesce(log_file, 'TOTAL') AS log_file,
    count(*) AS events, count(DISTINCT event_id) AS distinct_events,
    count(DISTINCT user_id) AS users,
    count(*) FILTER (strftime(local_date, '%Y%m%d') < log_file) AS late_events,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM log GROUP BY ROLLUP (log.log_file)"""

UNMATCHED_DOCUMENTS = f"""
WITH {METADATA_CTE}
SELECT doc_id, count(*) AS events, count(DISTINCT user_id) AS users,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM page_views ANTI JOIN metadata USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id"""

MOST_ACTIVE_USERS = f"""
WITH {LOG_CTE}
SELECT row_number() OVER (ORDER BY count(DISTINCT event_id) DESC, user_id)::INT AS rank, user_id,
    count(DISTINCT event_id) AS events, count(DISTINCT doc_id) AS articles,
    count(DISTINCT local_date)::INT AS active_days
FROM log GROUP BY user_id QUALIFY rank <= 1000"""
