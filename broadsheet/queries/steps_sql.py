"""Common table expressions (CTEs) shared by the reference SQL queries.

These naive implementations use all-pairs joins and unpartitioned windows, so they only suit small tables.
"""

LOG_CTE = """
log AS (
    SELECT *, timezone('Europe/Oslo', to_timestamp(event_time)) AS local_time,
        local_time::DATE AS local_date
    FROM page_views
)"""

HOLDOUT_CTES = f"""{LOG_CTE},
split_log AS (
    SELECT *, IF(local_date > max(local_date) OVER () - 30, 'test', 'train') AS split FROM log
),
reads AS (SELECT DISTINCT split, user_id, doc_id FROM split_log WHERE doc_id IS NOT NULL),
train AS (SELECT user_id, doc_id FROM reads WHERE split = 'train'),
test AS (SELECT user_id, doc_id FROM reads WHERE split = 'test'),
warm AS (
    SELECT * FROM test
    WHERE user_id IN (SELECT user_id FROM train) AND doc_id IN (SELECT doc_id FROM train)
)"""

ARTICLE_FILE_CTES = """
file_status AS (
    SELECT file_name, IF(json_valid(raw_json), raw_json, 'null')::JSON AS body,
        CASE
            WHEN json_type(body) != 'OBJECT' THEN 'not_an_object'
            WHEN json_type(body, '$.fields') = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(body, '$.fields[*]')) THEN 'ok'
            ELSE 'no_fields'
        END AS status
    FROM article_files
),
file_fields AS (
    SELECT file_name, from_json(body -> 'fields', '[{"field":"TEXT","value":"TEXT"}]') AS fields,
        [f.value FOR f IN fields IF f.field = 'id'] AS ids,
        [f.value FOR f IN fields IF f.field = 'keywords'] AS keyword_lists,
        [f.value FOR f IN fields IF f.field = 'title'] AS titles,
        [f.value FOR f IN fields IF f.field = 'createtime'] AS createtimes
    FROM file_status WHERE status = 'ok'
),
exported AS (
    SELECT nullif(ids[-1], '') AS doc_id, nullif(keyword_lists[-1], '') AS keywords,
        nullif(titles[-1], '') AS title, nullif(createtimes[-1], '') AS createtime
    FROM file_fields
)"""

EVENT_LINE_CTES = """
checked_lines AS (
    SELECT *, IF(json_valid(raw_line), raw_line, 'null')::JSON AS body,
        CASE
            WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN json_type(body) != 'OBJECT' THEN 'not_an_object'
            WHEN json_type(body, '$.eventId') NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(body ->> 'eventId' AS BIGINT) IS NULL THEN 'bad_event_id'
            WHEN (body ->> 'userId') IS NULL THEN 'no_user'
            WHEN json_type(body, '$.time') IS DISTINCT FROM 'UBIGINT'
                OR try_cast(body ->> 'time' AS HUGEINT) > 9999999999 THEN 'bad_time'
            WHEN json_type(body, '$.activeTime') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'bad_active_time'
        END AS reason
    FROM event_lines
),
loaded AS (
    SELECT file_name, line_no, try_cast(body ->> 'eventId' AS BIGINT) AS event_id,
        body ->> 'userId' AS user_id, body ->> 'documentId' AS doc_id,
        try_cast(body ->> 'time' AS BIGINT) AS event_time, body ->> 'title' AS title,
        body ->> 'url' AS url, try_cast(body ->> 'activeTime' AS DOUBLE) AS active_time,
        body ->> 'category' AS category, body ->> 'publishtime' AS publish_time
    FROM checked_lines WHERE reason IS NULL
)"""


def latest(cte_name: str, source_table: str) -> str:
    """Build a CTE that deduplicates metadata to the latest record per article."""
    return f"""
{cte_name} AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS records
    FROM (SELECT nullif(COLUMNS(*), '') AS "\\0" FROM {source_table}) WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doc_id
        ORDER BY createtime DESC NULLS LAST, title DESC NULLS LAST, keywords DESC NULLS LAST
    ) = 1
)"""


def words(cte_name: str, articles_table: str) -> str:
    """Build a CTE that tokenizes each article into ``words`` and concatenates them into ``text``."""
    return rf"""
{cte_name} AS (
    SELECT a.*, list_filter(
            regexp_extract_all(
                lower(coalesce(title, '')),
                '[\pL\pN_]+(?:[-.''][\pL\pN_]+)*|[^\pZ\t-\r\x{{85}}]'
            ) || string_split(lower(coalesce(keywords, '')), ','),
            lambda w: regexp_matches(w, '[^-.''_:0-9]') AND NOT list_contains(s.stop_list, w)
        ) AS words, coalesce(array_to_string(words, ' '), '') AS text
    FROM {articles_table} a, (SELECT coalesce(list(word), []) AS stop_list FROM stop_words) s
)"""


def term_counts_cte(cte_name: str, corpus_table: str) -> str:
    """Build a CTE that counts unigrams and bigrams per article."""
    return rf"""
{cte_name} AS (
    SELECT doc_id, term, count(*)::INT AS term_count
    FROM (
        SELECT doc_id, unnest(t || [t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))]) AS term
        FROM (SELECT doc_id, regexp_extract_all(text, '[\pL\pN_]{{2,}}') AS t FROM {corpus_table})
    ) GROUP BY ALL
)"""


def similar(corpus_table: str) -> str:
    """Build the TF-IDF similarity CTEs: ``counts``, ``vocabulary``, ``weights``, ``cosines`` and ``closest``."""
    return (
        f"{vocabulary(corpus_table)}, {nearest_articles_ctes(corpus_table, 'counts')}"
    )


def vocabulary(corpus_table: str) -> str:
    """Build the ``counts`` (term frequency) and ``vocabulary`` (IDF) CTEs for a corpus."""
    return f"""{term_counts_cte("counts", corpus_table)},
vocabulary AS (
    SELECT term, len(string_split(term, ' '))::INT AS n_tokens,
        sum(term_count)::BIGINT AS occurrences, count(*) AS doc_freq,
        ln((1 + (SELECT count(*) FROM {corpus_table})) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term
)"""


def nearest_articles_ctes(corpus_table: str, counts_table: str) -> str:
    """Build the ``weights``, ``cosines`` and ``closest`` CTEs from term counts and ``vocabulary``."""
    return f"""
weights AS (
    SELECT doc_id, term, term_count,
        term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
    FROM {counts_table} JOIN vocabulary USING (term)
),
cosines AS (
    SELECT a.doc_id, b.doc_id AS neighbour_id, count(*)::INT AS shared_terms,
        sum(a.weight * b.weight) AS cosine
    FROM weights a JOIN weights b USING (term) GROUP BY ALL
),
closest AS (
    SELECT doc_id, row_number() OVER (
            PARTITION BY doc_id ORDER BY round(coalesce(cosine, 0), 9) DESC, neighbour_id
        )::INT AS rank, neighbour_id, coalesce(cosine, 0) AS cosine
    FROM (
        SELECT a.doc_id, b.doc_id AS neighbour_id
        FROM {corpus_table} a, (FROM {corpus_table} ORDER BY doc_id LIMIT 20) b
    ) FULL JOIN cosines USING (doc_id, neighbour_id)
    QUALIFY rank <= 10
)"""


def prepared(events_table: str, order_by: str = "event_time, event_id") -> str:
    """Build ``prepared`` (events with ``metadata``, numbered and split 80/20) and ``history`` (its train rows)."""
    return f"""
prepared AS (
    SELECT row_number() OVER (ORDER BY {order_by}) AS seq,
        IF(seq <= count(*) OVER () * 4 // 5, 'train', 'test') AS split, *
    FROM {events_table} WHERE doc_id IN (SELECT doc_id FROM metadata)
),
history AS (SELECT * FROM prepared WHERE split = 'train')"""


def content_lists(events_table: str) -> str:
    """Build the ``content_lists`` CTE from the ``closest`` articles for each user's three latest events."""
    return f"""
content_lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank,
        neighbour_id AS doc_id, seed_doc_id, cosine
    FROM (
        SELECT user_id, neighbour_id, doc_id AS seed_doc_id, cosine,
            (-event_time, event_id, rank) AS place
        FROM (
            FROM {events_table} QUALIFY rank() OVER (PARTITION BY user_id ORDER BY event_time DESC) <= 3
        ) JOIN closest USING (doc_id)
        WHERE rank <= 5
        QUALIFY row_number() OVER (PARTITION BY user_id, neighbour_id ORDER BY place) = 1
    )
)"""


def neighbourhood_ctes(kind: str, reads_table: str = "train") -> str:
    """Build ``user_cosines`` or ``item_cosines``, ranking all co-occurring pairs by cosine similarity."""
    id_col, other_id_col = (
        ("user_id", "doc_id") if kind == "user" else ("doc_id", "user_id")
    )
    return f"""
{kind}_sized AS (SELECT *, count(*) OVER (PARTITION BY {id_col}) AS size FROM {reads_table}),
{kind}_cosines AS (
    SELECT *, row_number() OVER (
            PARTITION BY {id_col} ORDER BY round(cosine, 9) DESC, neighbour_id
        )::INT AS rank
    FROM (
        SELECT a.{id_col}, b.{id_col} AS neighbour_id, count(*) AS shared,
            count(*) / sqrt(max(a.size * b.size)) AS cosine
        FROM {kind}_sized a JOIN {kind}_sized b USING ({other_id_col}) GROUP BY ALL
    )
)"""


def neighbour_scores_subquery(kind: str, k: int | None) -> str:
    """Build a subquery of positive scores from the ``k`` nearest neighbours, or from all if ``k`` is None."""
    id_col, other_id_col = (
        ("user_id", "doc_id") if kind == "user" else ("doc_id", "user_id")
    )
    return f"""(
    SELECT n.{id_col}, t.{other_id_col}, sum(n.cosine) / max(n.total) AS score
    FROM (
        SELECT *, sum(cosine) OVER (PARTITION BY {id_col}) AS total
        FROM {kind}_cosines WHERE {f"rank <= {k}" if k else "true"}
    ) n JOIN train t ON t.{id_col} = n.neighbour_id GROUP BY ALL
)"""


def top_20_subquery(scores_relation: str) -> str:
    """Build a subquery of the 20 highest-scoring rows per user in ``scores_relation``."""
    return f"""(
    SELECT user_id, row_number() OVER (
            PARTITION BY user_id ORDER BY round(score, 9) DESC, doc_id
        )::INT AS rank, doc_id, * EXCLUDE (user_id, doc_id)
    FROM {scores_relation} QUALIFY rank <= 20
)"""


METADATA_CTE = latest("metadata", "article_meta")
CORPUS_CTES = f"{METADATA_CTE}, {words('corpus', 'metadata')}"
