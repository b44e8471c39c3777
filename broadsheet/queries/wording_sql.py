"""Reference SQL for the tokenization, TF-IDF and text similarity queries."""

from broadsheet.queries.steps_sql import (
    ARTICLE_FILE_CTES,
    CORPUS_CTES,
    METADATA_CTE,
    latest,
    similar,
    term_counts_cte,
    words,
)

_SIMILARITY_CTES = f"{CORPUS_CTES}, {similar('corpus')}"

_USER_WEIGHT_CTES = f"""{CORPUS_CTES}, {term_counts_cte("counts", "corpus")},
opened AS (SELECT * FROM page_views SEMI JOIN corpus USING (doc_id)),
shelves AS (
    SELECT user_id, doc_id, count(*) OVER (PARTITION BY user_id) AS articles
    FROM opened GROUP BY user_id, doc_id
),
user_weights AS (
    SELECT user_id, doc_id, term, doc_freq,
        raw / sqrt(sum(raw ** 2) OVER (PARTITION BY user_id, doc_id)) AS weight
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id, term) AS doc_freq,
            term_count * (ln((1 + articles) / (1 + doc_freq)) + 1) AS raw
        FROM shelves JOIN counts USING (doc_id)
    )
)"""

ARTICLE_WORDS = (
    f"WITH {CORPUS_CTES} SELECT doc_id, words, text AS words_text FROM corpus"
)

TERM_VOCABULARY = f"WITH {_SIMILARITY_CTES} SELECT * FROM vocabulary"

TFIDF = f"WITH {_SIMILARITY_CTES} SELECT * FROM weights"

ARTICLE_SIMILARITY = f"""
WITH {_SIMILARITY_CTES}
SELECT doc_id AS doc_a, neighbour_id AS doc_b, shared_terms, cosine
FROM cosines WHERE doc_id < neighbour_id AND round(cosine, 9) >= 0.3"""

SIMILAR_ARTICLES = f"WITH {_SIMILARITY_CTES} SELECT * FROM closest WHERE rank <= 5"

SIMILAR_ARTICLES_BY_TITLE = f"""
WITH {METADATA_CTE}, titles AS (SELECT doc_id, lower(title) AS text FROM metadata), {similar("titles")}
SELECT * FROM closest WHERE rank <= 5"""

NEW_ARTICLE_NEIGHBOURS = f"""
WITH {_SIMILARITY_CTES}, {ARTICLE_FILE_CTES},
{latest("arrivals", "exported ANTI JOIN metadata USING (doc_id)")},
{words("new_corpus", "arrivals")}, {term_counts_cte("new_counts", "new_corpus")},
new_weights AS (
    SELECT doc_id, term,
        term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
    FROM new_counts JOIN vocabulary USING (term)
)
SELECT doc_id, row_number() OVER (
        PARTITION BY doc_id ORDER BY round(cosine, 9) DESC, neighbour_id
    )::INT AS rank, neighbour_id, cosine
FROM (
    SELECT n.doc_id, s.doc_id AS neighbour_id, sum(n.weight * s.weight) AS cosine
    FROM new_weights n JOIN weights s USING (term) GROUP BY ALL
) QUALIFY rank <= 5"""

USER_TFIDF = f"WITH {_USER_WEIGHT_CTES} SELECT * FROM user_weights"

USER_TFIDF_NEIGHBOURS = f"""
WITH {_USER_WEIGHT_CTES},
last_read AS (
    SELECT user_id, doc_id FROM opened
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id) = 1
)
SELECT user_id, row_number() OVER (
        PARTITION BY user_id ORDER BY round(cosine, 9) DESC, doc_id
    )::INT AS rank, seed_doc_id, doc_id, cosine
FROM (
    SELECT user_id, s.doc_id AS seed_doc_id, o.doc_id, sum(s.weight * o.weight) AS cosine
    FROM (FROM user_weights SEMI JOIN last_read USING (user_id, doc_id)) s
    JOIN user_weights o USING (user_id, term)
    WHERE s.doc_id != o.doc_id GROUP BY ALL
) QUALIFY rank <= 5"""
