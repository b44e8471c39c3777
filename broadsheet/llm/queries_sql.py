"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""

JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc, concat_ws(' ', a, b, c) AS shingle
    FROM (
        SELECT doc, generate_subscripts(words, 1) AS place,
               unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
        FROM docs
    )
    WHERE place = 1 OR c IS NOT NULL
), sizes AS MATERIALIZED (
    SELECT doc, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc) GROUP BY doc
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc AS a, y.doc AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    )
    JOIN sizes x ON x.doc = a JOIN sizes y ON y.doc = b
    WHERE 100 * shared >= 90 * (x.size + y.size - shared)
), reached(doc, member) AS (
    SELECT doc, doc_id FROM docs
    UNION
    SELECT b, member FROM reached JOIN links ON a = doc
)
SELECT doc_id, size AS n_shingles, min(member) AS component_id
FROM docs JOIN sizes USING (doc) JOIN reached USING (doc)
GROUP BY doc, doc_id, size
"""

REPEATED_SPANS_SQL = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS content
    FROM documents
), windows AS MATERIALIZED (
    SELECT doc, start, md5_number(content[start + 1:start + 200]) AS digest
    FROM (SELECT doc, content, unnest(range(octet_length(content) - 199)) AS start FROM docs)
), repeats AS (
    SELECT doc, start FROM windows
    WHERE digest IN (SELECT digest FROM windows GROUP BY digest HAVING count(*) > 1)
), gaps AS (
    SELECT doc, start AS gap_end, closing,
           lag(start + 200) OVER (PARTITION BY doc ORDER BY start) AS gap_start
    FROM (
        SELECT doc, start, false AS closing FROM repeats
        UNION ALL
        SELECT doc, octet_length(content), true FROM docs
    )
    QUALIFY closing OR gap_start IS NULL OR gap_start < gap_end
), rests AS (
    SELECT doc, doc_id, octet_length(content) AS n_bytes, count(*) - 1 AS n_spans,
           unhex(string_agg(hex(content[coalesce(gap_start, 0) + 1:gap_end]), '' ORDER BY gap_end))
               AS kept
    FROM docs JOIN gaps USING (doc)
    GROUP BY ALL
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
       sha256(kept) AS kept_sha256
FROM rests
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS MATERIALIZED (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, in_lang, count(doc) AS in_source
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT lang, source, term, in_source,
           1 + 1000000000::HUGEINT * (in_source + 5) // sum(in_source + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (in_lang + 5) // sum(in_lang + 5) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE in_source > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""

_SEARCH_TERMS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

BENCHMARK_MATCHES_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_SEARCH_TERMS_SQL} AS terms FROM documents
), totals AS (
    SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM docs WHERE len(terms) > 0
), postings AS MATERIALIZED (
    SELECT doc, doc_id, n, term, count(*) AS tf
    FROM (SELECT doc, doc_id, len(terms) AS n, unnest(terms) AS term FROM docs)
    GROUP BY ALL
), weights AS (
    SELECT term, n_docs, n_terms,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals
    GROUP BY term, n_docs, n_terms
), scores AS (
    SELECT item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms))))::BIGINT
               AS score
    FROM (SELECT DISTINCT item_id, unnest({_SEARCH_TERMS_SQL}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term)
    GROUP BY item_id, doc, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
