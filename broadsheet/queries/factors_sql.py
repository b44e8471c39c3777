"""Reference SQL for the matrix factorization queries that require no training."""

from broadsheet.queries.steps_sql import HOLDOUT_CTES, top_20_subquery

_SCORES_CTE = """
scores AS (
    SELECT user_id, doc_id, list_dot_product(u.factors, a.factors) AS score
    FROM user_factors u, article_factors a
)"""

INIT_FACTORS = f"""
WITH {HOLDOUT_CTES}
SELECT side, id,
    [('0x' || left(md5(concat_ws(':', 42, side, id, f)), 8))::BIGINT / 2 ** 32 FOR f IN range(40)]
        AS factors,
    0::DOUBLE AS bias
FROM (SELECT 'user' AS side, user_id AS id FROM train UNION SELECT 'item', doc_id FROM train)"""

FACTOR_GRAM = """
WITH vectors AS (
    SELECT 'user' AS side, factors FROM user_factors
    UNION ALL SELECT 'item', factors FROM article_factors
    UNION ALL VALUES ('user', NULL), ('item', NULL)
)
SELECT side, i::INT AS row_no, j::INT AS col_no,
    coalesce(sum(factors[i + 1] * factors[j + 1]), 0) + IF(i = j, 0.001, 0) AS value
FROM vectors, range(40) a(i), range(40) b(j) GROUP BY side, i, j"""

MF_PREDICT_PAIRS = """
WITH pairs AS (
    SELECT user_id, doc_id, avg(rating) FILTER (rating != 0 AND isfinite(rating)) AS rating
    FROM article_ratings WHERE doc_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, doc_id, rating, avg(rating) OVER () AS global_bias,
    list_dot_product(u.factors, a.factors) AS plain_score,
    plain_score + global_bias + u.bias + a.bias AS biased_score, plain_score IS NULL AS is_cold
FROM pairs LEFT JOIN user_factors u USING (user_id) LEFT JOIN article_factors a USING (doc_id)"""

MF_PREDICT_ALL = f"""
WITH {_SCORES_CTE}
SELECT doc_id, count(*) FILTER (round(score, 9) >= 0.1) AS predicted_readers,
    avg(score) AS mean_score, max(score) AS max_score
FROM article_factors LEFT JOIN scores USING (doc_id) GROUP BY doc_id"""

PREDICTED_READS = f"""
WITH {_SCORES_CTE}
SELECT * FROM scores SEMI JOIN served_lists USING (user_id, doc_id) WHERE round(score, 9) >= 0.1"""

TOP_N_UNSEEN = f"""
WITH {_SCORES_CTE} SELECT * FROM {top_20_subquery("scores ANTI JOIN page_views USING (user_id, doc_id)")}"""

MASKED_MSE = f"""
WITH {HOLDOUT_CTES}, {_SCORES_CTE}
SELECT split, count(score) AS warm_pairs, count(*) - count(score) AS cold_pairs,
    avg((1 - score) ** 2) AS mse, avg((1 - coalesce(score, 0)) ** 2) AS mse_cold_as_zero
FROM reads LEFT JOIN scores USING (user_id, doc_id) GROUP BY split"""

THRESHOLD_METRICS = f"""
WITH {HOLDOUT_CTES}, {_SCORES_CTE},
outcomes AS (
    SELECT user_id, round(score, 9) >= 0.1 AS predicted, test.doc_id IS NOT NULL AS opened
    FROM scores LEFT JOIN test USING (user_id, doc_id)
)
SELECT user_id, count(*) FILTER (predicted AND opened) AS tp,
    count(*) FILTER (predicted AND NOT opened) AS fp,
    count(*) FILTER (opened AND NOT predicted) AS fn, tp / (tp + fn) AS recall,
    2 * tp / (2 * tp + fp + fn) AS f1, fp / nullif(tp + fp, 0) AS threshold_error
FROM outcomes GROUP BY user_id HAVING bool_or(opened)"""
