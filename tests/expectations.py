"""Expected query results, defined by reference SQL where available and otherwise by NumPy checks.

Each check has the same name as its query and takes the query result and the data directory.
"""

import importlib
import json
import pkgutil
from collections import Counter
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from broadsheet import queries
from broadsheet.queries import factors_sql, neighbours_sql, steps_sql
from broadsheet.sources.event_files import EVENT_ATTRIBUTES
from tests.dense import Matrix, compute_hashed_factors, read_stored_vectors
from tests.helpers import assert_same_rows, run_sql

Check = Callable[[pa.Table, str], None]

# With more factors than the matrix has rank, the solution is only determined up to rounding
# error divided by the regularization parameter.
FACTOR_TOLERANCE = 1e-8
MEAN_RATINGS_SQL = """
SELECT user_id, doc_id, avg(rating) AS rating FROM article_ratings
WHERE doc_id IS NOT NULL AND rating != 0 GROUP BY ALL"""

_CHECKS: dict[str, Check] = {}
site_matrix = cache(Matrix.of_site)


def get_all_queries() -> dict[str, tuple[Callable, Check]]:
    """Return a mapping from each query name to its query function and result check."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            continue
        statements = vars(importlib.import_module(f"{module.name}_sql"))
        for name, query in vars(importlib.import_module(module.name)).items():
            if getattr(query, "__module__", None) != module.name:
                continue
            if name.upper() in statements:
                queries_by_name[name] = query, _matches(statements[name.upper()])
            elif name in _CHECKS:
                queries_by_name[name] = query, _CHECKS[name]
    return queries_by_name


def _matches(statement: str) -> Check:
    return lambda result, data_dir: assert_same_rows(
        result, run_sql(data_dir, statement)
    )


def check(function: Check) -> Check:
    _CHECKS[function.__name__] = function
    return function


def _query_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


@cache
def _compute_default_scores(data_dir: str) -> np.ndarray:
    x, y = site_matrix(data_dir).als(120, 2)
    return x @ y.T


@check
def als_half_step(result, data_dir):
    vectors = read_stored_vectors(data_dir, "article_factors")
    y = np.array(list(vectors.values())).reshape(-1, 40)
    user_reads = run_sql(
        data_dir,
        """SELECT user_id, count(DISTINCT doc_id) AS n_reads, list(DISTINCT doc_id) AS articles
        FROM page_views SEMI JOIN article_factors USING (doc_id) GROUP BY user_id""",
    )
    inverse = np.linalg.inv(y.T @ y + 0.001 * np.eye(40))
    factors = [
        inverse @ sum(map(vectors.get, ids))
        for ids in user_reads["articles"].to_pylist()
    ]
    assert_same_rows(result, user_reads.set_column(2, "factors", pa.array(factors)))


@check
def stream_user_factors(result, data_dir):
    als_half_step(result, data_dir)


@check
def als_fit(result, data_dir):
    matrix = site_matrix(data_dir)
    assert_same_rows(result, matrix.factor_rows(*matrix.als(120, 2)), FACTOR_TOLERANCE)


@check
def als_resume(result, data_dir):
    matrix = site_matrix(data_dir)
    stored_factors = read_stored_vectors(data_dir, "article_factors")
    initial_factors = compute_hashed_factors("item", matrix.items, 40)
    for row, item in enumerate(matrix.items):
        initial_factors[row] = stored_factors.get(item, initial_factors[row])
    assert_same_rows(
        result, matrix.factor_rows(*matrix.als(initial_factors, 10)), FACTOR_TOLERANCE
    )


@check
def refresh_saved_model(result, data_dir):
    reads_sql = "SELECT DISTINCT user_id, doc_id, 1 FROM {} WHERE doc_id IS NOT NULL"
    old_reads, new_reads = (
        [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]
        for statement in (
            reads_sql.format("page_views"),
            f"WITH {steps_sql.EVENT_LINE_CTES} {reads_sql.format('loaded')}",
        )
    )
    old_matrix = Matrix(old_reads)
    new_matrix = Matrix(old_reads + new_reads, old_reads + new_reads)
    initial_factors = compute_hashed_factors("item", new_matrix.items, 40)
    initial_factors[pd.Index(new_matrix.items).get_indexer(old_matrix.items)] = (
        old_matrix.als(40, 2, 0.01, 0.1)[1]
    )
    x, y = new_matrix.als(initial_factors, 2, 0.01, 0.1)
    expected = new_matrix.best_unread(x @ y.T)
    known_users = set(old_matrix.users)
    is_new = pa.array(
        [user not in known_users for user in expected["user_id"].to_pylist()]
    )
    assert_same_rows(
        result, expected.append_column("is_new_user", is_new), FACTOR_TOLERANCE
    )


@check
def mf_recommend(result, data_dir):
    expected = site_matrix(data_dir).best_unread(_compute_default_scores(data_dir))
    assert_same_rows(result.drop_columns(["title", "url"]), expected, FACTOR_TOLERANCE)
    first_events = run_sql(
        data_dir,
        f"""WITH {steps_sql.HOLDOUT_CTES} FROM split_log WHERE split = 'test'
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY event_time, event_id) = 1""",
    )
    labels = {
        row["doc_id"]: (row["title"], row["url"]) for row in first_events.to_pylist()
    }
    for row in result.to_pylist():
        assert (row["title"], row["url"]) == labels.get(row["doc_id"], (None, None))


@check
def mf_report(result, data_dir):
    report = site_matrix(data_dir).report(_compute_default_scores(data_dir))
    assert_same_rows(result, pa.Table.from_pylist([report]))


@check
def collaborative_filtering_run(result, data_dir):
    report = site_matrix(data_dir).report(_compute_default_scores(data_dir))
    rows = [
        ("mf", metric, value) for metric, value in report.items() if metric != "users"
    ]
    errors = run_sql(data_dir, neighbours_sql.CF_COMPARISON).to_pylist()
    rows += [(row["method"], "mse", row["mse"]) for row in errors]
    assert_same_rows(
        result, pa.table(list(map(list, zip(*rows))), ["method", "metric", "value"])
    )


@check
def reload_prepared_events(result, data_dir):
    prepared_ctes = steps_sql.prepared(
        "loaded", "event_time, event_id, file_name, line_no"
    )
    expected = run_sql(
        data_dir,
        f"""WITH {steps_sql.EVENT_LINE_CTES}, {steps_sql.CORPUS_CTES}, {prepared_ctes}
        SELECT split, user_id,
            row_number() OVER (PARTITION BY split, user_id ORDER BY seq) AS user_seq,
            event_id, doc_id, event_time,
            timezone('Europe/Oslo', to_timestamp(event_time)) AS local_time,
            p.title, url, active_time, category, publish_time,
            struct_pack(c.keywords, c.title, c.createtime) AS document, words, raw_line
        FROM prepared p JOIN corpus c USING (doc_id) JOIN event_lines USING (file_name, line_no)
        ORDER BY 1, 2, 3""",
    )
    result = result.sort_by(
        [(column, "ascending") for column in result.column_names[:3]]
    )
    assert_same_rows(
        result.drop(["extra_names", "extra_json"]), expected.drop(["raw_line"])
    )
    known_fields = {
        "document",
        "words",
        *(attribute.name for attribute in EVENT_ATTRIBUTES),
    }
    for row, line in zip(result.to_pylist(), expected["raw_line"].to_pylist()):
        extra = {
            k: v
            for k, v in json.loads(line).items()
            if k not in known_fields and v is not None
        }
        assert (row["extra_names"], json.loads(row["extra_json"])) == (
            sorted(extra),
            extra,
        )


def _compute_biased_mse(
    model: pd.DataFrame, ratings: pd.DataFrame, with_factors: bool = True
) -> float:
    users = model[model.side == "user"].set_index("id").loc[ratings.user_id]
    items = model[model.side == "item"].set_index("id").loc[ratings.doc_id]
    scores = ratings.rating.mean() + users.bias.values + items.bias.values
    if with_factors:
        scores += (np.stack(users.factors.values) * np.stack(items.factors.values)).sum(
            axis=1
        )
    return ((ratings.rating.values - scores) ** 2).mean()


def _assert_rating_counts_match(model: pd.DataFrame, ratings: pd.DataFrame) -> None:
    for side, key in (("user", "user_id"), ("item", "doc_id")):
        rated = model[(model.side == side) & (model.cells > 0)]
        assert dict(zip(rated.id, rated.cells)) == ratings[key].value_counts().to_dict()
    np.testing.assert_allclose(model.global_bias, ratings.rating.mean())
    assert not model.duplicated(["side", "id"]).any()
    assert all(
        len(factors) == 40 and np.isfinite(factors).all() for factors in model.factors
    )


@check
def sgd_fit(result, data_dir):
    model = result.to_pandas()
    ratings = _query_to_pandas(data_dir, MEAN_RATINGS_SQL)
    _assert_rating_counts_match(model, ratings)
    assert (model.cells > 0).all()
    if len(ratings):
        assert _compute_biased_mse(model, ratings) <= 0.7 * ratings.rating.var(ddof=0)
        assert _compute_biased_mse(model, ratings) < _compute_biased_mse(
            model, ratings, with_factors=False
        )


@check
def sgd_fit_sequential(result, data_dir):
    sgd_fit(result, data_dir)


@check
def sgd_resume(result, data_dir):
    stored_model = _query_to_pandas(
        data_dir,
        """SELECT 'item' AS side, doc_id AS id, factors, bias FROM article_factors
        UNION ALL SELECT 'user', * FROM user_factors ORDER BY side, id""",
    )
    ratings = _query_to_pandas(
        data_dir,
        f"""FROM ({MEAN_RATINGS_SQL})
        SEMI JOIN user_factors USING (user_id) SEMI JOIN article_factors USING (doc_id)""",
    )
    model = result.to_pandas().sort_values(["side", "id"])
    assert list(model.id) == list(stored_model.id)
    _assert_rating_counts_match(model, ratings)
    cosines = []
    for after, before in zip(model.itertuples(), stored_model.itertuples()):
        norm_product = np.linalg.norm(after.factors) * np.linalg.norm(before.factors)
        if after.cells == 0:
            assert (list(after.factors), after.bias) == (
                list(before.factors),
                before.bias,
            )
        elif norm_product:
            cosines.append(after.factors @ before.factors / norm_product)
    if len(ratings):
        assert _compute_biased_mse(model, ratings) <= 0.7 * _compute_biased_mse(
            stored_model, ratings
        )
        assert np.mean(cosines) > 0.5


@check
def sgd_learning_curve(result, data_dir):
    expected = run_sql(
        data_dir,
        """WITH cells AS (
            SELECT is_test, user_id, doc_id, avg(rating) AS rating FROM (
                SELECT *, timezone('Europe/Oslo', to_timestamp(rated_time))::DATE AS day,
                    day > max(day) OVER () - 30 AS is_test
                FROM article_ratings
            ) WHERE doc_id IS NOT NULL AND rating != 0 GROUP BY ALL
        ), train AS (FROM cells WHERE NOT is_test)
        SELECT unnest([1, 2, 3, 5, 10]) AS n_iter, (SELECT count(*) FROM train) AS train_cells,
            count(*) AS test_cells,
            avg((rating - (SELECT avg(rating) FROM train)) ** 2) AS baseline_mse
        FROM cells WHERE is_test
            AND user_id IN (SELECT user_id FROM train) AND doc_id IN (SELECT doc_id FROM train)""",
    )
    assert_same_rows(result.select(expected.column_names), expected)
    first, *_, last = result.sort_by("n_iter").to_pylist()
    if last["train_cells"]:
        assert last["train_mse"] < first["train_mse"]
    if last["test_cells"] >= 100:
        assert last["test_mse"] <= 0.85 * last["baseline_mse"]


def _assert_ranked(
    df: pd.DataFrame, group_col: str, score_col: str, tie_breaker: str
) -> None:
    ordered = df.assign(key=-df[score_col].round(9)).sort_values(
        [group_col, "key", tie_breaker]
    )
    assert list(ordered["rank"]) == list(ordered.groupby(group_col).cumcount() + 1)
    assert not df.duplicated([group_col, tie_breaker]).any()


@check
def sgd_recommend(result, data_dir):
    matrix = site_matrix(data_dir)
    recs = result.to_pandas()
    _assert_ranked(recs, "user_id", "score", "doc_id")
    rows = pd.Index(matrix.users).get_indexer(recs.user_id)
    columns = pd.Index(matrix.items).get_indexer(recs.doc_id)
    unread = matrix.train[matrix.returning] == 0
    rec_counts = np.bincount(rows, minlength=len(matrix.users))[matrix.returning]
    assert not matrix.train[rows, columns].any()
    assert list(rec_counts) == list(np.minimum(20, unread.sum(axis=1))) and sum(
        rec_counts
    ) == len(recs)
    if len(matrix.items) > 200:
        random_hit_rate = matrix.test[matrix.returning][unread].mean()
        assert matrix.test[rows, columns].mean() > 3 * random_hit_rate


def _assert_approximate_neighbours(
    result: pa.Table, cosines: pd.DataFrame, key: str, k: int
) -> None:
    actual = result.to_pandas()
    candidates = cosines[cosines[key] != cosines.neighbour_id]
    _assert_ranked(actual, key, "cosine", "neighbour_id")
    joined = actual.merge(
        candidates, "left", [key, "neighbour_id"], suffixes=("", "_true")
    )
    np.testing.assert_allclose(joined.cosine, joined.cosine_true)
    exact_top_k = candidates.sort_values("cosine").groupby(key).tail(k)
    assert (
        actual["rank"] <= k
    ).all() and actual.cosine.sum() >= 0.9 * exact_top_k.cosine.sum()


@check
def approx_similar_articles(result, data_dir):
    statement = (
        f"WITH {steps_sql.CORPUS_CTES}, {steps_sql.similar('corpus')} FROM cosines"
    )
    _assert_approximate_neighbours(
        result, _query_to_pandas(data_dir, statement), "doc_id", 5
    )


@check
def approx_user_neighbours(result, data_dir):
    statement = f"WITH {steps_sql.HOLDOUT_CTES}, {steps_sql.neighbourhood_ctes('user')} FROM user_cosines"
    _assert_approximate_neighbours(
        result, _query_to_pandas(data_dir, statement), "user_id", 50
    )


@check
def refined_user_neighbours(result, data_dir):
    approx_user_neighbours(result, data_dir)
    exact = _query_to_pandas(
        data_dir,
        f"""WITH {steps_sql.HOLDOUT_CTES}, {steps_sql.neighbourhood_ctes("user")}
        FROM user_cosines WHERE user_id != neighbour_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rank) <= 50""",
    )
    # Compare cosines rather than neighbour IDs, since tied neighbours are interchangeable.
    actual, expected = (
        Counter(zip(df.user_id, df.cosine.round(9)))
        for df in (result.to_pandas(), exact)
    )
    assert (actual & expected).total() >= 0.9 * expected.total()


@check
def approx_item_similarity(result, data_dir):
    pairs = result.to_pandas().merge(
        _query_to_pandas(data_dir, neighbours_sql.ITEM_SIMILARITY), "outer"
    )
    similar = pairs[pairs.cosine >= 0.3]
    reported = pairs[pairs.estimate.notna()]
    is_accurate = (reported.cosine >= 0.2) & (
        (reported.estimate - reported.cosine).abs() <= 0.1
    )
    assert similar.estimate.notna().sum() >= 0.95 * len(similar)
    assert (
        is_accurate.sum() >= 0.95 * len(reported)
        and reported.estimate.between(0, 1).all()
    )


@check
def approx_top_n_unseen(result, data_dir):
    actual = result.to_pandas()
    exact = _query_to_pandas(data_dir, factors_sql.TOP_N_UNSEEN)
    users, items = (
        read_stored_vectors(data_dir, f"{side}_factors") for side in ("user", "article")
    )
    _assert_ranked(actual, "user_id", "score", "doc_id")
    true_scores = [
        users[user] @ items[item] for user, item in zip(actual.user_id, actual.doc_id)
    ]
    np.testing.assert_allclose(actual.score, true_scores, atol=1e-9)
    assert (
        actual.user_id.value_counts().to_dict()
        == exact.user_id.value_counts().to_dict()
    )
    assert actual.merge(
        _query_to_pandas(data_dir, "SELECT user_id, doc_id FROM page_views")
    ).empty
    thresholds = actual.user_id.map(exact.groupby("user_id").score.min())
    assert (actual.score.round(9) >= thresholds.round(9)).sum() >= 0.9 * len(actual)


@check
def approx_matrix_stats(result, data_dir):
    exact = _query_to_pandas(
        data_dir,
        f"""WITH {steps_sql.HOLDOUT_CTES}
        SELECT scope, count(doc_id) AS events, count(DISTINCT user_id) AS users,
            count(DISTINCT doc_id) AS articles, count(DISTINCT md5(user_id) || doc_id) AS ones
        FROM (VALUES ('all'), ('train'), ('test')) scopes(scope)
        LEFT JOIN split_log ON scope IN ('all', split) AND doc_id IS NOT NULL
        GROUP BY scope ORDER BY scope""",
    ).set_index("scope")
    estimates = result.sort_by("scope").to_pandas().set_index("scope")
    assert list(estimates.events) == list(exact.events)
    assert ((estimates - exact).abs() <= np.maximum(2, 0.05 * exact)).all(axis=None)


@check
def approx_split_cutoff(result, data_dir):
    times = _query_to_pandas(
        data_dir,
        f"WITH {steps_sql.METADATA_CTE} FROM page_views SEMI JOIN metadata USING (doc_id)",
    ).event_time
    (row,) = result.to_pylist()
    if times.empty:
        assert row == {
            "events": 0,
            "cutoff_time": None,
            "train_events": 0,
            "test_events": 0,
        }
        return
    n_train = (times <= row["cutoff_time"]).sum()
    assert (row["events"], row["train_events"]) == (len(times), n_train)
    assert (
        row["test_events"] == len(times) - n_train
        and row["cutoff_time"] in times.values
    )
    assert (
        n_train >= 0.799 * len(times) and (times < row["cutoff_time"]).mean() <= 0.801
    )
