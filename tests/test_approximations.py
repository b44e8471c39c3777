"""Test approximate neighbours when low limits or the data make most features high-frequency."""

import numpy as np

from broadsheet.operators.content import ContentIndex
from broadsheet.operators.neighbourhood import Neighbourhood
from broadsheet.operators.sparse_join import Limits
from broadsheet.queries import neighbours, wording
from broadsheet.queries.holdout import read_holdout
from broadsheet.queries.wording import read_corpus
from tests import expectations
from tests.helpers import write_table

TIGHT_LIMITS = Limits(rare_targets=16, cheap_products=0)


def test_similar_articles_meet_error_bound(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    nearest = ContentIndex(
        read_corpus(spark, data_dir), TIGHT_LIMITS
    ).approximate_neighbours()
    expectations.approx_similar_articles(nearest.toArrow(), data_dir)


def test_user_neighbours_meet_error_bound(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    nearest = Neighbourhood(
        read_holdout(spark, data_dir).train, TIGHT_LIMITS
    ).approximate_neighbours("user")
    expectations.approx_user_neighbours(nearest.toArrow(), data_dir)


def assert_meets_approximation_bound(neighbours_df, vectors, k):
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    cosines.partition(-k, axis=1)
    count, total = neighbours_df.selectExpr("count(*)", "sum(cosine)").first()
    assert count == k * len(vectors)
    assert 0.9 <= total / cosines[:, -k:].sum(dtype=float) <= 1 + 1e-6


def test_error_bound_holds_for_equally_active_users_and_small_catalog(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "96"})
    rng = np.random.default_rng(1)
    popularity = np.arange(1, 601) ** -0.3
    vectors = np.zeros((12_000, 600), np.float32)
    for row in vectors:
        row[rng.choice(600, 20, replace=False, p=popularity / popularity.sum())] = (
            20**-0.5
        )
    clicks = [
        (n, f"u{u}", f"d{d}", 0) for n, (u, d) in enumerate(zip(*vectors.nonzero()))
    ]
    write_table(tmp_path, "page_views", [*clicks, (-1, "late", None, 10**8)])
    assert_meets_approximation_bound(
        neighbours.approx_user_neighbours(spark, str(tmp_path)), vectors, 50
    )


def test_error_bound_holds_for_titles_with_small_vocabulary(spark, tmp_path):
    rng = np.random.default_rng(2)
    titles = (
        " ".join(f"w{w}" for w in rng.choice(25, 10, replace=False))
        for _ in range(6000)
    )
    write_table(
        tmp_path,
        "article_meta",
        [(f"d{n}", None, text) for n, text in enumerate(titles)],
    )
    write_table(tmp_path, "stop_words", [])
    weights = wording.tfidf(spark, str(tmp_path)).toPandas()
    vectors = weights.pivot(index="doc_id", columns="term", values="weight").fillna(0)
    neighbours_df = wording.approx_similar_articles(spark, str(tmp_path))
    assert_meets_approximation_bound(neighbours_df, vectors.to_numpy(np.float32), 5)
