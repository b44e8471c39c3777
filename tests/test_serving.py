"""Tests for serving requests from saved indexes and publishing models, using synthetic articles."""

import json

import pytest

from broadsheet.operators import tfidf
from broadsheet.plans import collaborative, requests
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import table_path
from tests.dense import Matrix
from tests.helpers import assert_same_rows, collect_sorted_rows, write_table

DAY = 86_400
TITLES = {
    "b": "snow storm",
    "c": "snow football",
    "d": "football final",
    "e": "tax reform",
}


def site(base_dir, page_views, titles=TITLES) -> dict[str, str]:
    """Write the event, metadata and empty stop word tables, and return their paths.

    ``page_views`` holds ``(user_id, doc_id, event_time)`` tuples.
    """
    metadata_rows = [(doc_id, None, title, "1") for doc_id, title in titles.items()]
    return {
        "events": write_table(
            base_dir,
            "page_views",
            [(event_id, *view) for event_id, view in enumerate(page_views)],
        ),
        "metadata": write_table(base_dir, "article_meta", metadata_rows),
        "stop_words": write_table(base_dir, "stop_words", []),
    }


def write_users_table(base_dir, *user_ids) -> str:
    return write_table(base_dir, "served_lists", [(user_id,) for user_id in user_ids])


def article(doc_id, title, createtime) -> tuple[str, str]:
    fields = {"id": doc_id, "title": title, "createtime": createtime}
    return doc_id, json.dumps(
        {"fields": [{"field": f, "value": v} for f, v in fields.items()]}
    )


def collect_lists_by_key(df, key_col="user_id") -> dict[str, str]:
    doc_ids_by_key = {}
    for key, _, doc_id in collect_sorted_rows(df, key_col, "rank", "doc_id"):
        doc_ids_by_key[key] = doc_ids_by_key.get(key, "") + (doc_id or "")
    return doc_ids_by_key


def test_requests_return_expected_recommendations_without_refitting(
    spark, tmp_path, monkeypatch
):
    # The last click is the only test event, so e is in the catalog but is not a content candidate.
    page_views = [
        ("ann", "b", 1),
        ("bo", "c", 2),
        ("bo", "d", 3),
        ("cy", "b", 4),
        ("di", "e", 5),
    ]
    requests.prepare_requests(
        spark, store=f"{tmp_path}/store", **site(tmp_path, page_views)
    )
    monkeypatch.delattr(tfidf, "corpus_terms")
    user_factors_path = write_table(
        tmp_path, "user_factors", [("ann", [1.0], 0.0), ("di", [-1.0], 0.0)]
    )
    item_factor_rows = [(doc_id, [float(n)], 0.0) for n, doc_id in enumerate(TITLES)]
    responses_df = requests.answer_requests(
        spark,
        f"{tmp_path}/store",
        user_factors_path,
        write_table(tmp_path, "article_factors", item_factor_rows),
        f"{tmp_path}/out",
        requested_readers=write_users_table(tmp_path, "ann", "bo", "di"),
    )
    content_recs_df, factor_recs_df = (
        responses_df.filter(f"method = '{method}'") for method in ("content", "factors")
    )
    assert collect_lists_by_key(content_recs_df, "request_id") == {
        "ann": "bcd",
        "bo": "dcb",
        "di": "",
    }
    assert collect_lists_by_key(factor_recs_df, "request_id") == {
        "ann": "edc",
        "bo": "",
        "di": "bcd",
    }
    assert (
        dict(collect_sorted_rows(responses_df.filter("rank > 0"), "doc_id", "title"))
        == TITLES
    )


def test_recommend_by_factors_applies_hyperparameters(spark, awkward_site, tmp_path):
    hyperparams = {"n_factors": 3, "user_reg": 0.5, "item_reg": 0.05, "n_iter": 3}
    events_path = table_path(awkward_site, "page_views")
    recs_df = collaborative.recommend_by_factors(
        spark, events_path, str(tmp_path), **hyperparams
    )
    matrix = Matrix.of_site(awkward_site)
    user_factors, item_factors = matrix.als(3, 3, 0.5, 0.05)
    assert_same_rows(
        recs_df.drop("title", "url"),
        matrix.best_unread(user_factors @ item_factors.T),
        1e-8,
    )
