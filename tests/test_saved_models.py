"""Tests for models persisted by one job and loaded by others."""

import pytest

from broadsheet.plans import requests
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import table_path
from tests.helpers import make_df, collect_sorted_rows


def test_article_requests_do_not_require_user_requests(spark, awkward_site, tmp_path):
    requests_path = f"{tmp_path}/wanted.parquet"
    make_df(
        spark, [("a",), ("a",), ("unknown",), (None,)], "doc_id STRING"
    ).write.parquet(requests_path)
    table_names = ("page_views", "article_meta", "user_factors", "article_factors")
    events_path, metadata_path, *factor_paths = (
        table_path(awkward_site, name) for name in table_names
    )
    store_path = f"{tmp_path}/store"
    output_path = f"{tmp_path}/out"
    requests.prepare_requests(spark, events_path, metadata_path, store_path)
    responses_df = requests.answer_requests(
        spark, store_path, *factor_paths, output_path, requested_articles=requests_path
    )
    expected = [*(("a", rank) for rank in range(1, 6)), ("unknown", 0)]
    assert collect_sorted_rows(responses_df, "request_id", "rank") == expected
