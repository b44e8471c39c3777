"""Tests that clicks on unknown articles are split off without shuffling the matched clicks.

All clicks are synthetic.
"""

import pytest

from broadsheet.operators import joins
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import table_path
from tests.disk_use import measure_shuffle_bytes
from tests.helpers import make_df, collect_sorted_rows


def make_high_traffic_site(spark, base_dir) -> tuple[str, str, int]:
    """Write a large event log over a few articles, and metadata for most of them.

    Return both paths and the size in bytes of one full shuffle of the log.
    """
    events_path, metadata_path = (
        table_path(str(base_dir), name) for name in ("page_views", "article_meta")
    )
    spark.range(0, 150_000, 1, 2).selectExpr(
        "xxhash64(id) AS event_id",
        "md5(string(pmod(hash(id, 1), 300))) AS user_id",
        "md5(string(pmod(hash(id, 2), 200))) AS doc_id",
        "pmod(xxhash64(id, 3), 1000000000) AS event_time",
        "'day' AS log_file",
    ).write.parquet(events_path)
    null_exprs = (f"string(NULL) AS {column}" for column in ("keywords", "createtime"))
    article_exprs = "md5(string(id)) AS doc_id", "concat('topic', id % 11) AS title"
    spark.range(195).selectExpr(*article_exprs, *null_exprs).write.parquet(
        metadata_path
    )
    shuffled_df = (
        spark.read.parquet(events_path).drop("log_file").repartition("user_id")
    )
    return (
        events_path,
        metadata_path,
        measure_shuffle_bytes(
            spark, shuffled_df.write.format("noop").mode("append").save
        ),
    )


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_split_by_key_match_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = [(n % 3, key) for n, key in enumerate([None, 4, 5, *range(600)])]
    known_keys_df = make_df(
        spark, [(key,) for key in [None, 0, *range(0, 900, 2)]], "key LONG"
    )
    split_dfs = joins.split_by_key_match(
        make_df(spark, rows, "_word LONG, key LONG"), known_keys_df, "key"
    )
    for remainder, split_df in enumerate(split_dfs):
        assert collect_sorted_rows(split_df, "_word", "key") == sorted(
            r for r in rows[1:] if r[1] % 2 == remainder
        )
