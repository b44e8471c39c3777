"""Test global row numbering, ranking with ties and both train/test split strategies."""

import math
import random

import pytest

from broadsheet.operators import splits
from broadsheet.operators.ordering import top_n_with_ties, number_rows
from tests.helpers import make_df, collect_sorted_rows

EVENTS_SCHEMA = "event_time BIGINT, event_id BIGINT"


def test_row_numbers_are_contiguous_and_hot_key_spans_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "9"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys = spark.range(0, 3000, 1, 12).selectExpr(
        "IF(id % 2 = 0, 500, (id * 7) % 1000) AS key"
    )
    numbered_df, count = number_rows(keys, ["key"], "number")

    row_numbers, ordered_keys = zip(*collect_sorted_rows(numbered_df, "number", "key"))
    assert (
        count == 3000
        and row_numbers == tuple(range(1, 3001))
        and list(ordered_keys) == sorted(ordered_keys)
    )
    assert (
        numbered_df.filter("key = 500")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        >= 3
    )


def test_top_n_includes_ties_at_cutoff(spark):
    values = [9.0, 7.0, 7.0, 7.0, 1.0, None, math.nan]
    df = make_df(
        spark, [*(("a", v) for v in values), ("b", None)], "who STRING, value DOUBLE"
    )
    top_rows = collect_sorted_rows(
        top_n_with_ties(df, ["who"], "value", 3), "rank", "value"
    )
    assert top_rows == [(1, 9.0), (2, 7.0), (2, 7.0), (2, 7.0)]


@pytest.mark.parametrize("fraction", [0.8, 0.29, 0, 1])
def test_split_by_fraction_is_exact(spark, fraction):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 3599, 3600, 3601, 7199]), rng.randrange(3)) for _ in range(100)
    ]
    train_size = round(100 * fraction)
    expected = [
        (*row, "train" if n < train_size else "test")
        for n, row in enumerate(sorted(rows))
    ]
    result = splits.split_by_fraction(make_df(spark, rows, EVENTS_SCHEMA), fraction)
    assert collect_sorted_rows(result) == sorted(expected)


def test_split_last_days_uses_site_timezone_across_dst_change(spark):
    # Oslo time: the start of 27 March 2017, the last and first seconds of the preceding
    # 23-hour day, and the second before that day starts.
    rows = [(1490565600, 8), (1490565599, 7), (1490482800, 6), (1490482799, 5)]
    for days, test_ids in ((1, [8]), (2, [6, 7, 8])):
        holdout_df = splits.split_last_days(
            make_df(spark, rows, EVENTS_SCHEMA), days
        ).filter("split = 'test'")
        assert collect_sorted_rows(holdout_df, "event_id") == [(n,) for n in test_ids]
