"""Tests for queries on small synthetic datasets with hand-computed expected results."""

import json
from datetime import date

import pytest

from broadsheet.operators import histories, hybrid
from broadsheet.operators.popularity import most_read
from tests.helpers import make_df, collect_sorted_rows, write_table

SCORES_SCHEMA = "user_id STRING, doc_id STRING, score DOUBLE"
DAY = 86_400


def site(base_dir, **tables):
    for name, rows in ({"stop_words": []} | tables).items():
        write_table(base_dir, name, rows)
    return str(base_dir)


def test_blending_normalizes_each_source_by_user_max_score(spark):
    collaborative_df = make_df(
        spark, [("u", "a", 0.2), ("u", "b", 0.1), ("v", "a", 3.0)], SCORES_SCHEMA
    )
    content_df = make_df(spark, [("u", "b", 0.8), ("u", "c", 0.2)], SCORES_SCHEMA)
    assert collect_sorted_rows(
        hybrid.blend_candidates(collaborative_df, content_df)
    ) == [
        ("u", 1, "b", 0.75, 0.5, 1.0),
        ("u", 2, "a", 0.5, 1.0, 0.0),
        ("u", 3, "c", 0.125, 0.0, 0.25),
        ("v", 1, "a", 0.5, 1.0, 0.0),
    ]


def test_most_read_backfills_after_excluding_read_articles(spark):
    pairs = [
        ("u", "a"),
        ("u", "b"),
        ("u", "c"),
        ("v", "a"),
        ("v", "b"),
        ("w", "a"),
        ("w", "d"),
    ]
    reads_df = make_df(spark, pairs, "user_id STRING, doc_id STRING")
    recs_df = most_read(reads_df, 2, make_df(spark, [("u",), ("v",)], "user_id STRING"))
    assert collect_sorted_rows(recs_df.drop("score")) == [
        ("u", 1, "d"),
        ("v", 1, "c"),
        ("v", 2, "d"),
    ]


def test_heavy_user_segments_are_bounded_and_concatenate_to_full_history(spark):
    # Local midnight is at 23:00 UTC. Each event appears seven times.
    events_df = spark.range(70).selectExpr(
        "'train' AS split",
        "'u' AS user_id",
        "id DIV 7 AS event_id",
        "string(id DIV 7) AS doc_id",
        f"{DAY - 3604} + id DIV 7 AS event_time",
    )
    segments = collect_sorted_rows(
        histories.build_history_segments(events_df, 20),
        "local_date",
        "piece_no",
        "event_ids",
    )
    segment_sizes = [
        (local_date.day, segment_no, len(ids))
        for local_date, segment_no, ids in segments
    ]
    assert segment_sizes == [(1, 1, 20), (1, 2, 8), (2, 1, 20), (2, 2, 20), (2, 3, 2)]
    full_history = histories.build_user_histories(events_df).first()
    assert [
        event_id for *_, ids in segments for event_id in ids
    ] == full_history.event_ids
