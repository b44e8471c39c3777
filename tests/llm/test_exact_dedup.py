"""Tests for exact deduplication using content-defined chunking."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from broadsheet.llm import exact_dedup
from broadsheet.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LOWER_ASCII,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)

LONG_TEXT = generate_text("long", 30_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, LONG_TEXT),
    (2, LONG_TEXT.upper()),
    (3, LONG_TEXT[:-1] + "#"),
    (4, "Été"),
    (5, "éTé"),
    (6, "été"),
    (7, "x" * 100_000),
    (8, "x" * 100_001),
    (None, "X"),
    *((doc_id, "a hot text.\n") for doc_id in range(100, 160)),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER_ASCII)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    ("bits", "broadcast_bytes"), [(64, 1 << 20), (1, 1 << 20), (1, 0)]
)
def test_groups_are_exact_despite_fingerprint_collisions(
    spark, monkeypatch, bits, broadcast_bytes
):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    result_df = find_exact_duplicates(documents(spark, ROWS), fingerprint_bits=bits)
    assert collect_sorted_rows(result_df) == sort_rows(reference_exact_dedup(ROWS))


def test_insertion_changes_only_nearby_chunks(spark):
    rows = [(1, LONG_TEXT), (2, "One more sentence. " + LONG_TEXT)]
    chunks_df = documents(spark, rows).select("doc_id", split_into_chunks(col("text")))
    (_, before), (_, after) = collect_sorted_rows(chunks_df)
    assert "".join(before) == LONG_TEXT and len(before) > 100
    assert len(set(after) - set(before)) <= 2


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        (row[0],) for row in reference_exact_dedup(ROWS) if row[3]
    )
