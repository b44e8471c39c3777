"""Tests for suffix sorting, and for repeated span removal against brute-force window counts."""

from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from broadsheet.llm.suffix_sort import rank_suffixes
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

PASSAGE = generate_text("passage", 80)
LONG_TEXT = generate_text("long", 9000)
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "A" + PASSAGE[:200] + "B"),
    (2, "C" + PASSAGE[:199] + "D"),
    (3, LONG_TEXT),
    (4, "E" + LONG_TEXT[16_300:16_600] + "F" + LONG_TEXT[-200:]),
    (5, "z" * 200),
    (6, "y" * 201),
    (7, "ab" * 20_000),
    (8, PASSAGE[:120]),
    (9, PASSAGE[120:240]),
    *(
        (10 + i, generate_text(i, 20) + PASSAGE + generate_text(-i, 20))
        for i in range(40)
    ),
    *(
        (60 + i, replace_random_words(generate_text("near", 150), i, 2))
        for i in range(10)
    ),
]


def reference_repeated_spans(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                repeat_mask[i : i + width] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), list(
            zip(boundaries[::2], boundaries[1::2])
        ), remaining_bytes


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"a" * 19, b"ab" * 11, b"c"]), max_size=40
    ),
    st.integers(1, 60),
    st.integers(1, 200),
)
def test_suffix_ranks_match_builtin_sort(parts, depth, bucket_size):
    data = b"".join(parts) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    keys = [(start // bucket_size, data[start : start + depth]) for start in starts]
    sizes = np.array(
        [len(list(group)) for _, group in groupby(keys, lambda key: key[0])]
    )
    ranks = rank_suffixes(np.frombuffer(data, np.uint8), starts, sizes, depth)
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize(
    ("width", "bucket_windows"), [(200, 1 << 16), (200, 8), (9, 500)]
)
def test_spans_match_brute_force_with_and_without_salting(spark, width, bucket_windows):
    result_df = find_repeated_spans(documents(spark, ROWS), width, bucket_windows)
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_repeated_spans(ROWS, width)
    )


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    # In UTF-8, "é" and "©" end in the same byte, and "ä" and "ö" begin with the same one.
    rows = [
        (1, f"first é{PASSAGE}ä end"),
        (2, f"other ©{PASSAGE}ö fin"),
        (3, None),
        (4, "as is"),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeated_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, "first  end"), (2, "other  fin"), (3, None), (4, "as is")]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected
