"""Tests for bin completion against exhaustive search, and for lossless sequence packing."""

import os
from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from broadsheet.llm.bin_completion import (
    pack_best_fit,
    pack_bin_completion,
    bin_count_lower_bound,
)
from broadsheet.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from broadsheet.llm.queries import PACKING_TOKENIZER_FILE
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def compute_optimal_packing(lengths, capacity):
    """Return the optimal bin count by minimizing (bins, last bin load) over all subset orderings."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        predecessors = (
            (best[subset ^ 1 << i], n) for i, n in enumerate(lengths) if subset >> i & 1
        )
        best.append(
            min(
                (k, load + n) if load + n <= capacity else (k + 1, n)
                for (k, load), n in predecessors
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, lengths, capacity):
    assert Counter(chain(*bins)) == Counter(lengths)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 40) | st.integers(8, 20), max_size=11))
def test_bin_completion_is_optimal_with_large_step_budget(lengths):
    bins = pack_bin_completion(lengths, 40, 10**6)
    assert_valid_packing(bins, lengths, 40)
    assert (
        bin_count_lower_bound(lengths, 40)
        <= len(bins)
        == compute_optimal_packing(lengths, 40)
    )


@pytest.mark.parametrize(("steps", "most"), [(0, 110), (30, 110), (10_000, 90)])
def test_bin_completion_outperforms_best_fit_and_supports_early_stopping(steps, most):
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [22] * 120
    bins = pack_bin_completion(lengths, 100, steps)
    assert_valid_packing(bins, lengths, 100)
    assert len(bins) <= min(most, len(pack_best_fit(lengths, 100)))
    assert len(pack_bin_completion([5, 4, 4, 3, 2, 2], 10, 100)) < len(
        pack_best_fit([5, 4, 4, 3, 2, 2], 10)
    )


def test_sequences_contain_every_piece_exactly_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    texts = [
        "a " * 63,
        "a " * 64,
        "x ^ y^ ^^ <|endoftext|>!",
        generate_text("long", 5000),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts + [generate_text(i, 1 + i % 20) for i in range(200)]),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, *ids[start : start + 64]) for start in range(0, len(ids), 64)
        )

    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), path, 64), 64, shard_pieces=200
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        doc_spans = zip(sequence.doc_ids, pairwise([*sequence.offsets, len(ids)]))
        actual.update((doc_id, *ids[start:end]) for doc_id, (start, end) in doc_spans)
    assert actual == expected
    lengths = [len(piece) - 1 for piece in expected.elements()]
    assert len(sequences) <= 1.02 * bin_count_lower_bound(lengths, 64)


def test_identical_pieces_are_distributed_across_shards_and_keep_columns(spark):
    pieces_df = make_df(
        spark, [(4, "n", -1)] * 300, "length LONG, number STRING, offset LONG"
    )
    rows = collect_sorted_rows(
        pack_pieces(pieces_df, 8, shard_pieces=100), "sequence_id", "offset", "number"
    )
    assert len(set(rows)) == 300 and {row[1:] for row in rows} == {(0, "n"), (4, "n")}
    assert {sequence_id >> 32 for sequence_id, *_ in rows} == {0, 1, 2}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(make_df(spark, [(length,)], "length LONG"), 8)
