"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from broadsheet.llm import jaccard_join
from broadsheet.llm.components import connected_components
from broadsheet.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)
from broadsheet.llm.signatures import compute_set_signatures
from broadsheet.llm.sparse_product import compute_overlap_matrix
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    LOWER_ASCII,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

NUMBERED_WORDS = [f"w{i}" for i in range(400)]
ROWS = [
    *EDGE_CASE_ROWS,
    # Pairs with a Jaccard similarity of exactly 0.9 and just below it.
    (1, " ".join(f"v{i}" for i in range(12))),
    (2, " ".join(f"V{i}" for i in range(11))),
    (3, "\t".join(f"v{i}" for i in range(10))),
    (4, "two words"),
    (5, " TWO\nwords "),
    (6, generate_text("long", 20_000)),
    (7, replace_random_words(generate_text("long", 20_000), 0, 100)),
    (8, "x" * 5000 + "a"),
    (9, "x" * 5000 + "b"),
    # A transitive chain of near-duplicates whose endpoints are dissimilar.
    *((100 + i, " ".join(NUMBERED_WORDS[4 * i : 4 * i + 100])) for i in range(30)),
    # A dense cluster where some pairs meet the threshold and most fall just below it.
    *(
        (200 + i, replace_random_words(generate_text("crowd", 150), i, 1 + i % 4))
        for i in range(120)
    ),
    *(
        (400 + i, generate_text(i, 30) + " " + generate_text("shared", 60))
        for i in range(40)
    ),
    *((500 + i, generate_text("copy", 40)) for i in range(40)),
]


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER_ASCII))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = {}
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        similarity = Fraction(
            overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap or 1
        )
        if similarity >= threshold:
            edges[i, j] = float(similarity)
    groups = [{i} for i in range(len(rows))]
    for i, j in edges:
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return edges, [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"),
    [(3, "0.9", 512), (3, "0.9", 4), (5, "0.8", 16)],
)
def test_groups_match_brute_force_for_any_block_size(
    spark, width, threshold, block_rows
):
    result_df = find_near_duplicate_groups(
        documents(spark, ROWS), width, float(threshold), block_rows
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_jaccard_join(ROWS, width, Fraction(threshold))[1]
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = ROWS[len(EDGE_CASE_ROWS) :]
    pairs_df, members_df = similar_pairs(documents(spark, rows), block_rows=16)
    edges, _ = brute_force_jaccard_join(rows, 5, Fraction("0.8"))
    expected = [
        (rows[i][0], rows[j][0], s) for (i, j), s in edges.items() if rows[i][0] < 500
    ]
    assert collect_sorted_rows(pairs_df) == sort_rows(expected)
    assert collect_sorted_rows(members_df) == [
        (doc_id, min(doc_id, 500)) for doc_id, _ in rows
    ]


def test_dedup_keeps_lowest_id_and_texts_without_words(spark):
    text = generate_text("kept", 200)
    rows = [
        (None, text),
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (4, None),
        (5, ""),
        *[(6, "x")] * 2,
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == rows[2:6]


def test_overlap_matrix_matches_matmul_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    matrix = rng.random((120, 5000)) < np.geomspace(0.001, 0.9, 5000)
    overlaps = compute_overlap_matrix(np.nonzero(matrix)[1], matrix.sum(axis=1))
    np.testing.assert_array_equal(
        np.triu(overlaps, 1), np.triu(1 * matrix @ matrix.T, 1)
    )


def test_path_and_star_graphs_form_two_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(2000, 1000 + i) for i in range(100)]
    components = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, edges, "a LONG, b LONG")),
            "node",
            "component",
        )
    )
    assert len(components) == 162 and len(set(components.values())) == 2
    assert all(components[a] == components[b] for a, b in edges)


@given(st.integers(1, 300), st.integers(0, 40), st.integers(0, 40), st.integers(0, 9))
def test_sets_exactly_at_threshold_share_a_signature(overlap, only_a, only_b, seed):
    threshold = Fraction(overlap, overlap + only_a + only_b)
    signatures_a, own_a = compute_set_signatures(
        np.arange(-only_a, overlap), threshold, seed
    )
    signatures_b, own_b = compute_set_signatures(
        np.arange(overlap + only_b), threshold, seed
    )
    assert set(signatures_a[own_a]) & set(signatures_b) or set(signatures_a) & set(
        signatures_b[own_b]
    )


def make_templated_text(seed: int, changed_word: int | None = None) -> str:
    """Generate 120 words where every fourth has four variants, so that no shingle is rare."""
    rng = random.Random(seed)
    choices = ((rng.randrange(4) + (pos == changed_word)) % 4 for pos in range(120))
    return " ".join(
        f"w{pos}" + (f"-{c}" if pos % 4 == 0 else "") for pos, c in enumerate(choices)
    )


def test_join_cost_scales_near_linearly_on_templated_texts(
    spark, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": "8"})
    row_counts = []
    pair_blocks = jaccard_join._TiledSimilarityJoin._pair_blocks

    def pair_blocks_spy(similarity_join, members):
        row_counts.append(pair_blocks(similarity_join, members).count())
        return pair_blocks(similarity_join, members)

    monkeypatch.setattr(
        jaccard_join._TiledSimilarityJoin, "_pair_blocks", pair_blocks_spy
    )
    for size in (4_000, 16_000):
        rows = [(i, make_templated_text(i)) for i in range(size)]
        rows += [
            (size + i, make_templated_text(i, changed_word=4 * (i % 30)))
            for i in range(200)
        ]
        result_df = find_near_duplicate_groups(documents(spark, rows), 3, 0.9)
        assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
            (i, i % size) for i, _ in rows
        ]
    assert row_counts[1] <= 6 * row_counts[0]
