"""Tests for BM25 search against exhaustive scoring. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from broadsheet.llm import interval_search, lexical_search
from broadsheet.llm.interval_search import PostingLists, search_top_k
from broadsheet.llm.lexical_search import Bm25Params, build_index, search
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LOWER_ASCII,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
)

QUERY_SCHEMA = "item_id LONG, text STRING"


def extract_terms(text):
    return re.findall(lexical_search.TERM_PATTERN, (text or "").translate(LOWER_ASCII))


def reference_search(docs, queries, k, k1=8, b=90):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(docs)
    total_terms = sum(counts.total() for _, counts in docs)
    doc_freq = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        for term in doc_freq
    }
    terms_by_item = defaultdict(set)
    for item_id, text in queries:
        terms_by_item[item_id].update(extract_terms(text))
    for item_id, terms in terms_by_item.items():
        scores = []
        for doc_id, counts in docs:
            length_norm = 100 - b + b * counts.total() * n_docs // total_terms
            matches = ((idf[term], counts[term]) for term in terms & counts.keys())
            score = sum(
                w * (10**9 * tf // (1000 * tf + k1 * length_norm)) for w, tf in matches
            )
            scores.append((doc_id, score))
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:k], start=1)
            if hit[1] > 0
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    rows = [(i, generate_text(i, rng.randint(1, 90), "abcD1æ_")) for i in range(400)]
    rows += [(500 + i, "the same text over and over") for i in range(200)]
    rows += [
        (None, "the same text over and over"),
        (800, generate_text(0, 40_000, "abcD1æ_")),
        *EDGE_CASE_ROWS,
    ]
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="module")
def items():
    rows = [(i, generate_text(f"query {i}", 1 + i, "abcd1æ_")) for i in range(25)]
    rows += [
        (30, "SAME same text"),
        (31, "unheard"),
        (32, generate_text(0, 9000, "abcd1")),
    ]
    return rows + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("shard_bytes", "limits"),
    [
        (lexical_search.SHARD_BYTES, {}),
        (9_000, {"block_terms": 2_000}),
        (9_000, {"block_terms": 2_000, "max_broadcast_bytes": 0}),
    ],
    ids=["defaults", "many shards", "shuffled queries"],
)
def test_search_matches_exhaustive_scoring(
    spark, tmp_path, corpus, items, shard_bytes, limits
):
    build_index(documents(spark, corpus), shard_bytes).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = documents(spark, items, QUERY_SCHEMA)
    assert collect_sorted_rows(search(index_df, queries_df, **limits)) == sort_rows(
        reference_search(corpus, items, 10)
    )


def test_incremental_index_ranks_same_as_full_build(spark, tmp_path, corpus, items):
    for batch in (corpus[:450], [], corpus[450:]):
        build_index(documents(spark, batch)).write.parquet(str(tmp_path), mode="append")
    result_df = search(
        spark.read.parquet(str(tmp_path)), documents(spark, items, QUERY_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_search(corpus, items, 10)
    )


def test_top_k_and_bm25_params_are_configurable(spark, corpus, items):
    index_df = build_index(documents(spark, corpus), 20_000).cache()
    result_df = search(
        index_df, documents(spark, items, QUERY_SCHEMA), 300, Bm25Params(12, 75)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_search(corpus, items, 300, 12, 75)
    )


def test_term_in_nearly_every_document_scores_zero(spark):
    index_df = build_index(
        documents(spark, [(i, "same") for i in range(70_000)]).coalesce(1)
    ).cache()
    assert index_df.count() == 2
    assert (
        search(index_df, documents(spark, [(1, "same")], QUERY_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    ("docs", "queries"), [([], ["a"]), (["a"], []), ([None, "..."], ["a"])]
)
def test_empty_index_or_queries_return_no_rows(spark, docs, queries):
    index_df = build_index(documents(spark, enumerate(docs)))
    assert (
        search(index_df, documents(spark, enumerate(queries), QUERY_SCHEMA)).collect()
        == []
    )


def search_posting_lists(posting_lists, k, min_score=1):
    posting_lists = sorted(posting_lists, key=len, reverse=True)
    docs, impacts = np.array(
        [
            posting
            for posting_list in posting_lists
            for posting in sorted(posting_list.items())
        ]
    ).T
    postings = PostingLists(np.array(list(map(len, posting_lists))), docs, impacts)
    term_counts = np.array([len(posting_lists)])
    min_scores = np.array([min_score])
    return search_top_k(
        postings, np.arange(len(posting_lists)), term_counts, min_scores, k
    )


DOCUMENT_STRATEGY = st.integers(0, 40) | st.just(interval_search.MAX_DOCUMENTS - 1)
POSTINGS_STRATEGY = st.dictionaries(DOCUMENT_STRATEGY, st.integers(0, 4), min_size=1)


@given(
    st.lists(POSTINGS_STRATEGY, min_size=1, max_size=5),
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_interval_search_matches_summed_posting_lists(posting_lists, k, min_score):
    totals = sum(map(Counter, posting_lists), Counter())
    expected = sorted(
        (-score, doc) for doc, score in totals.items() if score >= min_score
    )[:k]
    hits = search_posting_lists(posting_lists, k, min_score)
    assert list(zip(-hits.scores, hits.docs)) == expected


def test_score_bounds_prune_most_documents():
    rng = random.Random(4)
    common_postings = {doc: rng.randint(1, 100) for doc in range(50_000)}
    rare_postings = {
        doc: rng.randint(1000, 5000) for doc in rng.sample(range(50_000), 200)
    }
    assert search_posting_lists([common_postings, rare_postings], 10).scored < 200


def test_most_tied_documents_are_pruned():
    hits = search_posting_lists([dict.fromkeys(range(50_000), 7)] * 2, 10)
    assert list(hits.docs) == list(range(10)) and hits.scored < 500
