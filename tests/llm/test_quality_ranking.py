"""Tests for the Bradley-Terry quality ranking and its quantile cutoff."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from broadsheet.llm import quality_ranking
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id LONG, quality INT"


def text(i):
    # Every fourth text is deliberately corrupted for the test, in one of three ways.
    clean = generate_text(i, 60 + i % 50)
    corrupted = (clean.upper(), clean.replace(" ", "### "), (clean[:30] + " ") * 15)
    return clean if i % 4 else corrupted[i % 3]


@pytest.fixture(scope="module")
def described(spark):
    return quality_ranking.extract_features(
        documents(spark, [(i, text(i)) for i in range(200)])
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 1), (3, 0), (5, 7)]
    return make_df(
        spark,
        [(i, int(i % 4 > 0)) for i in range(120)] + edge_case_labels,
        LABELS_SCHEMA,
    )


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    first, second = rng.normal(size=(2, 40_000, 3))
    first_wins = (rng.logistic(size=40_000) < (first - second) @ weights)[:, None]
    winners = np.where(first_wins, first, second)
    losers = np.where(first_wins, second, first)
    model = quality_ranking.fit_pairwise_model(winners, losers)
    np.testing.assert_allclose(model.weights, weights, atol=0.06)


def test_drops_unseen_low_quality_texts_even_with_clean_prefix(
    spark, described, labels
):
    rows = [(i, text(i)) for i in range(1000, 1100)] + [
        (0, text(1) + " ### $$$" * 200_000)
    ]
    docs_df = documents(spark, rows)
    filtered_df = quality_ranking.filter_by_quality(
        docs_df, quality_ranking.fit(described, labels)
    )
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (i,) for i, _ in rows if i % 4
    ]


def test_rejects_configured_fraction_of_corpus(described, labels):
    model = quality_ranking.fit(described, labels, reject_share=0.6)
    assert 110 <= described.filter(model.score(col("features")) < 0.5).count() <= 120


def test_edge_case_rows_get_valid_scores(spark, described, labels):
    score_col = quality_ranking.fit(described, labels).score(
        quality_ranking.text_features()
    )
    scores = collect_sorted_rows(documents(spark, EDGE_CASE_ROWS).select(score_col))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_single_class_labels_keep_all_documents(spark, described, labels):
    model = quality_ranking.fit(described, labels.filter("quality = 1"))
    assert quality_ranking.filter_by_quality(
        documents(spark, EDGE_CASE_ROWS), model
    ).count() == len(EDGE_CASE_ROWS)


def plain_features(text):
    data = text.encode()
    words = text.encode().lower().split()
    counts = [
        sum(map(data.count, byte_class.encode()))
        for byte_class in quality_ranking.BYTE_CLASSES
    ]
    byte_features = [
        (count / max(len(data), 1)) ** 0.5
        for count in [*counts, len(data) - sum(counts)]
    ]
    repeat_ratios = []
    for width in quality_ranking.REPEAT_NGRAM_SIZES:
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        repeat_ratios.append((len(ngrams) - len(set(ngrams))) / max(len(ngrams), 1))
    word_lengths = np.array([len(word) for word in words])
    n = max(len(words), 1)
    length_features = np.log1p(
        [len(words), min(len(words), 50), word_lengths.sum() / n]
    )
    return [
        *byte_features,
        *repeat_ratios,
        *length_features,
        (word_lengths <= 3).sum() / n,
        (word_lengths > 20).sum() / n,
    ]


def test_scores_match_reference_implementation(spark, described, labels):
    texts = [*(doc_text or "" for _, doc_text in EDGE_CASE_ROWS), *map(text, range(12))]
    model = quality_ranking.fit(described, labels)
    strengths = (
        np.array(list(map(plain_features, texts))) @ model.weights - model.centre
    )
    docs_df = documents(spark, enumerate(texts))
    score_col = model.score(quality_ranking.text_features())
    scores = [
        score for _, score in collect_sorted_rows(docs_df.select("doc_id", score_col))
    ]
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(model.cutoff - strengths)))


def test_keeps_all_duplicates_tied_at_quantile_cutoff(spark, labels):
    docs_df = documents(
        spark, [(i, text(i if i in range(0, 20, 4) else 1)) for i in range(100)]
    )
    model = quality_ranking.fit(
        quality_ranking.extract_features(docs_df), labels.filter("doc_id < 20"), 0.5
    )
    assert quality_ranking.filter_by_quality(docs_df, model).count() == 95
