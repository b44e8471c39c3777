"""A learning-to-rank quality classifier based on the Bradley-Terry model.

A document's strength is a linear function of its full-text features, and it is preferred over
another with probability sigmoid(difference in strength). The weights minimize the logistic loss on
the feature differences of preference pairs. Differences do not determine an intercept, so the
cutoff between high and low quality is a quantile of the strengths of all documents.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, exp, lit, zip_with

from broadsheet.llm import arrays
from broadsheet.llm.cutoffs import Cutoffs
from broadsheet.llm.frames import (
    sample_by_hash,
    select_id_and_text,
    clean_labels,
    checkpoint_and_cleanup,
    text_or_empty,
)
from broadsheet.llm.words import hash_shingles, hash_words
from broadsheet.operators.joins import skew_safe_join

# Byte classes whose relative frequencies are features. All other bytes form one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>",
)
REPEAT_NGRAM_SIZES = (1, 2, 4)
N_FEATURES = len(BYTE_CLASSES) + len(REPEAT_NGRAM_SIZES) + 6
PENALTY = 1e-4
NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the minimum strength for a document to count as high quality."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    centre: float = 0.0
    cutoff: float = 0.0

    def strength(self, features: Column) -> Column:
        """Return the Bradley-Terry strength, which is 0 for the average training document."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(-self.centre), lambda acc, term: acc + term)

    def score(self, features: Column) -> Column:
        """Return the probability of outranking a document at the cutoff; >= 0.5 is high quality."""
        return 1 / (1 + exp(self.cutoff - self.strength(features)))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each input row. An empty text has all-zero features."""
    return checkpoint_and_cleanup(
        select_id_and_text(docs).select("doc_id", text_features().alias("features"))
    )


def fit(
    doc_features: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_size: int = 20_000,
    n_pairs: int = 100_000,
) -> QualityModel:
    """Train on ``n_pairs`` pairs, each preferring a document with ``quality`` 1 over one with 0.

    Pairs are sampled from at most ``sample_size`` distinct documents per label. The cutoff is the
    ``reject_share`` quantile of all document strengths, defaulting to the quantile that agrees best
    with the full label set. If either class is missing, every document scores 0.5 and is kept.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    labels = clean_labels(labels, "quality")
    labelled = checkpoint_and_cleanup(
        skew_safe_join(doc_features, labels, "doc_id").drop("doc_id").distinct()
    )
    positives, negatives = (
        _sample_features(labelled.filter(f"label = {label}"), sample_size)
        for label in (1, 0)
    )
    if not (len(positives) and len(negatives)):
        return QualityModel()
    rng = np.random.default_rng(0)
    model = fit_pairwise_model(
        rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs)
    )
    strengths = doc_features.select(
        "doc_id", model.strength(col("features")).alias("score")
    )
    cutoffs = Cutoffs.of(strengths, labels)
    quantile = cutoffs.agreeing_quantile() if reject_share is None else reject_share
    return replace(model, cutoff=cutoffs.at(quantile))


def fit_pairwise_model(winners: np.ndarray, losers: np.ndarray) -> QualityModel:
    """Minimize the L2-regularized pairwise logistic loss by Newton's method with step halving."""
    all_features = np.concatenate([winners, losers])
    scale = np.maximum(all_features.std(axis=0), 0.01)
    diffs = (winners - losers) / scale

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -diffs @ weights).mean() + PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(diffs.shape[1])
    for _ in range(NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = PENALTY * weights - misrank_prob @ diffs / len(diffs)
        hessian = (diffs.T * (misrank_prob * (1 - misrank_prob))) @ diffs / len(diffs)
        step = np.linalg.solve(hessian + PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    weights /= scale
    return QualityModel(
        tuple(weights.tolist()), float(all_features.mean(axis=0) @ weights)
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows that score at least 0.5, preserving all columns. Does not shuffle."""
    return docs.filter(model.score(text_features()) >= 0.5)


def text_features() -> Column:
    """Compute language-agnostic character class, length and repetition features of ``text``."""
    return arrow_udf(_compute_feature_array, "array<double>")(text_or_empty())


def _sample_features(labelled: DataFrame, sample_size: int) -> np.ndarray:
    rows = sample_by_hash(labelled, "features", sample_size).collect()
    return np.array([row.features for row in rows])


def _compute_feature_array(texts: pa.Array) -> pa.Array:
    chunks = arrays.slice_by_weight(arrays.byte_lengths(texts), arrays.MAX_BATCH_BYTES)
    values = np.concatenate(
        [[], *(_compute_feature_matrix(texts[chunk]).ravel() for chunk in chunks)]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * N_FEATURES, values
    )


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    byte_to_class = np.full(256, len(BYTE_CLASSES))
    for class_index, chars in enumerate(BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_index
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = byte_counts @ np.eye(len(BYTE_CLASSES) + 1)[byte_to_class]

    words = hash_words(texts)
    text_indices = arrays.owners(words.counts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / n_words

    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None]),
            *(
                _duplicate_ngram_ratio(*hash_shingles(words, ngram_size))
                for ngram_size in REPEAT_NGRAM_SIZES
            ),
            np.log1p(words.counts),
            np.log1p(np.minimum(words.counts, 50)),
            np.log1p(mean_per_text(words.lengths)),
            mean_per_text(words.lengths <= 3),
            mean_per_text(words.lengths > 20),
        ]
    )


def _duplicate_ngram_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    duplicate_counts = [
        np.count_nonzero(text_hashes[1:] == text_hashes[:-1])
        for text_hashes in sorted_hashes
    ]
    return duplicate_counts / np.maximum(counts, 1)
