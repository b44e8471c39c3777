"""Score cutoff selection from a histogram of all document scores."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, greatest, least, lit

from broadsheet.operators.joins import skew_safe_join

BIN_WIDTH = 1 / 64
# Out-of-range scores are clamped to the outermost bins, which bounds the collected histogram.
MAX_BIN = 1 << 14


class Cutoffs(NamedTuple):
    """Candidate cutoffs in ascending order; a score at or above a cutoff is predicted as label 1.

    For each cutoff, ``quantiles`` holds the fraction of all documents below it and ``errors`` the
    number of labeled documents it misclassifies.
    """

    values: np.ndarray
    quantiles: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, scores: DataFrame, labels: DataFrame) -> "Cutoffs":
        """Build candidate cutoffs from ``doc_id`` and ``score`` rows.

        There is one cutoff between each pair of consecutive non-empty bins and one at each end.
        """
        bin_position = least(
            greatest(col("score") / BIN_WIDTH, lit(-MAX_BIN)), lit(MAX_BIN)
        )
        label = col("label")
        histogram = (
            skew_safe_join(scores, labels, "doc_id", "left")
            .groupBy(floor(bin_position))
            .agg(count("*"), count_if(label == 0), count_if(label == 1))
            .collect()
        )
        if not histogram:
            return cls(np.zeros(1), np.zeros(1), np.zeros(1))
        bins, *counts = np.array(sorted(histogram)).T
        cum_docs, cum_negatives, cum_positives = (
            np.append(0, np.cumsum(bin_counts)) for bin_counts in counts
        )
        edges = np.concatenate(
            [bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1]
        )
        return cls(
            edges * BIN_WIDTH,
            cum_docs / cum_docs[-1],
            cum_positives + cum_negatives[-1] - cum_negatives,
        )

    def agreeing_quantile(self) -> float:
        """Return the quantile with the fewest misclassifications, taking the middle one on ties."""
        best_indices = np.flatnonzero(self.errors == self.errors.min())
        return float(self.quantiles[best_indices[(len(best_indices) - 1) // 2]])

    def at(self, quantile: float) -> float:
        """Return the highest cutoff with at most this fraction of the documents below it."""
        return float(
            self.values[np.searchsorted(self.quantiles, quantile, "right") - 1]
        )
