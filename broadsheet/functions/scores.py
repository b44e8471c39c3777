"""Deterministic score comparison.

Floating-point sums depend on summation order, which changes with the partitioning. Scores are
therefore rounded to nine decimal places for ranking and threshold checks, so that equal scores
tie on every run and ties are broken by id.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

ROUNDING_SCALE = 1e9
# Scores that differ by more than this never tie. Pruning bounds include this margin.
TIE_TOLERANCE = 2 / ROUNDING_SCALE


def order_by_score_sql(score: str, tie_breaker: str) -> str:
    """Return the SQL ordering by rounded ``score``, descending, then by ``tie_breaker``."""
    return f"floor({score} * {ROUNDING_SCALE}D + 0.5D) DESC, {tie_breaker}"


def min_passing_score(threshold: float) -> float:
    """Return the lowest score that meets ``threshold`` after rounding."""
    return threshold - 0.5 / ROUNDING_SCALE


def meets_threshold(score: str, threshold: float) -> Column:
    """Return a boolean column that is true where the rounded score is at least ``threshold``."""
    return col(score) >= min_passing_score(threshold)


def harmonic_mean(left: str, right: str) -> Column:
    """Return the harmonic mean of two rates, or null if both are 0."""
    return expr(f"try_divide(2 * {left} * {right}, {left} + {right})")
