"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

All rules tighten together, in `N_CUTOFF_LEVELS` steps from a lenient to a strict cutoff. For each
stratum the levels are tested in that order on documents labelled good: a level passes if an exact
binomial test shows its false rejection rate is below ``risk``, and the last passing level is used.
Fixed-sequence testing needs no correction across levels, and a Bonferroni correction is applied
across strata (Learn then Test, Angelopoulos et al. 2021). The labels are not used to design the
rules, so they are a true holdout. Everything runs in the JVM, and no text is shuffled.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    ceil,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from broadsheet.llm.frames import (
    evaluate_once,
    select_id_and_text,
    clean_labels,
    checkpoint_and_cleanup,
)
from broadsheet.operators.joins import skew_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
N_CUTOFF_LEVELS = 100


class QualityRule(NamedTuple):
    """A SQL expression over text statistics, with its lenient and strict cutoffs (both positive).

    A document fails when its value is past the cutoff in the direction of ``lenient``.
    """

    name: str
    value: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff at a level from 0 to `N_CUTOFF_LEVELS`, spaced geometrically."""
        return self.lenient * F.pow(self.strict / self.lenient, level / N_CUTOFF_LEVELS)

    def failing_level(self) -> Column:
        """Return the first level a document fails, or `N_CUTOFF_LEVELS` + 1 if it passes all."""
        ratio = greatest(expr(self.value) / self.lenient, lit(1e-12))
        fractional_level = (
            N_CUTOFF_LEVELS * log(ratio) / math.log(self.strict / self.lenient)
        )
        return least(
            greatest(floor(fractional_level) + 1, lit(0)), lit(N_CUTOFF_LEVELS + 1)
        )


DEFAULT_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.1),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.25),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 30.0, 9.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.5),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.03,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Check each document against the base rules, then the calibrated rules for its stratum.

    With probability ``confidence``, simultaneously across all strata, the calibrated rules reject
    at most ``risk`` of the good documents that pass the base rules. ``labels`` has ``doc_id`` and
    ``quality`` (1 for good). Returns one row per input row, with the `compute_text_stats` columns
    plus ``kept``, ``failed_rule`` and ``level``. Null and empty texts fail the base rules. Null is
    treated as its own stratum. A stratum with too few labels for the guarantee gets a null
    ``level``, and only the base rules apply to it.
    """
    text_stats = checkpoint_and_cleanup(compute_text_stats(docs, stratum))
    levels = calibrate_cutoffs(text_stats, labels, risk, confidence, rules)
    join_key = struct("stratum").alias("key")
    stats_with_level = skew_safe_join(
        text_stats.select("*", join_key),
        levels.select(join_key, "level"),
        "key",
        "left",
    )
    first_failure = _first_failed_rule(rules)
    failed_rule = when(col("base_failed"), "base").when(
        first_failure["level"] <= col("level"), first_failure["rule"]
    )
    return stats_with_level.select(
        *text_stats.columns,
        failed_rule.isNull().alias("kept"),
        failed_rule.alias("failed_rule"),
        "level",
    )


def compute_text_stats(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the statistics used by the quality rules over each document's full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. ``base_failed`` flags texts with fewer than
    `MIN_WORDS` words or more than `MAX_REPEAT_PERCENT` percent repeated words.
    """
    tokenized = select_id_and_text(docs, col(stratum).alias("stratum")).select(
        "*",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_matching_chars(SYMBOL_PATTERN),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": when(
            size("words") > 3, _count_repeated_words(col("words"))
        ).otherwise(0),
        "n_lines": size("lines"),
        "n_capitals": _count_matching_chars(r"\p{Lu}+"),
    }
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return tokenized.select(
        "doc_id",
        "stratum",
        xxhash64("text").alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    ).withColumn("base_failed", expr(base_failed))


def calibrate_cutoffs(
    text_stats: DataFrame,
    labels: DataFrame,
    risk: float = 0.03,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return ``n_good``, the ``allowed`` rejections, ``level`` and each rule's cutoff per stratum.

    Duplicate texts are not independent samples, so they count once. Labelled documents are
    pre-aggregated to one count per level before being partitioned by stratum.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    good_labels = clean_labels(labels, "quality").filter("label = 1")
    failure_counts = checkpoint_and_cleanup(
        skew_safe_join(text_stats.filter("NOT base_failed"), good_labels, "doc_id")
        .select(
            "stratum", "text_hash", _first_failed_rule(rules)["level"].alias("failing")
        )
        .distinct()
        .groupBy("stratum", "failing")
        .count()
    )
    alpha = (1 - confidence) / max(
        failure_counts.select("stratum").distinct().count(), 1
    )
    totals = failure_counts.groupBy("stratum").agg(F.sum("count").alias("n_good"))
    rejection_limits = with_allowed_rejections(totals, risk, alpha).withColumnRenamed(
        "stratum", "tested"
    )
    cumulative_window = Window.partitionBy("stratum").orderBy("failing")
    first_failed_level = F.min(when(col("rejected") > col("allowed"), col("failing")))
    return (
        failure_counts.withColumn("rejected", F.sum("count").over(cumulative_window))
        .join(rejection_limits, col("stratum").eqNullSafe(col("tested")))
        .groupBy("stratum", "n_good", "allowed")
        .agg(
            when(first_failed_level > 0, first_failed_level - 1)
            .cast("int")
            .alias("level")
        )
        .select("*", *(rule.cutoff(col("level")).alias(rule.name) for rule in rules))
    )


def with_allowed_rejections(totals: DataFrame, risk: float, alpha: float) -> DataFrame:
    """Add ``allowed``: the largest k with P(Binomial(``n_good``, ``risk``) <= k) <= ``alpha``.

    The value is null if no such k exists. The exact PMF is computed from the ratios of consecutive
    terms. Terms more than 12 standard deviations plus 40 from the mean are negligible in double
    precision and are skipped, so the cost is O(sqrt(n)).
    """
    n, k = col("n_good"), col("k")
    half_width = 12 * sqrt(n * risk * (1 - risk)) + 40
    k_values = sequence(
        greatest(floor(n * risk - half_width), lit(0)),
        least(ceil(n * risk + half_width), n),
    )
    stratum_window = Window.partitionBy(*totals.columns)
    cumulative_window = stratum_window.orderBy("k")
    log_ratio = when(k > 0, log((n - k + 1) / k * risk / (1 - risk))).otherwise(0.0)
    return (
        totals.withColumn("k", explode(k_values))
        .withColumn("log_term", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "term", exp(col("log_term") - F.max("log_term").over(stratum_window))
        )
        .withColumn(
            "tail",
            F.sum("term").over(cumulative_window) / F.sum("term").over(stratum_window),
        )
        .groupBy(*totals.columns)
        .agg(F.max(when(col("tail") <= alpha, k)).alias("allowed"))
    )


def _first_failed_rule(rules: Sequence[QualityRule]) -> Column:
    failures = [
        struct(rule.failing_level().alias("level"), lit(rule.name).alias("rule"))
        for rule in rules
    ]
    return array_min(array(*failures))


def _count_matching_chars(pattern: str) -> Column:
    return length(array_join(regexp_extract_all("text", lit(pattern), 0), ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(pos: Column) -> Column:
        phrase = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(phrase.alias("phrase"), pos.alias("place"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = get(trigrams, i - 1)
            following = get(trigrams, i + 1)
            return (trigram["phrase"] == previous["phrase"]) | (
                trigram["phrase"] == following["phrase"]
            )

        starts = F.filter(trigrams, is_duplicate)["place"]
        positions = transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
        return size(array_distinct(flatten(positions)))

    return evaluate_once(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        count_covered_words,
    )
