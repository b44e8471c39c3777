"""Mix the sources of a corpus according to target weights.

Each source's weight determines a target word count. The target is filled with as many full epochs
as fit, followed by a weighted sample without replacement (Efraimidis and Spirakis 2006): every
document gets an exponentially distributed key divided by its quality, and documents are selected
in ascending key order until their sizes cover the remainder.

Planning shuffles only a few numbers per document. The number of sources is unbounded, and the sort
and prefix sum of a large source are distributed across tasks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    md5,
    nanvl,
    octet_length,
    raise_error,
    regexp_count,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    try_mod,
    unhex,
    when,
    xxhash64,
)

from broadsheet.llm.frames import evaluate_once, checkpoint_and_cleanup, text_or_empty
from broadsheet.operators.joins import skew_safe_join
from broadsheet.operators.ordering import number_rows, with_exclusive_prefix_sum

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MARKUP_PATTERN = r"[#*$%&|<>]"
MAX_EPOCHS = 3
# Fallback for a missing or non-positive quality score. Such documents are sampled last.
MIN_QUALITY = 1e-12

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightingFn = Callable[[DataFrame], DataFrame]


def weights_from_table(weights: DataFrame) -> WeightingFn:
    """Look up each ``weight`` by ``source``. Duplicates are summed, and unlisted sources get 0."""
    source_weights = weights.groupBy(col("source").cast("string").alias("listed")).agg(
        F.sum("weight").alias("weight")
    )
    return lambda sources: sources.join(
        source_weights, expr("source <=> listed"), "left"
    ).drop("listed")


def cyclic_weights(pattern: Sequence[float]) -> WeightingFn:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "place").rows
        pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
        return numbered.withColumn(
            "weight", lit(list(map(float, pattern)))[pattern_index]
        ).drop("place")

    return assign_weights


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN))


def prose_quality() -> Column:
    """Return a heuristic quality score in (0, 1] that penalizes markup and duplicate lines."""
    markup_ratio = regexp_count(text_or_empty(), lit(MARKUP_PATTERN)) / (
        octet_length(text_or_empty()) + 1
    )
    distinct_line_ratio = evaluate_once(
        split(text_or_empty(), "\n"),
        lambda lines: F.size(array_distinct(lines)) / F.size(lines),
    )
    return distinct_line_ratio / (1 + 100 * markup_ratio)


def plan_mix(
    docs: DataFrame,
    weighting: WeightingFn,
    budget: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    quality: Column | None = None,
    whole_documents: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mix of ``budget`` times the corpus size.

    Returns, for each row of ``docs``: ``doc_id``, ``source``, ``size`` in words, the source's
    ``source_size`` and ``target``, the number of full ``epochs`` and the total words ``taken``. The
    last copy of one document per source is truncated to meet the target exactly. With
    ``whole_documents``, that copy is instead kept or dropped, whichever is closer to the target.

    A null source is treated as a separate source, and a null or empty text has size 0. Documents
    with a null, NaN or non-positive ``quality`` are sampled last. Sampling keys are hashed from the
    seed, id, source and text, so results are deterministic under any partitioning; duplicate rows
    share a key and are selected consecutively. Long texts are counted in full, other columns are
    read only by ``quality``, and empty input returns no rows.
    """
    quality = (prose_quality() if quality is None else quality).cast("double")
    quality = greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
    size = word_count().cast("long")
    doc_stats = checkpoint_and_cleanup(
        docs.select(*_row_key_columns(), size.alias("size"), quality.alias("quality"))
    )
    sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = with_source_targets(weighting(sources), budget, max_epochs)

    uniform = (shiftrightunsigned(xxhash64(lit(seed), "digest"), 12) + 0.5) / 2.0**52
    sampling_key = -ln(uniform) / col("quality")
    # Wrap the source in a struct to make the join key null-safe.
    keyed = doc_stats.withColumns({"pool": struct("source"), "key": sampling_key})
    prefix_sums = with_exclusive_prefix_sum(
        keyed, ["pool"], ["key", "digest"], "size", "ahead"
    )
    targets = targets.select(struct("source").alias("pool"), "source_size", "target")

    # Rounding must not push a target above its cap.
    target_words = least(
        floor(col("target") + 0.5), floor(col("source_size") * max_epochs)
    )
    remaining_words = coalesce(try_mod("words", "source_size"), lit(0)) - col("ahead")
    if whole_documents:
        sampled_words = when(2 * remaining_words >= col("size"), col("size")).otherwise(
            0
        )
    else:
        sampled_words = greatest(least(remaining_words, "size"), lit(0))
    return (
        skew_safe_join(
            prefix_sums, targets.withColumn("words", target_words), "pool", "left"
        )
        .withColumn("epochs", expr("words DIV greatest(source_size, 1)"))
        .withColumn("taken", col("epochs") * col("size") + sampled_words)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "epochs",
            "taken",
            "digest",
        )
    )


def with_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``budget`` times the total size.

    Targets are capped at ``max_epochs`` times ``source_size``, and the excess is redistributed by
    weight until none exceeds its cap. If every source is capped, the mix stays under budget.
    """
    if not (0 <= budget < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError(
            "The budget and the number of epochs must be finite and not negative"
        )
    is_valid = expr("weight IS NULL OR (weight >= 0 AND weight < double('inf'))")
    weight = when(is_valid, coalesce(col("weight").cast("double"), lit(0.0))).otherwise(
        raise_error("Weights must be finite and not negative")
    )
    sources = checkpoint_and_cleanup(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    cap = col("source_size") * float(max_epochs)

    # Water-filling: ``words_per_weight`` only increases, and each iteration caps more sources.
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * words_per_weight >= cap)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget * total_size - max_epochs * capped_size) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def materialize_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source``, zero-based ``epoch`` and ``text`` for each copy in the mix.

    ``plan`` is the result of ``plan_mix`` for ``docs``. Texts without words produce no rows.
    """
    texts = docs.select(
        _row_key_columns()[-1], text_or_empty().alias("text")
    ).dropDuplicates(["digest"])
    remaining_words = col("taken") - col("epoch") * col("size")
    # Each element is a word with its leading whitespace.
    words = split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    truncated_text = array_join(F.slice(words, 1, remaining_words.cast("int")), "")
    return (
        skew_safe_join(plan.filter("taken > 0"), texts, "digest")
        .withColumn("epoch", expr("explode(sequence(0, int((taken - 1) DIV size)))"))
        .withColumn(
            "text",
            when(remaining_words < col("size"), truncated_text).otherwise(col("text")),
        )
        .select("doc_id", "source", "epoch", "text")
    )


def _row_key_columns() -> list[Column]:
    """Return ``doc_id``, ``source`` and a ``digest`` that distinguishes rows sharing an id."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    source = col("source").cast("string").alias("source")
    digest = unhex(md5(concat(to_json(struct(doc_id, source)), text_or_empty())))
    return [doc_id, source, digest.alias("digest")]
