"""Tests for text quality statistics and the statistical guarantee of the calibrated cutoffs."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate

from broadsheet.llm.quality_rules import (
    N_CUTOFF_LEVELS,
    DEFAULT_RULES,
    with_allowed_rejections,
    apply_quality_rules,
    compute_text_stats,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

DOCS_SCHEMA = "doc_id LONG, text STRING, lang STRING"
LABELS_SCHEMA = "doc_id LONG, quality INT"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_text_stats_match_reference_implementation(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "same\nsame\n\n \n \nsame\r\n<#> 5% & $|*",
        generate_text("half", 25)
        + " "
        + generate_text("rest", 50)
        + " "
        + generate_text("half", 25),
        generate_text("long", 40_000, "ab"),
    ]
    rows = [
        (doc_id, text, None) for doc_id, text in [*EDGE_CASE_ROWS, *enumerate(texts)]
    ]
    expected = sort_rows((doc_id, *reference_counts(text)) for doc_id, text, _ in rows)
    assert (
        collect_sorted_rows(
            compute_text_stats(documents(spark, rows, DOCS_SCHEMA)),
            "doc_id",
            *COUNT_COLUMNS,
        )
        == expected
    )


def test_allowed_rejections_match_exact_binomial_cdf(spark):
    risk, alpha = Fraction(1, 20), Fraction(1, 80)

    def max_rejections(n):
        pmf = (
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            for k in range(n // 20 + 1)
        )
        return max(
            (k for k, cdf in enumerate(accumulate(pmf)) if cdf <= alpha), default=None
        )

    sample_sizes = [1, 85, 86, 200, 1000, 7000]
    totals_df = make_df(spark, [(n,) for n in sample_sizes], "n_good LONG")
    result_df = with_allowed_rejections(totals_df, float(risk), float(alpha))
    assert collect_sorted_rows(result_df) == [
        (n, max_rejections(n)) for n in sample_sizes
    ]


def test_cutoffs_are_calibrated_per_stratum_on_good_documents(spark):
    rng = random.Random(1)

    def make_text(seed, n_symbols):
        return generate_text(seed, 100) + "#" * n_symbols

    # Good documents contain up to 10 symbols in one stratum and up to 60 in the null stratum.
    strata = {"plain": 10, None: 60}
    good_rows = [
        (
            1000 * stratum_index + i,
            make_text((lang, i), rng.randint(0, max_symbols)),
            lang,
        )
        for stratum_index, (lang, max_symbols) in enumerate(strata.items())
        for i in range(800)
    ]
    probe_rows = [
        (5000 + i, make_text(i, 30), lang)
        for i, lang in enumerate([*strata, "unlabelled"])
    ]
    labels = [(doc_id, 1) for doc_id, *_ in good_rows if doc_id % 2] + [
        (5002, 1),
        (1, None),
        (None, 1),
    ]
    docs_df = documents(
        spark, good_rows + probe_rows + [(6000, None, "plain")], DOCS_SCHEMA
    )
    result_df = apply_quality_rules(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), risk=0.1
    )

    rows = collect_sorted_rows(result_df, "doc_id", "stratum", "kept", "failed_rule")
    for lang in strata:
        held_out_kept = [
            kept for doc_id, stratum, kept, _ in rows[:1600:2] if stratum == lang
        ]
        assert 0.9 <= sum(held_out_kept) / len(held_out_kept)
    expected = [(False, "symbols"), (True, None), (True, None), (False, "base")]
    assert [row[2:] for row in rows[1600:]] == expected


@cache
def failing_levels(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = reference_counts(
        text
    )
    metrics = {
        "symbols": n_symbols / n_words,
        "capitals": sum(map(str.isupper, text)) / word_chars,
        "duplicate_lines": n_dup_lines
        / sum(bool(line.strip()) for line in text.split("\n")),
        "repeated_words": n_repeat_words / n_words,
        "long_words": word_chars / n_words,
        "short_words": word_chars / n_words,
    }
    return {
        level
        for name, _, lenient, strict in DEFAULT_RULES
        for level in range(N_CUTOFF_LEVELS + 1)
        for cutoff in [lenient * (strict / lenient) ** (level / N_CUTOFF_LEVELS)]
        if (metrics[name] > cutoff if lenient > strict else metrics[name] < cutoff)
    }


def reference_level(good_texts, risk, alpha):
    n, strictest_level = len(good_texts), None
    for level in range(N_CUTOFF_LEVELS + 1):
        n_rejected = sum(level in failing_levels(text) for text in good_texts)
        p_value = sum(
            math.comb(n, k) * risk**k * (1 - risk) ** (n - k)
            for k in range(n_rejected + 1)
        )
        if p_value > alpha:
            break
        strictest_level = level
    return strictest_level


def test_levels_and_decisions_match_reference_calibration(spark):
    rng = random.Random(2)

    def make_text(seed, noise_scale):
        amount = int(rng.expovariate(1 / noise_scale))
        corruptions = [
            "#" * amount,
            "X" * 9 * amount,
            "\nagain" * amount,
            "o" * 40 * amount,
        ]
        return generate_text(seed, 101) + rng.choice(corruptions)

    strata = {"calm": (300, 2), None: (300, 9), "wild": (200, 150), "few": (12, 2)}
    texts = [
        (make_text((s, i), noise_scale), s)
        for s, (n, noise_scale) in strata.items()
        for i in range(n)
    ]
    rows = [(1000 + i, *row) for i, row in enumerate(texts)]
    rows += (
        rows[:40]
        + [(None, *row) for row in texts[::20]]
        + [(*row, "calm") for row in EDGE_CASE_ROWS]
    )
    labels_by_id = {1000 + i: rng.choice([1, 1, 1, 0, None]) for i in range(len(texts))}
    conflicting_labels = [(doc_id, 0) for doc_id in range(1000, 1030)]

    good_texts = defaultdict(set)
    for doc_id, doc_text, lang in rows:
        if (labels_by_id | dict(conflicting_labels)).get(
            doc_id
        ) and not reference_counts(doc_text)[-1]:
            good_texts[lang].add(doc_text)
    risk = Fraction(1, 10)
    alpha = Fraction(1, 20) / len(good_texts)
    levels = {lang: reference_level(good_texts[lang], risk, alpha) for lang in strata}
    assert levels["few"] is None and levels[None] < levels["calm"] < N_CUTOFF_LEVELS

    def passes_rules(doc_text, lang):
        return not reference_counts(doc_text)[-1] and levels[
            lang
        ] not in failing_levels(doc_text)

    labels_df = make_df(
        spark, [*labels_by_id.items(), *conflicting_labels], LABELS_SCHEMA
    )
    result_df = apply_quality_rules(
        documents(spark, rows, DOCS_SCHEMA), labels_df, risk=float(risk)
    )
    expected = sort_rows(
        (doc_id, levels[lang], passes_rules(doc_text, lang))
        for doc_id, doc_text, lang in rows
    )
    assert collect_sorted_rows(result_df, "doc_id", "level", "kept") == expected


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    docs_df = documents(
        spark, [(i, generate_text(0, 60), "en") for i in range(300)], DOCS_SCHEMA
    )
    result_df = apply_quality_rules(
        docs_df, make_df(spark, [(i, 1) for i in range(300)], LABELS_SCHEMA)
    )
    assert set(collect_sorted_rows(result_df, "level", "kept")) == {(None, True)}
