"""Tests for language identification on synthetic languages that share an alphabet."""

import random
import re

import pytest

from broadsheet.llm import language_id
from broadsheet.llm.language_id import identify_language, train_dictionaries
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

DOCS_SCHEMA = "doc_id LONG, text STRING, lang STRING"
LANGUAGES = ("aa", "bb", "cc")


def generate_language_text(lang, seed, n_words):
    return " ".join(
        random.Random(seed).choices(generate_text(lang, 400).split(), k=n_words)
    )


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (i, generate_language_text(lang, i, 100), lang)
        for lang in LANGUAGES
        for i in range(20)
    ]
    rows += [
        (None, generate_language_text("aa", 99, 50), "aa"),
        (1, None, "dd"),
        (2, "no language", None),
    ]
    return train_dictionaries(documents(spark, rows, DOCS_SCHEMA))


def test_training_skips_languages_without_letters_and_ranks_by_frequency(dictionaries):
    assert collect_sorted_rows(dictionaries, "rank", "lang") == list(
        enumerate(LANGUAGES, start=1)
    )


def test_identifies_unseen_texts_case_insensitively_using_full_text(
    spark, dictionaries
):
    rows = [
        (i, generate_language_text(LANGUAGES[i % 3], 1000 + i, 15).upper())
        for i in range(60)
    ]
    rows.append(
        (
            61,
            generate_language_text("aa", 0, 30)
            + " 123" * 50_000
            + " "
            + generate_language_text("bb", 0, 300),
        )
    )
    result_df = identify_language(documents(spark, rows), dictionaries)
    assert collect_sorted_rows(result_df, "doc_id", "lang") == [
        (i, LANGUAGES[i % 3]) for i, _ in rows
    ]


def test_low_margin_texts_and_texts_without_letters_are_undetermined(
    spark, dictionaries
):
    result_df = identify_language(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 €")]), dictionaries
    )
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            result_df, "doc_id", "best_lang", "margin", "lang"
        )
    }
    assert result_df.count() == len(EDGE_CASE_ROWS) + 1
    assert {predictions[doc_id] for doc_id in (1, 900, 901, 902)} == {
        ("und", 0.0, "und")
    }
    assert predictions[-906] == ("aa", 0.0, "und")


@pytest.mark.parametrize(("known", "verdict"), [((), "und"), (("bb",), "bb")])
def test_handles_fewer_than_two_languages(spark, dictionaries, known, verdict):
    docs_df = documents(spark, [(1, generate_language_text("bb", 5000, 40))])
    result_df = identify_language(
        docs_df, dictionaries.filter(dictionaries.lang.isin(*known))
    )
    assert collect_sorted_rows(result_df, "lang") == [(verdict,)]


@pytest.mark.parametrize("group_languages", [1, 2, 256])
def test_results_match_per_document_compression(spark, dictionaries, group_languages):
    texts = [
        f"{generate_language_text('aa', i, i % 7)} {generate_language_text('cc', i, i % 5)} Zz, zz!"
        for i in range(35)
    ] * 2
    expected = []
    dictionary_rows = collect_sorted_rows(dictionaries, "rank", "lang", "content")
    for doc_id, text in enumerate(texts):
        words = (
            f" {' '.join(dict.fromkeys(re.findall('[a-z]+', text.lower())))} ".encode()
        )
        (best_size, _, lang), (second_size, *_), _ = sorted(
            (
                len(language_id._build_compressor(bytes(content)).compress(words)),
                rank,
                lang,
            )
            for rank, lang, content in dictionary_rows
        )
        expected.append((doc_id, lang, (second_size - best_size) / second_size))
    result_df = identify_language(
        documents(spark, enumerate(texts)), dictionaries, 0, group_languages
    )
    assert collect_sorted_rows(result_df, "doc_id", "lang", "margin") == expected


def test_scales_to_600_languages(spark):
    rows = [(i, generate_text(i, 30), f"lang {i}") for i in range(600)]
    docs_df = documents(spark, rows, DOCS_SCHEMA)
    result_df = identify_language(docs_df, train_dictionaries(docs_df))
    assert collect_sorted_rows(result_df, "doc_id", "lang") == [
        (i, lang) for i, _, lang in rows
    ]
