"""Test the source audit against a reference that tokenizes every text. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from broadsheet.llm import chunk_terms, source_divergence
from broadsheet.llm.source_divergence import audit_sources
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import LOWER_ASCII, EDGE_CASE_ROWS, documents, generate_text

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING"


def extract_terms(text):
    return re.findall(chunk_terms.TERM_PATTERN, (text or "").translate(LOWER_ASCII))


def reference_frequencies(rows):
    doc_freqs = defaultdict(Counter)
    term_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        doc_freqs[lang or "", source or ""].update(set(extract_terms(text)))
        term_freqs[lang or "", source or ""].update(extract_terms(text))
    return doc_freqs, term_freqs


def reference_audit(doc_freqs, term_freqs, min_documents, top_terms):
    def smoothed_shares(counts, vocabulary):
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    for (lang, source), counts in term_freqs.items():
        lang_groups = [group for group in term_freqs if group[0] == lang]
        lang_doc_freqs = sum((doc_freqs[group] for group in lang_groups), Counter())
        vocabulary = [
            term for term, count in lang_doc_freqs.items() if count >= min_documents
        ]
        shares = smoothed_shares(counts, vocabulary)
        baseline = smoothed_shares(
            sum((term_freqs[group] for group in lang_groups), Counter()), vocabulary
        )
        other_shares = {
            g[1]: smoothed_shares(term_freqs[g], vocabulary)
            for g in lang_groups
            if g[1] != source
        }
        distances = {
            name: sum(abs(shares[t] - q[t]) for t in shares)
            for name, q in other_shares.items()
        }
        excess_shares = {
            t: shares[t] - baseline[t]
            for t in shares
            if counts[t] and shares[t] > baseline[t]
        }
        for part, values, limit in (
            ("pair", distances, None),
            ("term", excess_shares, top_terms),
        ):
            items = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            for rank, item in enumerate(items, start=1):
                yield lang, source, part, item, values[item], rank


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    sources = ["hot"] * 4 + ["b", "B", "ﬀ", "😀", "", None]
    rows = [
        (
            i,
            generate_text(i, 80, "aAbæ-"),
            rng.choice(["en", "no", None, ""]),
            rng.choice(sources),
        )
        for i in range(200)
    ]
    return [
        *rows,
        *((*row, "en", "odd") for row in EDGE_CASE_ROWS),
        (300, "Ab ab, (ab) ab-ab AB1ab " * 20_000, "en", "hot"),
        (301, "123 ... 456", "en", "no terms"),
        (302, None, "en", "no text"),
        (303, "too few words", "small", "a"),
        (304, "to be kept", "small", "b"),
        (305, "alone", "one source", "a"),
    ]


@pytest.mark.parametrize("block_bytes", [900, chunk_terms.BLOCK_BYTES])
def test_term_frequencies_match_reference(spark, corpus, block_bytes):
    doc_freqs, term_freqs = reference_frequencies(corpus)
    expected = sorted(
        (*group, term, doc_freqs[group][term], count)
        for group, counts in term_freqs.items()
        for term, count in counts.items()
    )
    docs = documents(spark, corpus, SCHEMA)
    assert (
        collect_sorted_rows(chunk_terms.term_frequencies(docs, block_bytes=block_bytes))
        == expected
    )


@pytest.mark.parametrize("tiles", [{}, {"tile_terms": 20, "tile_sources": 3}])
def test_audit_report_matches_reference(spark, corpus, tiles):
    report = audit_sources(documents(spark, corpus, SCHEMA), 4, top_terms=7, **tiles)
    assert collect_sorted_rows(report) == sorted(
        reference_audit(*reference_frequencies(corpus), 4, 7)
    )


def test_document_is_counted_once_for_term_in_multiple_chunks(spark):
    rows = [
        (1, "twice twice, (twice) both", "en", "a"),
        (2, "both other other", "en", "b"),
    ]
    rows += [(3, "other", "en", "b")]
    terms = audit_sources(documents(spark, rows, SCHEMA), 2).filter("part = 'term'")
    assert collect_sorted_rows(terms, "source", "item") == [
        ("a", "both"),
        ("b", "other"),
    ]


def test_shares_stay_exact_for_trillions_of_occurrences(spark, monkeypatch):
    term_freqs = {
        ("en", "a"): Counter(x=7 * 10**13 + 1, y=3),
        ("en", "b"): Counter(x=10**12, y=2 * 10**13 - 1),
    }
    rows = [
        (*group, t, 30, n)
        for group, counts in term_freqs.items()
        for t, n in counts.items()
    ]
    schema = "lang STRING, source STRING, term STRING, documents LONG, occurrences LONG"
    monkeypatch.setattr(
        source_divergence, "term_frequencies", lambda _: make_df(spark, rows, schema)
    )
    docs = documents(spark, [(0, "", *group) for group in term_freqs], SCHEMA)
    assert collect_sorted_rows(audit_sources(docs)) == sorted(
        reference_audit(term_freqs, term_freqs, 30, 50)
    )
