"""Test the toxicity grammar and learning from labels. All insults and threats are synthetic."""

import random
import re

import pytest

from broadsheet.llm import toxicity
from broadsheet.llm import toxicity_grammar as grammar
from broadsheet.llm.toxicity import ToxicityModel
from broadsheet.llm.transducers import Transducer
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

LABELS_SCHEMA = "doc_id LONG, toxic INT"
WEIGHTS = {
    "What an idiot.": 1.0,
    "You IDIOT!": 2.0,
    "Idiot, you.": 2.0,
    "Thank you. Idiot.": 1.0,
    "You are not an idiot.": 0.4,
    "No, you idiot.": 2.0,
    "He said that she is an idiot.": 0.3,
    "The word “idiot” is rude.": 0.3,
    'He said "hello" the idiot': 1.0,
    "Take out the trash.": 0.4,
    "I’ll kill you.": 2.0,
    "Ich werde dich töten.": 2.0,
    "I will never hurt you.": 0.4,
    "I will kill the process.": 0.0,
    "An idiot and a moron.\nSome loser.": 3.0,
    "An idiotic scumble.": 0.0,
    'He wrote "Go away. You idiot." to me': 0.6,
    'A 5" nail. You idiot.\n"Ouch"': 2.0,
    '"Fine. Bye." You idiot.': 2.0,
    "I said you are an idiot.": 2.0,
    "I heard he said you are an idiot.": 0.6,
    "I am going to kill all of you.": 2.0,
    "No one likes you idiot": 2.0,
    "No one will hurt you.": 0.4,
    "word " * 100_000 + "idiot": 1.0,
}


def test_composition_multiplies_weights_along_paths_and_sums_across_paths():
    keep_or_flip = Transducer.explore(
        2, [0], lambda _, symbol: [(symbol, 1.0, 0), (1 - symbol, 0.5, 0)]
    )
    even_parity = Transducer.explore(
        2,
        [0],
        lambda parity, symbol: [(symbol, 1.0, parity ^ symbol)],
        final=lambda parity: not parity,
    )
    assert keep_or_flip.compose(even_parity).weigh([1, 1]) == 1 + 0.5 * 0.5
    assert keep_or_flip.compose(even_parity).weigh([1, 0]) == 0.5 + 0.5
    assert keep_or_flip.union(even_parity).weigh([1, 1]) == 1.5**2 + 1


def test_clause_scores_depend_on_context(spark):
    scored = toxicity.score_clauses(
        documents(spark, enumerate(WEIGHTS)), ToxicityModel()
    )
    actual = [weight for _, weight in collect_sorted_rows(scored, "doc_id", "weight")]
    assert actual == pytest.approx(list(WEIGHTS.values()))


def test_learns_toxic_stem_but_not_words_shared_by_toxic_near_duplicates(spark):
    def make_text(i):
        return generate_text(i, 80) + (
            "" if i % 5 else f" zorg{generate_text(-i, 1)} and zorg{i}"
        )

    benign_text = generate_text("copied", 80)
    rows = [(i, make_text(i)) for i in range(200)] + [(201, benign_text)]
    rows += [
        (1000 + 5 * i, replace_random_words(benign_text, i, 1) + " zorgle")
        for i in range(20)
    ]
    labels = [(i, int(i % 5 == 0)) for i, _ in rows if not 100 <= i < 1000] + [
        (None, 1),
        (1, None),
    ]
    scored = toxicity.score_toxicity(
        documents(spark, rows), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(scored.filter("score >= 0.5"), "doc_id") == [
        (i,) for i, _ in rows if i % 5 == 0
    ]


def test_learned_lexicon_is_independent_of_fetch_size(spark, monkeypatch):
    insults = ["zorg", "blik", "quux", "x" * 200]
    rows = [
        (i, generate_text(i, 40) + ("" if i % 2 else f" {insults[i % 7 % 4]}"))
        for i in range(200)
    ]
    docs = documents(spark, rows)
    labels = make_df(spark, [(i, 1 - i % 2) for i, _ in rows], LABELS_SCHEMA)
    baseline_model = toxicity.learn_lexicon(docs, labels)
    monkeypatch.setattr(toxicity, "CUES_PER_FETCH", 2)
    assert toxicity.learn_lexicon(docs, labels) == baseline_model
    assert baseline_model.lexicon.keys() - ToxicityModel().lexicon.keys() == set(
        insults
    )


def test_batch_scoring_matches_per_clause_scoring(spark):
    words = 'You idiot trash kill will not said I all of the cat , . ! " \n'.split(" ")
    texts = [" ".join(random.Random(i).choices(words, k=i % 40)) for i in range(300)]
    token_symbols = ToxicityModel().lexicon | toxicity.PUNCTUATION_SYMBOLS
    transducer = grammar.build_grammar()

    def score_line(line):
        total = 0.0
        for clause in re.finditer("[^.!]+", line.lower()):
            is_quoted = (
                line.count('"', 0, clause.start()) % 2 and '"' in line[clause.start() :]
            )
            symbols = [
                token_symbols.get(word, grammar.OTHER) for word in clause[0].split()
            ]
            total += transducer.weigh([grammar.QUOTE] * is_quoted + symbols)
        return total

    scored = toxicity.score_clauses(documents(spark, enumerate(texts)), ToxicityModel())
    actual = [weight for _, weight in collect_sorted_rows(scored, "doc_id", "weight")]
    assert actual == pytest.approx(
        [sum(map(score_line, text.split("\n"))) for text in texts]
    )


def test_labels_calibrate_threshold(spark):
    rows = [
        (i, generate_text(i, 30) + ". Idiot." * (1 + 2 * (i % 2))) for i in range(60)
    ]
    labels = make_df(spark, [(i, i % 2) for i in range(40)], LABELS_SCHEMA)
    scored = toxicity.score_toxicity(documents(spark, rows), labels)
    assert collect_sorted_rows(scored.filter("score >= 0.5"), "doc_id") == [
        (i,) for i in range(1, 60, 2)
    ]


def test_edge_case_rows_score_zero_and_labels_can_be_empty(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "you moron")])
    scores = collect_sorted_rows(
        toxicity.score_toxicity(docs, make_df(spark, [], LABELS_SCHEMA)), "score"
    )
    assert scores == [(0.0,)] * len(EDGE_CASE_ROWS) + [(2 / 2.75,)]
