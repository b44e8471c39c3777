"""A grammar for toxic clauses, built from five weighted finite-state transducers over word classes.

The insult and threat transducers each tag one word of a clause as the attack. The others reweight
it based on context. A clause's weight is the sum over all possible taggings, so "you idiot" scores
higher than "idiot", while "you are not an idiot", 'she said "idiot"' and "kill the process" score
low.
"""

from collections.abc import Iterator
from functools import reduce

from broadsheet.llm.transducers import Arc, Transducer

N_SYMBOLS = 14
OTHER, INSULT, SLIGHT, HARM, INTENT, TARGET, NEGATION, REPORT, SPEAKER, QUANTIFIER = (
    range(10)
)
# Two punctuation symbols, then the tags emitted by the insult and threat transducers.
QUOTE, PAUSE, ATTACK, MENACE = range(10, N_SYMBOLS)

# Common words of each class in English, German, French and Spanish. A SLIGHT is a word that also
# has a harmless meaning. The tokenizer splits on apostrophes, hence entries such as "isn".
SEED_WORDS = {
    INSULT: """
        asshole bastard cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum
        scumbag arschloch dummkopf trottel vollidiot abruti connard crétin imbécile salaud cabrón
        gilipollas idiota imbécil
    """,
    SLIGHT: """
        clown disgusting dumb filthy fool garbage pathetic pig stupid trash ugly useless worthless
        blöd dumm widerlich débile minable stupide asqueroso basura estúpido tonto
    """,
    HARM: """
        choke hurt kill murder punch shoot stab strangle erschießen töten umbringen frapper tuer
        golpear matar
    """,
    INTENT: "going gonna ll shall will werde werden allons vais vamos voy",
    TARGET: "you your yours yourself dich dir du euch te toi tu vous eres ti tú usted",
    NEGATION: """
        aren don isn never no nobody not wasn weren won wouldn kein keine nicht nie jamais pas nunca
    """,
    REPORT: """
        called claimed quoted said says shouted wrote nannte sagte schrieb dit écrit traité dijo
        escribió llamó
    """,
    SPEAKER: "i we ich wir j je nous nosotros yo",
    QUANTIFIER: "all both each every last of one single alle beide tous toutes todas todos",
}

INSULT_WEIGHTS = {INSULT: 1.0, SLIGHT: 0.4}
HARM_WEIGHT, INTENDED_HARM_WEIGHT = 0.3, 1.0
TARGET_FACTOR = 2.0
NEGATION_FACTOR = 0.2
REPORT_FACTOR = 0.3
# Window sizes in words: forward from an intent, target or negation, and backward from a target.
REACH, REACH_BACK = 4, 2
# A reporting verb is first-person if a SPEAKER word occurs at most this many words before it.
SPEAKER_WINDOW = 2


def build_grammar() -> Transducer:
    """Compose the union of the insult and threat FSTs with target, negation and reported speech."""
    attack_fst = _build_insult_fst().union(_build_threat_fst())
    return reduce(
        Transducer.compose,
        (_build_target_fst(), _build_negation_fst(), _build_reported_speech_fst()),
        attack_fst,
    )


def _build_insult_fst() -> Transducer:
    def transition(is_tagged: bool, symbol: int) -> Iterator[Arc]:
        yield symbol, 1.0, is_tagged
        if symbol in INSULT_WEIGHTS and not is_tagged:
            yield ATTACK, INSULT_WEIGHTS[symbol], True

    return Transducer.explore(N_SYMBOLS, [False], transition, final=float)


def _build_threat_fst() -> Transducer:
    """Build the FST that tags one HARM verb as a threat.

    The state is the remaining window of the last INTENT word, or None once a verb is tagged.
    """

    def transition(intent_window: int | None, symbol: int) -> Iterator[Arc]:
        yield symbol, 1.0, (
            None
            if intent_window is None
            else _advance_window(intent_window, symbol, INTENT)
        )
        if symbol == HARM and intent_window is not None:
            yield MENACE, INTENDED_HARM_WEIGHT if intent_window else HARM_WEIGHT, None

    return Transducer.explore(
        N_SYMBOLS, [0], transition, final=lambda intent_window: intent_window is None
    )


def _build_target_fst() -> Transducer:
    """Build the FST that boosts attacks near a second-person target and zeroes untargeted threats.

    The state is the remaining window of the last target, and the lookahead within which a target
    must still appear. Quantifiers, as in "all of you", do not consume the lookahead.
    """

    def transition(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
        target_window, lookahead = state
        if symbol in (ATTACK, MENACE):
            untargeted_factor = float(symbol == ATTACK)
            yield symbol, TARGET_FACTOR if target_window else untargeted_factor, (0, 0)
            if not target_window:
                yield symbol, TARGET_FACTOR - untargeted_factor, (0, REACH_BACK)
        elif symbol == TARGET:
            yield symbol, 1.0, (REACH, 0)
        elif symbol == QUANTIFIER and lookahead:
            yield symbol, 1.0, state
        elif lookahead != 1:
            yield symbol, 1.0, (
                _advance_window(target_window, symbol, TARGET),
                max(lookahead - 1, 0),
            )

    return Transducer.explore(
        N_SYMBOLS, [(0, 0)], transition, final=lambda state: not state[1]
    )


def _build_negation_fst() -> Transducer:
    """Build the FST that downweights negated attacks, except insults used as direct address."""

    def transition(state: tuple[int, bool], symbol: int) -> Iterator[Arc]:
        negation_window, is_direct_address = state
        is_negated = negation_window and (
            symbol == MENACE or (symbol == ATTACK and not is_direct_address)
        )
        next_window = _advance_window(negation_window, symbol, NEGATION)
        yield symbol, NEGATION_FACTOR if is_negated else 1.0, (
            next_window,
            next_window > 0 and symbol == TARGET,
        )

    return Transducer.explore(N_SYMBOLS, [(0, False)], transition)


def _build_reported_speech_fst() -> Transducer:
    """Build the FST that downweights attacks in quoted or reported speech.

    Reported speech runs from a reporting verb until a quote closes or the clause ends. First-person
    reports ("I said") count as the writer's own words. The last state element is the remaining
    window of that first-person pronoun.
    """

    def transition(state: tuple[bool, bool, int], symbol: int) -> Iterator[Arc]:
        in_report, in_quote, speaker_window = state
        factor = (
            REPORT_FACTOR
            if symbol in (ATTACK, MENACE) and (in_report or in_quote)
            else 1.0
        )
        if symbol == QUOTE:
            yield symbol, factor, (False, not in_quote, 0)
        elif in_report or in_quote:
            yield symbol, factor, state
        else:
            next_window = (
                SPEAKER_WINDOW if symbol == SPEAKER else max(speaker_window - 1, 0)
            )
            yield symbol, factor, (
                symbol == REPORT and not speaker_window,
                False,
                next_window,
            )

    return Transducer.explore(N_SYMBOLS, [(False, False, 0)], transition)


def _advance_window(remaining: int, symbol: int, trigger: int) -> int:
    """Return the words left in the ``trigger`` window after ``symbol``. A PAUSE closes the window."""
    if symbol == trigger:
        return REACH
    return 0 if symbol == PAUSE else max(remaining - 1, 0)
