"""Tokenization of headlines and keywords, and term extraction from the resulting words."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr, lit, regexp_extract_all, translate

from broadsheet.functions.sql import isin_sql, text_literal

# Java's \w is ASCII only, which would split Norwegian words at æ, ø and å.
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
# Matches a word with single inner hyphens, full stops or apostrophes, or any other non-space character.
TITLE_TOKEN_PATTERN = (
    rf"{WORD_CHAR_PATTERN}++(?:[-.']{WORD_CHAR_PATTERN}++)*+|\P{{IsWhite_Space}}"
)
TERM_TOKEN_PATTERN = WORD_CHAR_PATTERN + "{2,}"
# Tokens consisting only of these characters, such as numbers, times or sports scores, are dropped.
FILLER_CHARACTERS = ".'-_:0123456789"


def tokenize_title(title: str) -> Column:
    """Split a headline into lowercase words and punctuation marks; null gives an empty array."""
    return regexp_extract_all(
        expr(f"lower(coalesce({title}, ''))"), lit(TITLE_TOKEN_PATTERN), 0
    )


def tokenize_keywords(keywords: str) -> Column:
    """Split a comma-separated list into lowercase, untrimmed entries; null gives an empty array."""
    return expr(f"coalesce(split(lower({keywords}), ','), array())")


def remove_stop_words(tokens: str, stop_words: Iterable[str] = ()) -> Column:
    """Remove stop words and filler-only tokens, preserving order and duplicates."""
    is_word = f"btrim(token, {text_literal(FILLER_CHARACTERS)}) != ''"
    return expr(
        f"filter({tokens}, token -> {is_word} AND NOT {isin_sql('token', stop_words)})"
    )


def words_text(words: str) -> Column:
    """Join an array of words with single spaces."""
    return array_join(words, " ")


def tokenize_terms(text: str) -> Column:
    """Extract runs of two or more letters, digits or underscores; null gives an empty array."""
    return regexp_extract_all(expr(f"coalesce({text}, '')"), lit(TERM_TOKEN_PATTERN), 0)


def append_bigrams(tokens: str) -> Column:
    """Return the tokens followed by their bigrams, each joined with a space."""
    num_bigrams = f"greatest(size({tokens}) - 1, 0)"
    left = f"slice({tokens}, 1, {num_bigrams})"
    right = f"slice({tokens}, 2, {num_bigrams})"
    return expr(
        f"concat({tokens}, zip_with({left}, {right}, (a, b) -> concat(a, ' ', b)))"
    )


def sanitize_user_id(user_id: str) -> Column:
    """Sanitize a user id for use in file names. Results can collide, so never use as a join key."""
    return translate(user_id, ":", "_")
