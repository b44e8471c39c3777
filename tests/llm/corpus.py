"""Small synthetic corpora for the tests."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key id tag start bytes content spans words lines chunk digest size count label score "
    "features stratum order number length offset _key_hash a.b"
).split()
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "x"),
    (None, "a row without an id"),
    (None, "another row without an id"),
    (904, "one id, two texts"),
    (904, "one id, and its other text"),
    (905, "a repeated row " * 20),
    (905, "a repeated row " * 20),
    (-906, "Ærlig İstanbul ΟΔΟΣ 漢字 🙂 e\u0301 a\u00a0b\u2003c\u0085d\x1ce\0f"),
]
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int, letters: str = "etaoinshrdlu") -> str:
    """Generate text of random words, broken into sentences and lines."""
    rng = random.Random(str(seed))
    words = ("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words))
    return "".join(
        word + rng.choice([" "] * 18 + [". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id LONG, text STRING",
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column for each conflicting name."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return make_df(spark, rows, schema).repartition(3).select("*", *extra_columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
