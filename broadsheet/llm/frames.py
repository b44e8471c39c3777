"""DataFrame helpers shared by the corpus operators."""

import string
import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from broadsheet.functions.sql import quoted
from broadsheet.workspace import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CONF_LOCK = threading.Lock()


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once per row even if nested lambdas reuse it."""
    return transform(array(value), lambda x: func(x))[0]


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files.

    Spark would otherwise keep the files until its next garbage collection, so a multi-pass
    operator would need enough disk space for all of its passes at once.
    """
    conf = df.sparkSession.conf
    # A DataFrame captures this setting on creation, so the session value can be restored at once.
    with _CONF_LOCK:
        original_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, original_value)
    return materialize(df)


def select_surviving_rows(
    docs: DataFrame, digest: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` for each (ID, text ``digest``) pair in ``keys_to_keep``.

    Among rows with the same key, keep the one whose other columns sort first as strings.
    """
    tiebreak_cols = [
        col(quoted(name)).cast("string") for name in docs.columns if name != "text"
    ]
    keyed_docs = docs.select(
        struct(col("doc_id").cast("long").alias("id"), digest.alias("digest")).alias(
            "key"
        ),
        struct(*tiebreak_cols, xxhash64("text")).alias("order"),
        struct("*").alias("row"),
    )
    join_keys = keys_to_keep.toDF("id", "digest").select(
        struct("id", "digest").alias("key")
    )
    deduplicated = keyed_docs.groupBy("key").agg(min_by("row", "order").alias("row"))
    return deduplicated.join(join_keys, "key", "left_semi").select("row.*")


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hashes of the unique column ``key``."""
    key_hash = xxhash64(key)
    return (
        df.filter(is_sample_candidate(key_hash, size, df.count()))
        .orderBy(key_hash)
        .limit(size)
    )


def is_sample_candidate(key_hash: Column, size: int, total: Column | int) -> Column:
    """Check whether a hash could be among the ``size`` lowest of ``total``, with a 6-sigma margin.

    Without this prefilter, a limit would fetch ``size`` rows from every partition.
    """
    return (key_hash / 2.0**64 + 0.5) * total <= size + 6 * size**0.5 + 6


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Evaluates to false for a null ID.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping null and conflicting labels."""
    typed_labels = labels.select(
        col("doc_id").cast("long").alias("doc_id"),
        col(label_col).cast("int").alias("label"),
    )
    return (
        typed_labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
