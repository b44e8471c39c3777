"""TF-IDF over unigrams and bigrams, in long format with one row per document and term.

Terms are kept as strings: hashing them would cause collisions, and a vocabulary index would
have to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from broadsheet.functions import text
from broadsheet.functions.scores import order_by_score_sql
from broadsheet.functions.sql import exprs
from broadsheet.operators.interactions import USER_ITEM_KEY, get_distinct_reads
from broadsheet.operators.joins import skew_safe_join, spread
from broadsheet.operators.ordering import first_per_group
from broadsheet.workspace import materialize

# Users with up to this many articles have their weights computed in a single task.
MAX_ARTICLES_IN_ONE_TASK = 2_000
# Number of aggregates and windows in that task that each hold a row per term at the same time.
TERM_COPIES = 4


def smoothed_idf_sql(documents: int | str) -> str:
    """Return SQL for the IDF of ``doc_freq``, smoothed as if one extra document had every term."""
    return f"(ln((1 + {documents}) / (1 + doc_freq)) + 1)"


def with_terms(corpus: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``terms`` array of its unigrams and bigrams, keeping duplicates."""
    return (
        corpus.withColumn("terms", text.tokenize_terms("text"))
        .withColumn("terms", text.append_bigrams("terms"))
        .drop("text")
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per distinct ``term``, with its ``term_count``."""
    group_cols = [column for column in documents.columns if column != "terms"]
    return (
        documents.selectExpr(*group_cols, "explode(terms) AS term")
        .groupBy(*group_cols, "term")
        .agg(expr("int(count(*)) AS term_count"))
    )


def corpus_terms(corpus: DataFrame, key: str = "doc_id") -> DataFrame:
    """Count terms in a corpus of ``key`` and ``text``, shuffling the texts instead of the terms."""
    return count_terms(with_terms(spread(corpus.select(key, "text"), key)))


def build_vocabulary(counts: DataFrame, documents: int) -> DataFrame:
    """Return each term with its frequencies and ``idf``. ``documents`` is the corpus size."""
    return (
        counts.groupBy("term")
        .agg(
            *exprs(
                "IF(contains(term, ' '), 2, 1) AS n_tokens",
                "sum(term_count) AS occurrences",
                "count(*) AS doc_freq",
            )
        )
        .selectExpr("*", f"{smoothed_idf_sql(documents)} AS idf")
    )


def compute_term_weights(
    counts: DataFrame,
    vocabulary: DataFrame,
    key: str = "doc_id",
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop out-of-vocabulary terms, then add a TF-IDF ``weight``, L2-normalized per document.

    ``extra_cols`` lists additional vocabulary columns to include.
    """
    counts_with_idf = skew_safe_join(
        counts, vocabulary.select("term", "idf", *extra_cols), "term"
    )
    return _with_normalized_weight(counts_with_idf, "idf", key).select(
        *counts.columns, "weight", *extra_cols
    )


def merge_singleton_terms(weights: DataFrame, key: str = "doc_id") -> DataFrame:
    """Merge each document's terms with ``doc_freq`` 1 into one term weighted by their L2 norm.

    They contribute only to the document's dot product with itself, so cosine similarities within
    the corpus are unchanged. Most bigrams are such terms. The merged term starts with a space, so
    it cannot collide with a real one.
    """
    merged_term = expr(f"IF(doc_freq > 1, term, ' ' || {key}) AS term")
    return weights.groupBy(key, merged_term).agg(
        expr("sqrt(sum(weight * weight)) AS weight")
    )


def compute_tfidf(corpus: DataFrame) -> DataFrame:
    """Compute TF-IDF weights for a corpus of ``doc_id`` and ``text``."""
    counts = corpus_terms(corpus)
    return compute_term_weights(counts, build_vocabulary(counts, corpus.count()))


def compute_user_tfidf(events: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute TF-IDF weights per user, treating each user's reading history as the whole corpus.

    A regular user's articles are shuffled once, before being exploded into terms, and the rest runs
    in a single task. Weights for heavy users are computed with joins distributed over many tasks.
    """
    regular_df, heavy_df = _compute_user_weights(events, corpus)
    return regular_df.unionByName(heavy_df).select(
        *USER_ITEM_KEY, "term", "doc_freq", "weight"
    )


def find_similar_to_last_read(
    events: DataFrame, corpus: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` articles in each user's history that are most similar to the last one read.

    Similarity is the cosine of the ``compute_user_tfidf`` weights. A regular user's weights are
    compared in the task that computes them, and are never materialized.
    """
    last_reads = materialize(
        skew_safe_join(events, corpus.select("doc_id"), "doc_id", "left_semi")
        .transform(first_per_group, "user_id", "event_time DESC, event_id", 1)
        .selectExpr("user_id", "doc_id AS seed_doc_id")
    )
    regular_df, heavy_df = _compute_user_weights(events, corpus, last_reads)
    seed_weight_sql = (
        "sum(IF(doc_id = seed_doc_id, weight, NULL)) OVER (PARTITION BY user_id, term)"
    )
    heavy_df = materialize(heavy_df)
    seed_weights = heavy_df.filter("doc_id = seed_doc_id").selectExpr(
        "user_id", "term", "weight AS seed_weight"
    )
    regular_df, heavy_df = (
        weights.filter("doc_id != seed_doc_id AND seed_weight IS NOT NULL")
        .groupBy("user_id", "seed_doc_id", "doc_id")
        .agg(expr("least(sum(weight * seed_weight), 1D) AS cosine"))
        .transform(
            first_per_group, "user_id", order_by_score_sql("cosine", "doc_id"), n
        )
        for weights in (
            regular_df.withColumn("seed_weight", expr(seed_weight_sql)),
            skew_safe_join(heavy_df, seed_weights, ["user_id", "term"]),
        )
    )
    return regular_df.union(heavy_df).select(
        "user_id", "rank", "seed_doc_id", "doc_id", "cosine"
    )


def _compute_user_weights(
    events: DataFrame, corpus: DataFrame, users: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the weights of regular users and of heavy users, joined with ``users`` if given.

    The number of tasks scales with the number of terms, so that each task's terms fit in memory.
    """
    documents = materialize(with_terms(corpus))
    doc_lengths = documents.selectExpr("doc_id", "array_size(terms) AS length")
    doc_lengths = doc_lengths.groupBy("doc_id").agg(expr("sum(length) AS length"))
    reads = materialize(
        skew_safe_join(get_distinct_reads(events), doc_lengths, "doc_id")
    )
    total_terms = reads.agg(F.sum("length")).first()[0] or 0
    reads = reads.drop("length")
    article_counts = reads.groupBy("user_id").agg(expr("count(*) AS articles"))
    if users is not None:
        article_counts = article_counts.join(users, "user_id")
    reads = skew_safe_join(
        skew_safe_join(reads, article_counts, "user_id"), documents, "doc_id"
    )

    regular_df = reads.filter(f"articles <= {MAX_ARTICLES_IN_ONE_TASK}")
    regular_df = count_terms(
        spread(regular_df, "user_id", grows_to=TERM_COPIES * total_terms)
    )
    regular_df = regular_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY user_id, term) AS doc_freq"
    )
    heavy_df = count_terms(reads.filter(f"articles > {MAX_ARTICLES_IN_ONE_TASK}"))
    doc_freqs = heavy_df.groupBy("user_id", "term").agg(expr("count(*) AS doc_freq"))
    heavy_df = skew_safe_join(heavy_df, doc_freqs, ["user_id", "term"])

    regular_df, heavy_df = (
        _with_normalized_weight(counts, smoothed_idf_sql("articles"), "user_id, doc_id")
        for counts in (regular_df, heavy_df)
    )
    return regular_df, heavy_df


def _with_normalized_weight(counts: DataFrame, idf_sql: str, doc_key: str) -> DataFrame:
    norm_sql = f"sqrt(sum(raw * raw) OVER (PARTITION BY {doc_key}))"
    return counts.selectExpr("*", f"term_count * {idf_sql} AS raw").selectExpr(
        "*", f"raw / {norm_sql} AS weight"
    )
