"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_join, col, crc32, lit, sha2, size

from broadsheet.llm import (
    byte_bpe,
    language_id,
    lexical_search,
    mixing,
    packing,
    quality_ranking,
)
from broadsheet.llm.exact_dedup import find_exact_duplicates
from broadsheet.llm.frames import in_fold, checkpoint_and_cleanup
from broadsheet.llm.jaccard_join import find_near_duplicate_groups
from broadsheet.llm.quality_rules import apply_quality_rules
from broadsheet.llm.repeated_spans import find_repeated_spans
from broadsheet.llm.source_divergence import audit_sources
from broadsheet.llm.toxicity import score_toxicity
from broadsheet.sources.tables import table_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text stats and whether it passes the base and per-language rules."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_quality_rules(docs, labels)
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule", "level"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated spans of 200+ bytes and hash the remaining bytes."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return find_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), width=3, threshold=0.9
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents.

    ``score`` is the margin over the second-best language, and ``rejected`` flags a low margin.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    dictionaries = language_id.train_dictionaries(docs.filter(~held_out))
    return language_id.identify_language(docs, dictionaries).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        col("margin").alias("score"),
        (col("lang") == language_id.UNDETERMINED_LANG).alias("rejected"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and flag the row to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_bpe.encode(
        read_corpus_table(spark, data_dir), ranks, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_plan(read_corpus_table(spark, data_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs``, replacing each piece's token ids with their checksum."""
    pieces = packing.tokenize_and_split(
        docs, _tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into sequences of at most 2,048 token ids, listing the pieces in each."""
    return packing.pack_documents(
        docs, _tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranking model trained on two thirds of the labels."""
    held_out = in_fold(1, 3)
    features = quality_ranking.extract_features(read_corpus_table(spark, data_dir))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = quality_ranking.fit(features, labels).score(col("features"))
    return _select_predictions(features.withColumn("score", score), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on four fifths of the labels."""
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return _select_predictions(
        score_toxicity(read_corpus_table(spark, data_dir), labels), held_out
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with weights cycling 1, 2, 3 in source order."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to same-language sources and top 50 overrepresented terms."""
    return audit_sources(read_corpus_table(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = checkpoint_and_cleanup(
        lexical_search.build_index(read_corpus_table(spark, data_dir))
    )
    return lexical_search.search(index, read_corpus_table(spark, data_dir, "benchmark"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
