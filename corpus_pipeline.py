"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is written as Parquet to the shared directory,
so losing an executor requires recomputing at most the current stage.

Every stage handles texts of any length without truncation and returns no rows for empty input.
Extra columns, whatever their names, pass through the first four stages; the last stage drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from broadsheet.llm import quality_ranking
from broadsheet.llm.exact_dedup import drop_exact_duplicates
from broadsheet.llm.frames import text_or_empty
from broadsheet.llm.jaccard_join import drop_near_duplicates
from broadsheet.llm.queries import read_corpus_table, training_sequences
from broadsheet.llm.repeated_spans import remove_repeated_spans
from broadsheet.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in ``sf_dir``.

    Rows are scored on their text alone, with null treated as empty, so duplicate rows get the same
    result. Rows scoring exactly at the threshold are kept. All rows are kept if there are no labels.
    """
    features_df = quality_ranking.extract_features(read_corpus_table(spark, sf_dir))
    model = quality_ranking.fit(features_df, read_corpus_table(spark, sf_dir, "labels"))
    return quality_ranking.filter_by_quality(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates at 0.8 Jaccard similarity over five-word shingles.

    Each group keeps one row with the lowest id. Null texts and texts without words match no other
    text and are kept, though duplicate rows are kept only once.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte span that occurs more than once, and recompute ``n_chars``.

    A row is dropped only if it has no text left, which includes null and empty texts.
    """
    deduped_df = remove_repeated_spans(docs).withColumn(
        "n_chars", length(text_or_empty()).cast("long")
    )
    return deduped_df.filter("n_chars > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack into sequences of at most 2,048 ``ids``.

    Each text ends with token id 0, so a null or empty text yields only that token.
    """
    return training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    docs = read_corpus_table(spark, sf_dir)
    staging_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
