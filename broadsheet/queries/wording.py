"""Queries for article tokenization, TF-IDF weights and text similarity."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.text import words_text
from broadsheet.operators import articles
from broadsheet.operators import tfidf as weighting
from broadsheet.operators.content import N_SIMILAR_ARTICLES, ContentIndex
from broadsheet.sources import article_files
from broadsheet.sources.tables import read_table

MIN_ARTICLE_COSINE = 0.3
NEIGHBOUR_COLUMNS = ("doc_id", "rank", "neighbour_id", "cosine")


def article_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article's title and keywords."""
    latest_metadata = articles.get_latest_metadata(
        read_table(spark, data_dir, "article_meta")
    )
    return articles.with_words(
        latest_metadata, read_table(spark, data_dir, "stop_words")
    ).select("doc_id", "words", words_text("words").alias("words_text"))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unigram and bigram with its counts and inverse document frequency."""
    corpus = read_corpus(spark, data_dir)
    term_counts = weighting.corpus_terms(corpus)
    return weighting.build_vocabulary(term_counts, corpus.count())


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF weights of each article's terms."""
    return weighting.compute_tfidf(read_corpus(spark, data_dir))


def article_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all article pairs with a cosine similarity of at least 0.3."""
    pairs = ContentIndex(read_corpus(spark, data_dir)).similar_pairs(MIN_ARTICLE_COSINE)
    return pairs.selectExpr(
        "doc_id AS doc_a",
        "neighbour_id AS doc_b",
        "int(shared) AS shared_terms",
        "cosine",
    )


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's five nearest neighbours, including the article itself."""
    return (
        ContentIndex(read_corpus(spark, data_dir))
        .neighbours()
        .select(*NEIGHBOUR_COLUMNS)
    )


def similar_articles_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's five nearest neighbours using only the raw title."""
    corpus = articles.build_title_corpus(read_table(spark, data_dir, "article_meta"))
    return ContentIndex(corpus).neighbours().select(*NEIGHBOUR_COLUMNS)


def approx_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per article, excluding the article itself.

    The cost is linear in the catalog size.
    """
    neighbours = ContentIndex(read_corpus(spark, data_dir)).approximate_neighbours()
    return neighbours.select("doc_id", "neighbour_id", "rank", "cosine")


def new_article_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar stored articles for each incoming article not yet stored."""
    stored_corpus = read_corpus(spark, data_dir)
    parsed = article_files.parse_article_files(
        read_table(spark, data_dir, "article_files")
    )
    metadata = article_files.extract_article_metadata(parsed)
    incoming_corpus = articles.build_word_corpus(
        metadata, read_table(spark, data_dir, "stop_words")
    )
    new_articles = incoming_corpus.join(stored_corpus, "doc_id", "left_anti")
    return (
        ContentIndex(stored_corpus)
        .neighbours_of_new(new_articles)
        .select(*NEIGHBOUR_COLUMNS)
    )


def user_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user TF-IDF weights, treating each user's reading history as the corpus."""
    events = read_table(spark, data_dir, "page_views")
    return weighting.compute_user_tfidf(events, read_corpus(spark, data_dir))


def user_tfidf_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five articles in each user's history most similar to the one they read last."""
    events = read_table(spark, data_dir, "page_views")
    return weighting.find_similar_to_last_read(
        events, read_corpus(spark, data_dir), N_SIMILAR_ARTICLES
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text corpus from the tokens of every stored article."""
    return articles.build_word_corpus(
        read_table(spark, data_dir, "article_meta"),
        read_table(spark, data_dir, "stop_words"),
    )
