"""Deduplicate and tokenize article metadata, and enrich click events with it."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, concat, expr, posexplode

from broadsheet.functions import text
from broadsheet.functions.sql import exprs, quoted
from broadsheet.operators.joins import estimate_size_bytes, skew_safe_join
from broadsheet.workspace import materialize

# Order matters: these columns are also the sort key that selects an article's latest version.
METADATA_VALUE_COLUMNS = ("createtime", "title", "keywords")
# Stop word lists up to this size are inlined as a literal in the plan; larger ones are anti-joined.
MAX_INLINE_STOP_WORDS = 10_000
MAX_BROADCAST_CATALOG_BYTES = 64 << 20


def get_latest_metadata(records: DataFrame) -> DataFrame:
    """Return the latest record for each article, ordered by createtime, title and keywords.

    Empty strings are treated as null and records without an id are dropped. The ``records`` output
    column holds the number of versions seen.
    """
    value_exprs = ", ".join(
        f"nullif({column}, '') AS {column}" for column in METADATA_VALUE_COLUMNS
    )
    return (
        records.filter("doc_id != ''")
        .groupBy("doc_id")
        .agg(*exprs(f"max(struct({value_exprs})) AS latest", "count(*) AS records"))
        .select(
            "doc_id", "latest.keywords", "latest.title", "latest.createtime", "records"
        )
    )


def with_words(articles: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add ``words``: title tokens followed by keywords, with stop words and filler removed."""
    tokens = concat(text.tokenize_title("title"), text.tokenize_keywords("keywords"))
    tokenized = articles.withColumn("words", tokens)
    stop_list = [
        word for (word,) in stop_words.select("word").take(MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(stop_list) <= MAX_INLINE_STOP_WORDS:
        return tokenized.withColumn("words", text.remove_stop_words("words", stop_list))
    filtered_words = (
        tokenized.select(
            "doc_id", posexplode(text.remove_stop_words("words")).alias("at", "word")
        )
        .transform(skew_safe_join, stop_words, "word", "left_anti")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(struct(at, word))).word AS words"))
    )
    return articles.join(filtered_words, "doc_id", "left").withColumn(
        "words", expr("coalesce(words, array())")
    )


def build_article_documents(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build the enrichment lookup table of ``doc_id``, a ``document`` struct and ``words``."""
    return with_words(get_latest_metadata(records), stop_words).selectExpr(
        "doc_id", "struct(keywords, title, createtime) AS document", "words"
    )


def build_word_corpus(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build a corpus of ``doc_id`` and ``text`` from each article's words."""
    articles = with_words(get_latest_metadata(records), stop_words)
    return articles.select("doc_id", text.words_text("words").alias("text"))


def build_title_corpus(records: DataFrame) -> DataFrame:
    """Build a corpus of ``doc_id`` and ``text`` from each article's lowercased title."""
    return get_latest_metadata(records).selectExpr("doc_id", "lower(title) AS text")


def enrich_events(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Join clicks to their articles, dropping clicks with a null or unmatched ``doc_id``."""
    events = events.drop("document", "words")
    enriched = skew_safe_join(events, documents, "doc_id")
    return enriched.selectExpr(*map(quoted, events.columns), "document", "words")


def enrich_events_deferred(
    events: DataFrame, documents: DataFrame
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Split ``enrich_events`` into two steps, for callers that shuffle the clicks in between.

    Returns the matched clicks and a function that finishes enriching them without a shuffle. If the
    catalog's estimated size fits a broadcast, the join is deferred so that the clicks are shuffled
    without metadata. A larger catalog is joined up front, as a later join would lose their order.
    """
    documents = materialize(documents)
    if estimate_size_bytes(documents) > MAX_BROADCAST_CATALOG_BYTES:
        return enrich_events(events, documents), lambda df: df
    matched_events = events.join(
        broadcast(documents.select("doc_id")), "doc_id", "left_semi"
    )
    return matched_events, lambda df: enrich_events(df, broadcast(documents))


def filter_events_with_metadata(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the clicks that enrichment would keep, without adding the metadata columns."""
    return skew_safe_join(events, _distinct_doc_ids(records), "doc_id", "left_semi")


def find_unmatched_documents(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return clicked articles that lack metadata, with stats on the traffic enrichment would drop."""
    return (
        events.filter("doc_id IS NOT NULL")
        .transform(skew_safe_join, _distinct_doc_ids(records), "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(
            *exprs(
                "count(*) AS events",
                "count(DISTINCT user_id) AS users",
                "min(event_time) AS first_time",
                "max(event_time) AS last_time",
            )
        )
    )


def get_first_clicks(events: DataFrame, *columns: str) -> DataFrame:
    """Return the time (``first_time``) and the given ``columns`` of each article's first click."""
    first_click_expr = f"min(struct(event_time AS first_time, event_id, {', '.join(columns)})) AS first"
    return (
        events.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr(first_click_expr))
        .select("doc_id", *(f"first.{column}" for column in (*columns, "first_time")))
    )


def enrich_recommendations(recommendations: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``title`` and ``url`` from each recommended article's first click in ``events``."""
    enriched = skew_safe_join(
        recommendations, get_first_clicks(events, "title", "url"), "doc_id", "left"
    )
    return enriched.select(*recommendations.columns, "title", "url")


def _distinct_doc_ids(records: DataFrame) -> DataFrame:
    return records.filter("doc_id != ''").select("doc_id").distinct()
