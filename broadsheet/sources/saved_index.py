"""A persisted TF-IDF index that is fitted once, updated incrementally and queried by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, monotonically_increasing_id

from broadsheet.functions.text import words_text
from broadsheet.operators import deliveries, tfidf
from broadsheet.operators.articles import METADATA_VALUE_COLUMNS, with_words
from broadsheet.operators.content import N_SIMILAR_ARTICLES, pad_neighbour_lists
from broadsheet.operators.joins import translate
from broadsheet.operators.ordering import with_monotonic_id
from broadsheet.operators.sparse_join import SparseJoin
from broadsheet.sources.keyed import KeyedTables
from broadsheet.workspace import materialize

# Maximum neighbour list length. This many of the lowest doc ids are stored to pad short lists.
MAX_NEIGHBOURS = 1_000
# Approximate stored size of one (article, term) entry.
ENTRY_BYTES = 16


class PersistedIndex:
    """An inverted index stored under ``name`` in a table set. Changes apply when the set commits.

    ``vocabulary`` holds each term's IDF, ``postings`` each term's articles and weights, and
    ``articles`` each article's metadata and terms. The stop words are persisted too, so that
    articles added later are tokenized consistently.
    """

    def __init__(self, tables: KeyedTables, name: str = "index"):
        self._tables, self._name = tables, name

    def fit(self, articles_df: DataFrame, stop_words_df: DataFrame) -> None:
        """Build the index from one metadata row per ``doc_id``, replacing any existing index."""
        stop_words_df = self._write("stop_words", stop_words_df.select("word"), "word")
        articles_df = articles_df.selectExpr(
            "doc_id", *METADATA_VALUE_COLUMNS, "false AS is_new"
        )
        # Use a numeric surrogate key instead of the long doc id while computing term weights.
        articles_df = materialize(
            articles_df.withColumn("id", monotonically_increasing_id())
        )
        counts_df = materialize(_count_terms(articles_df, stop_words_df, "id"))
        vocabulary_df = tfidf.build_vocabulary(counts_df, articles_df.count()).select(
            "term", "idf"
        )
        vocabulary_df = self._write("vocabulary", vocabulary_df, "term")
        weighted_df = _join_terms(
            articles_df, _build_postings(counts_df, vocabulary_df, "id"), "id"
        ).drop("id")
        size_bytes = ENTRY_BYTES * counts_df.count()
        entries_df = self._write(
            "articles", weighted_df, "doc_id", size_bytes
        ).selectExpr("*", "inline(terms)")
        self._write(
            "postings",
            entries_df.select("term", "doc_id", "weight"),
            "term",
            size_bytes,
        )
        self._tables.notes[self._name] = _get_lowest_doc_ids(articles_df)

    def add(self, incoming_df: DataFrame) -> DataFrame:
        """Upsert articles into the index and return the ``outcome`` for each one.

        The IDF is not refitted and out-of-vocabulary terms are ignored, so no other article
        changes. Records older than the indexed version are skipped.
        """
        incoming_df = materialize(incoming_df.select("doc_id", *METADATA_VALUE_COLUMNS))
        existing_df = materialize(self.articles(incoming_df))
        outcomes_df = deliveries.with_upsert_outcome(
            incoming_df, existing_df, "doc_id", METADATA_VALUE_COLUMNS, "createtime"
        )
        outcomes_df = materialize(
            outcomes_df.join(
                existing_df.drop(*METADATA_VALUE_COLUMNS), "doc_id", "left"
            )
        )
        changed_df = outcomes_df.filter("outcome IN ('inserted', 'updated')").fillna(
            {"is_new": True}
        )
        if not changed_df.isEmpty():
            self._replace(changed_df.drop("outcome"))
        return outcomes_df.select("doc_id", "outcome")

    def articles(self, doc_ids_df: DataFrame) -> DataFrame:
        """Look up indexed articles by ``doc_id``; ``is_new`` marks those added after the fit."""
        return self._lookup("articles", doc_ids_df)

    def neighbours(
        self, doc_ids_df: DataFrame, k: int = N_SIMILAR_ARTICLES
    ) -> DataFrame:
        """Like ``ContentIndex.neighbours``, but read only postings for the query articles' terms."""
        if k > MAX_NEIGHBOURS:
            raise ValueError(f"A saved index lists at most {MAX_NEIGHBOURS} neighbours")
        articles_df = materialize(self.articles(doc_ids_df).select("doc_id", "terms"))
        query_terms_df = articles_df.selectExpr("doc_id", "inline(terms)")
        postings_df = materialize(
            self._lookup("postings", query_terms_df).filter("weight > 0")
        )
        lowest_ids = self._tables.notes[self._name][:k]
        padding_ids_df = articles_df.sparkSession.range(1).select(
            explode(_array_literal(lowest_ids, "string"))
        )
        # The search replicates postings across tiles, so encode ids as order-preserving integers.
        ids_df = (
            postings_df.select("doc_id")
            .union(articles_df.select("doc_id"))
            .union(padding_ids_df)
        )
        id_map_df = with_monotonic_id(ids_df.distinct(), ["doc_id"], "id")
        queries_df = materialize(translate(articles_df, "doc_id", id_map_df, "id"))
        join_sides = (
            queries_df.selectExpr("id", "inline(terms)"),
            materialize(
                translate(postings_df, "doc_id", id_map_df, "id").select(
                    "id", "term", "weight"
                )
            ),
        )
        top_k_df = SparseJoin(
            *(side.toDF("id", "feature", "weight") for side in join_sides)
        ).top(k)
        lowest_ids = [
            row.id for row in id_map_df.filter(col("doc_id").isin(lowest_ids)).collect()
        ]
        padding_pairs_df = queries_df.select(
            "id", explode(_array_literal(lowest_ids, "long"))
        ).toDF("src", "dst")
        return (
            pad_neighbour_lists(top_k_df, padding_pairs_df, k)
            .transform(translate, "src", id_map_df.select("id", "doc_id"), "doc_id")
            .transform(
                translate, "dst", id_map_df.select("id", "doc_id"), "neighbour_id"
            )
            .selectExpr("doc_id", "rank", "neighbour_id", "least(score, 1D) AS cosine")
        )

    def _replace(self, changed_df: DataFrame) -> None:
        """Reindex changed articles. Their ``terms`` column must hold the previous terms, if any."""
        counts_df = materialize(
            _count_terms(changed_df, self._tables.read(f"{self._name}/stop_words"))
        )
        postings_df = materialize(
            _build_postings(counts_df, self._lookup("vocabulary", counts_df))
        )
        # A term removed from an article gets a zero-weight tombstone that masks its old posting.
        tombstones_df = changed_df.selectExpr(
            "explode(terms.term) AS term", "doc_id", "0D AS weight"
        )
        entries_df = (
            postings_df.union(tombstones_df)
            .groupBy("term", "doc_id")
            .agg(expr("max(weight) weight"))
        )
        self._tables.upsert(f"{self._name}/postings", entries_df, ["term", "doc_id"])
        articles_df = _join_terms(changed_df.drop("terms"), postings_df)
        self._tables.upsert(f"{self._name}/articles", articles_df, ["doc_id"])
        lowest_ids = {*self._tables.notes[self._name], *_get_lowest_doc_ids(changed_df)}
        self._tables.notes[self._name] = sorted(lowest_ids)[:MAX_NEIGHBOURS]

    def _write(
        self, table: str, df: DataFrame, key: str, size_bytes: int = 0
    ) -> DataFrame:
        return self._tables.write(
            f"{self._name}/{table}", df, key, part_bytes=size_bytes
        )

    def _lookup(self, table: str, keys_df: DataFrame) -> DataFrame:
        return self._tables.lookup(f"{self._name}/{table}", keys_df)


def _array_literal(values: list, element_type: str) -> Column:
    return lit(values).cast(f"array<{element_type}>")


def _count_terms(
    articles_df: DataFrame, stop_words_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    corpus_df = with_words(articles_df, stop_words_df).withColumn(
        "text", words_text("words")
    )
    return tfidf.corpus_terms(corpus_df, key)


def _build_postings(
    counts_df: DataFrame, vocabulary_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    return tfidf.compute_term_weights(counts_df, vocabulary_df, key).select(
        "term", key, "weight"
    )


def _join_terms(
    articles_df: DataFrame, postings_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    terms_df = postings_df.groupBy(key).agg(
        expr("collect_list(struct(term, weight)) AS terms")
    )
    return articles_df.join(terms_df, key, "left")


def _get_lowest_doc_ids(articles_df: DataFrame) -> list[str]:
    return [
        doc_id
        for (doc_id,) in articles_df.select("doc_id")
        .sort("doc_id")
        .take(MAX_NEIGHBOURS)
    ]
