"""Serve recommendations for requested users and articles from a precomputed store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, struct

from broadsheet.operators import articles, content
from broadsheet.operators.factorization import scoring
from broadsheet.operators.interactions import USER_ITEM_KEY, get_distinct_reads
from broadsheet.operators.joins import skew_safe_join, union_all
from broadsheet.operators.splits import get_event_sort_columns, split_by_fraction
from broadsheet.sources.event_log import open_event_log
from broadsheet.sources.keyed import KeyedTables
from broadsheet.sources.metadata_csv import read_metadata
from broadsheet.sources.models import read_factor_tables
from broadsheet.sources.saved_index import PersistedIndex
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import read_distinct_ids, read_stop_words
from broadsheet.workspace import materialize


def prepare_requests(
    spark: SparkSession,
    events: str,
    metadata: str,
    store: str,
    stop_words: str | None = None,
) -> DataFrame:
    """Precompute the event and metadata tables needed to serve requests and save them to ``store``.

    Writes a ``catalog`` index of all articles, a ``train`` index of the articles in the training
    split, and each user's ``reads`` and ``seeds``. Returns the seeds.
    """
    tables = KeyedTables(spark, store)
    stop_list = read_stop_words(spark, stop_words)
    catalog_df = materialize(
        articles.get_latest_metadata(read_metadata(spark, metadata))
    )
    events_df = open_event_log(spark, events).events
    visits_df = articles.filter_events_with_metadata(events_df, catalog_df).select(
        *USER_ITEM_KEY, *get_event_sort_columns(events_df)
    )
    train_df = split_by_fraction(materialize(visits_df)).filter("split = 'train'")
    train_df = train_df.withColumn("seq", struct(*get_event_sort_columns(events_df)))

    PersistedIndex(tables, "catalog").fit(catalog_df, stop_list)
    train_articles_df = catalog_df.join(train_df.select("doc_id").distinct(), "doc_id")
    PersistedIndex(tables, "train").fit(train_articles_df, stop_list)
    tables.write("reads", get_distinct_reads(events_df), "user_id")
    seeds_df = tables.write("seeds", content.select_seed_events(train_df), "user_id")
    tables.commit()
    return seeds_df


def answer_requests(
    spark: SparkSession,
    store: str,
    user_factors: str,
    article_factors: str,
    output: str,
    requested_readers: str | None = None,
    requested_articles: str | None = None,
) -> DataFrame:
    """Write ``recommendations`` for requested users and ``similar_articles`` for requested articles.

    Each user gets one list with ``method`` 'content' and one with 'factors'; each article gets one
    with 'similar'. Results match a full batch run and include each article's ``title``. Nothing is
    refitted: they are served from the ``store`` written by ``prepare_requests``. An empty list is
    represented by a single row with rank 0. Returns all rows written.
    """
    if not (requested_readers or requested_articles):
        raise ValueError(
            "Name a table of requested readers, of requested articles, or both"
        )
    tables = KeyedTables(spark, store)
    catalog_index = PersistedIndex(tables, "catalog")

    def write_responses(
        table_name: str, ids_df: DataFrame, recs_by_method: dict[str, DataFrame]
    ) -> DataFrame:
        recs_df = union_all(
            df.toDF("request_id", "rank", "doc_id", "score").withColumn(
                "method", lit(method)
            )
            for method, df in recs_by_method.items()
        )
        recs_df = materialize(recs_df)
        responses_df = (
            ids_df.toDF("request_id")
            .withColumn("method", explode(lit(list(recs_by_method))))
            .join(recs_df, ["method", "request_id"], "left")
            .transform(
                skew_safe_join, catalog_index.articles(recs_df), "doc_id", "left"
            )
            .selectExpr(
                "method",
                "request_id",
                "nvl(rank, 0) AS rank",
                "doc_id",
                "score",
                "title",
            )
        )
        return VersionedTable(spark, f"{output}/{table_name}").write(responses_df)

    output_dfs = []
    if requested_readers:
        users_df = materialize(read_distinct_ids(spark, requested_readers, "user_id"))
        model = read_factor_tables(spark, user_factors, article_factors)
        seeds_df = materialize(tables.lookup("seeds", users_df))
        content_recs_df = content.merge_seed_lists(
            seeds_df, PersistedIndex(tables, "train").neighbours(seeds_df)
        )
        recs_by_method = {
            "content": content_recs_df.drop("seed_doc_id"),
            "factors": scoring.recommend(
                model, tables.lookup("reads", users_df), users=users_df
            ),
        }
        output_dfs.append(write_responses("recommendations", users_df, recs_by_method))
    if requested_articles:
        doc_ids_df = materialize(read_distinct_ids(spark, requested_articles, "doc_id"))
        output_dfs.append(
            write_responses(
                "similar_articles",
                doc_ids_df,
                {"similar": catalog_index.neighbours(doc_ids_df)},
            )
        )
    return union_all(output_dfs)
