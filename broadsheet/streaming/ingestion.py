"""Streaming ingestion and enrichment of click events."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import articles, deliveries
from broadsheet.operators.interactions import USER_ITEM_KEY, build_interactions
from broadsheet.sources import event_files
from broadsheet.sources.folders import InputFolder
from broadsheet.sources.keyed import KeyedTable
from broadsheet.sources.manifest import Manifest
from broadsheet.sources.metadata_csv import read_metadata
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import is_parquet, read_stop_words
from broadsheet.streaming.inputs import stream_table, stream_ticks
from broadsheet.streaming.runner import (
    Running,
    first_arrivals,
    start_batches,
    start_upserting,
    stored_rows,
)
from broadsheet.workspace import materialize

_EVENT_TABLE_COLUMNS = [
    *event_files.EVENT_COLUMNS,
    *event_files.LINE_POSITION_COLUMNS,
    "deliveries",
]


def follow_event_files(
    spark: SparkSession, events: str, output: str, every: str | None = None
) -> Running:
    """Stream events into the ``events`` table, deduplicated to the latest version of each.

    Lines that cannot be loaded are appended to ``rejected_lines``. If the source is a directory of
    raw files, the loaded files are also tracked in a ``manifest``.
    """
    table = KeyedTable(spark, f"{output}/events", "event_id")
    rejects_table = VersionedTable(spark, f"{output}/rejected_lines")
    if not is_parquet(events):
        manifest = Manifest(spark, f"{output}/manifest")
        return _start_raw_file_ingestion(
            InputFolder(spark, events), manifest, table, rejects_table, every
        )
    parsed_df = event_files.parse_event_lines(
        stream_table(spark, events, "event_lines")
    )
    latest_df = deliveries.get_latest_event_versions(
        event_files.get_valid_events(parsed_df)
    )
    events_job = start_upserting(
        latest_df.select(_EVENT_TABLE_COLUMNS), ["event_id"], table, every
    )
    rejects_job = start_upserting(
        event_files.rejected_lines(parsed_df), [], rejects_table, every
    )
    return Running([*events_job.queries, *rejects_job.queries], events_job.read)


def _start_raw_file_ingestion(
    folder: InputFolder,
    manifest: Manifest,
    table: KeyedTable,
    rejects_table: VersionedTable,
    every: str | None,
) -> Running:
    """Poll the directory on each trigger, because Spark's file source would skip hidden files."""

    def load_files(files_df: DataFrame, run_no: int) -> DataFrame:
        parsed_df = event_files.parse_event_lines(folder.read_lines(files_df))
        parsed_df = materialize(event_files.nullify_valid_raw_lines(parsed_df))
        rejects_table.upsert_once(
            event_files.rejected_lines(parsed_df), [], run_no=run_no
        )
        incoming_df = event_files.get_valid_events(parsed_df).selectExpr(
            "*", "1L AS deliveries"
        )
        latest_df = deliveries.get_latest_event_versions(
            incoming_df.unionByName(stored_rows(table, incoming_df))
        )
        table.upsert_once(
            latest_df.select(_EVENT_TABLE_COLUMNS), ["event_id"], run_no=run_no
        )
        return files_df

    def process_batch(tick_df: DataFrame, batch_id: int) -> None:
        manifest.load_new(folder.files(), load_files)

    return start_batches(stream_ticks(table.spark), process_batch, table, every)


def follow_enriched_events(
    spark: SparkSession,
    events: str,
    metadata: str,
    output: str,
    stop_words: str | None = None,
    every: str | None = None,
) -> Running:
    """Append deduplicated clicks to ``enriched_events``, joined with article metadata and words."""
    table = VersionedTable(spark, f"{output}/enriched_events")
    metadata_df = read_metadata(spark, metadata)
    documents_df = materialize(
        articles.build_article_documents(
            metadata_df, read_stop_words(spark, stop_words)
        )
    )
    clicks_df = stream_table(spark, events, "page_views").filter("doc_id IS NOT NULL")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert_once(
            articles.enrich_events(batch_df, documents_df), [], batch_id=batch_id
        )

    return start_batches(
        first_arrivals(clicks_df, ["event_id"]), process_batch, table, every
    )


def follow_interactions(
    spark: SparkSession, events: str, output: str, every: str | None = None
) -> Running:
    """Incrementally maintain the user-item matrix in the ``interactions`` table.

    Each batch upserts only the affected user-item pairs. The table is bucketed by user, so one
    user's rows can be fetched without a full scan.
    """
    table = KeyedTable(spark, f"{output}/interactions", "user_id")
    interactions_df = build_interactions(stream_table(spark, events, "page_views"))
    return start_upserting(interactions_df, USER_ITEM_KEY, table, every)
