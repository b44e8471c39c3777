"""Queries that ingest and validate raw article files and click event batches."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import articles, profiling
from broadsheet.plans import ingestion
from broadsheet.sources import article_files
from broadsheet.sources.metadata_csv import read_metadata, write_metadata_csv
from broadsheet.sources.tables import read_table, table_path
from broadsheet.workspace import materialize, new_scratch_path


def export_article_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metadata of every parseable article file to CSV and read it back."""
    files_path = table_path(data_dir, "article_files")
    return ingestion.export_metadata(
        spark, files_path, new_scratch_path(spark, "export")
    )


def export_article_metadata_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metadata fully quoted, using each field's first value and empty strings for nulls."""
    files_path = table_path(data_dir, "article_files")
    return ingestion.export_metadata(
        spark, files_path, new_scratch_path(spark, "export"), quoted=True
    )


def article_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each article file's parse status, missing or repeated fields, and file count for its ID."""
    parsed_df = article_files.parse_article_files(
        read_table(spark, data_dir, "article_files")
    )
    return article_files.audit_article_files(materialize(parsed_df))


def load_article_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored metadata through CSV and deduplicate it to one row per article."""
    csv_dir = new_scratch_path(spark, "metadata")
    write_metadata_csv(read_table(spark, data_dir, "article_meta"), csv_dir)
    return articles.get_latest_metadata(read_metadata(spark, csv_dir))


def upsert_article_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming article files into the stored metadata and return the result."""
    metadata_path = table_path(data_dir, "article_meta")
    files_path = table_path(data_dir, "article_files")
    return ingestion.upsert_metadata(
        spark, metadata_path, files_path, new_scratch_path(spark, "metadata")
    )


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid input line into a typed event with local time."""
    lines_path = table_path(data_dir, "event_lines")
    return ingestion.load_events(spark, lines_path, new_scratch_path(spark, "events"))


def event_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid input line with its rejection reason."""
    lines_path = table_path(data_dir, "event_lines")
    return ingestion.quarantine_lines(
        spark, lines_path, new_scratch_path(spark, "events")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the input files and report which attributes each file populates."""
    lines_path = table_path(data_dir, "event_lines")
    return ingestion.combine_batches(
        spark, lines_path, new_scratch_path(spark, "events")
    )


def merge_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming event lines into the stored event log and return the result."""
    events_path = table_path(data_dir, "page_views")
    lines_path = table_path(data_dir, "event_lines")
    return ingestion.merge_events(
        spark, events_path, lines_path, new_scratch_path(spark, "events")
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, distinct and late events, users and time range per daily file and overall."""
    return profiling.compute_ingest_stats(read_table(spark, data_dir, "page_views"))


def unmatched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicked articles that have no metadata."""
    return articles.find_unmatched_documents(
        read_table(spark, data_dir, "page_views"),
        read_table(spark, data_dir, "article_meta"),
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most active users and extract their events as a development cohort."""
    events_path = table_path(data_dir, "page_views")
    return ingestion.extract_cohort(
        spark, events_path, new_scratch_path(spark, "cohort")
    )
