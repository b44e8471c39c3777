"""Jobs that ingest raw files into tables and keep those tables up to date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from broadsheet.functions.clock import local_time
from broadsheet.operators import deliveries, profiling
from broadsheet.operators.articles import METADATA_VALUE_COLUMNS, get_latest_metadata
from broadsheet.sources import article_files, event_files
from broadsheet.sources.event_files import EVENT_COLUMNS, Attribute
from broadsheet.sources.event_log import open_event_log
from broadsheet.sources.metadata_csv import read_metadata, write_metadata_csv
from broadsheet.sources.raw_text import parse_json_members
from broadsheet.sources.storage import VersionedTable
from broadsheet.workspace import materialize

COHORT_SIZE = 1_000


def export_metadata(
    spark: SparkSession, articles: str, output: str | None = None, quoted: bool = False
) -> DataFrame:
    """Convert raw article files to the metadata CSV.

    Writes ``metadata`` and ``rejected_files`` only if ``output`` is set. The ``quoted`` dialect
    quotes every value, takes the first rather than the last entry of a repeated field, and replaces
    nulls with empty strings.
    """
    parsed_df = article_files.parse_article_files(
        article_files.read_article_files(spark, articles)
    )
    keep = "first" if quoted else "last"
    if output is None:
        metadata_df = article_files.extract_article_metadata(parsed_df, keep)
    else:
        parsed_df = materialize(parsed_df)
        VersionedTable(spark, f"{output}/rejected_files").write(
            article_files.rejected_files(parsed_df)
        )
        records_df = article_files.extract_article_metadata(parsed_df, keep)
        write_metadata_csv(records_df, f"{output}/metadata", quote_all=quoted)
        metadata_df = read_metadata(spark, f"{output}/metadata")
    return metadata_df.fillna("") if quoted else metadata_df


def upsert_metadata(
    spark: SparkSession, stored: str, articles: str, output: str
) -> DataFrame:
    """Upsert incoming article files into the ``metadata`` table.

    The table is initialized from ``stored`` on the first run. Returns the table with an ``outcome``
    per row, which is 'stale' if the incoming record is older than the stored one.
    """
    table = VersionedTable(spark, f"{output}/metadata")
    if table.latest() is None:
        table.write(get_latest_metadata(read_metadata(spark, stored)).drop("records"))
    incoming_df = ingest_articles(spark, articles, output)
    return _upsert_delivery(
        table, incoming_df, "doc_id", METADATA_VALUE_COLUMNS, version="createtime"
    )


def load_events(
    spark: SparkSession, events: str, output: str, extra: Sequence[Attribute] = ()
) -> DataFrame:
    """Load a directory of click files into a typed event table with a ``local_time`` column.

    Writes ``events``, ``rejected_lines`` and ``file_counts``. ``extra`` declares additional
    attributes to parse.
    """
    parsed_df = ingest_event_lines(spark, events, output, extra)
    events_df = event_files.get_valid_events(parsed_df).withColumn(
        "local_time", local_time("event_time")
    )
    events_df = VersionedTable(spark, f"{output}/events").write(events_df)
    VersionedTable(spark, f"{output}/file_counts").write(
        profiling.count_events_per_file(events_df)
    )
    return events_df


def quarantine_lines(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write invalid click lines to ``rejected_lines``, each with its rejection reason."""
    parsed_df = event_files.parse_event_lines(
        event_files.read_event_lines(spark, events)
    )
    return VersionedTable(spark, f"{output}/rejected_lines").write(
        event_files.rejected_lines(parsed_df)
    )


def combine_batches(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write click files with different schemas to one ``events`` table with the merged schema.

    Returns the number of lines that populate each attribute, per file.
    """
    lines_df = event_files.read_event_lines(spark, events)
    parsed_df = event_files.parse_event_lines(lines_df, keep_others=True)
    members_col = parse_json_members(col("raw_line")).alias("members")
    coverage_df = materialize(
        deliveries.compute_attribute_coverage(
            parsed_df.filter("reason IS NULL").select("file_name", members_col)
        )
    )
    attribute_names = sorted(
        name for (name,) in coverage_df.select("attribute").distinct().collect()
    )
    extra = event_files.build_undeclared_attributes(attribute_names)
    combined_df = event_files.with_attribute_columns(
        event_files.get_valid_events(parsed_df), extra
    )
    VersionedTable(spark, f"{output}/events").write(combined_df)
    return (
        coverage_df.select("file_name", "valid_lines")
        .distinct()
        .withColumn("attribute", explode(lit(attribute_names).cast("array<string>")))
        .join(coverage_df, ["file_name", "attribute", "valid_lines"], "left")
        .fillna(0, ["filled"])
    )


def merge_events(
    spark: SparkSession, stored: str, events: str, output: str
) -> DataFrame:
    """Merge incoming click files into the log, deduplicating late-arriving and resent events.

    The ``events`` table is initialized from the log at ``stored`` on the first run. Returns the
    table with an ``outcome`` per row.
    """
    table = VersionedTable(spark, f"{output}/events")
    if table.latest() is None:
        table.write(
            open_event_log(spark, stored).events.select(EVENT_COLUMNS).distinct()
        )
    valid_df = event_files.get_valid_events(ingest_event_lines(spark, events, output))
    incoming_df = deliveries.get_latest_event_versions(valid_df).select(EVENT_COLUMNS)
    return _upsert_delivery(table, incoming_df, "event_id", EVENT_COLUMNS[1:])


def extract_cohort(
    spark: SparkSession, events: str, output: str, size: int = COHORT_SIZE
) -> DataFrame:
    """Select the most active users and write all their ``events``, partitioned by daily log file."""
    events_df = open_event_log(spark, events).events
    cohort_df = materialize(profiling.get_most_active_users(events_df, size))
    cohort_events_df = events_df.join(cohort_df, "user_id", "left_semi").hint(
        "rebalance", "log_file"
    )
    cohort_events_df = VersionedTable(spark, f"{output}/events").write(
        cohort_events_df, partition_by=["log_file"]
    )
    return cohort_df.join(
        profiling.compute_reading_breadth(cohort_events_df), "user_id"
    ).select("rank", "user_id", "events", "articles", "active_days")


def ingest_articles(spark: SparkSession, articles: str, output: str) -> DataFrame:
    """Return the latest metadata per incoming article and write invalid files to ``rejected_files``."""
    files_df = article_files.read_article_files(spark, articles)
    parsed_df = materialize(article_files.parse_article_files(files_df))
    rejected_df = article_files.rejected_files(parsed_df, require_id=True)
    VersionedTable(spark, f"{output}/rejected_files").write(rejected_df)
    return get_latest_metadata(article_files.extract_article_metadata(parsed_df)).drop(
        "records"
    )


def ingest_event_lines(
    spark: SparkSession, events: str, output: str, extra: Sequence[Attribute] = ()
) -> DataFrame:
    """Parse and materialize all incoming lines, also writing invalid ones to ``rejected_lines``."""
    lines_df = event_files.read_event_lines(spark, events)
    parsed_df = event_files.parse_event_lines(lines_df, extra)
    parsed_df = materialize(event_files.nullify_valid_raw_lines(parsed_df))
    VersionedTable(spark, f"{output}/rejected_lines").write(
        event_files.rejected_lines(parsed_df)
    )
    return parsed_df


def _upsert_delivery(
    table: VersionedTable,
    incoming_df: DataFrame,
    key: str,
    value_columns: Sequence[str],
    version: str | None = None,
) -> DataFrame:
    classified_df = materialize(
        deliveries.with_upsert_outcome(
            incoming_df, table.read(), key, value_columns, version
        )
    )
    table.upsert(
        classified_df.filter("outcome IN ('inserted', 'updated')").drop("outcome"),
        [key],
    )
    outcomes_df = classified_df.select(key, "outcome")
    return table.read().join(outcomes_df, key, "left").fillna({"outcome": "unchanged"})
