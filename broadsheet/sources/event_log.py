"""Read a clickstream event log from any supported storage format."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from broadsheet.sources import event_files
from broadsheet.sources.folders import InputFolder
from broadsheet.sources.storage import VersionedTable
from broadsheet.sources.tables import SCHEMAS, is_parquet


class EventLog(NamedTuple):
    """A log's valid events and, for raw input, the lines rejected during parsing."""

    events: DataFrame
    rejects: DataFrame | None = None

    def quarantine(self, output_dir: str, keep_other_files: bool = False) -> None:
        """Write the rejected lines, if the log can have any, to ``output/rejected_lines``."""
        if self.rejects is None:
            return
        table = VersionedTable(
            self.rejects.sparkSession, f"{output_dir}/rejected_lines"
        )
        if keep_other_files:
            table.upsert(self.rejects, ["file_name"])
        else:
            table.write(self.rejects)


def open_event_log(
    spark: SparkSession,
    path: str,
    keep_unknown: bool = False,
    files: DataFrame | None = None,
) -> EventLog:
    """Open a ``.parquet`` table of events or raw lines, a job's event table, or raw files.

    Events follow the ``page_views`` schema; those parsed from raw lines also have ``line_no``.
    Extra table columns are always preserved, and ``keep_unknown`` also preserves the
    ``other_attributes`` of raw lines. ``files`` restricts the log to a materialized subset of the
    rows from ``list_daily_files``.
    """
    events = _read_event_table(spark, path)
    if events is not None:
        return EventLog(event_files.filter_by_files(events, "log_file", files))
    lines = event_files.read_event_lines(spark, path, files)
    parsed = event_files.parse_event_lines(lines, keep_others=keep_unknown)
    return EventLog(
        _conform_to_schema(event_files.get_valid_events(parsed)),
        event_files.rejected_lines(parsed),
    )


def list_daily_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the ``file_name`` of each source file in the log."""
    events = _read_event_table(spark, path)
    if events is not None:
        return events.selectExpr("log_file AS file_name").distinct()
    if is_parquet(path):
        return event_files.read_event_lines(spark, path).select("file_name").distinct()
    return InputFolder(spark, path).files()


def _read_event_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the typed events at ``path``, or return None if it contains raw lines."""
    if is_parquet(path):
        df = spark.read.parquet(path)
        return None if "raw_line" in df.columns else _conform_to_schema(df)
    table = VersionedTable(spark, path)
    version = table.latest()
    return _conform_to_schema(table.read(version)) if version else None


def _conform_to_schema(events: DataFrame) -> DataFrame:
    """Cast columns to their declared types and add any missing optional columns."""
    if "log_file" not in events.columns:
        events = events.withColumnRenamed("file_name", "log_file")
    missing = {"event_id", "user_id", "doc_id", "event_time"} - set(events.columns)
    if missing:
        raise ValueError(f"The event log lacks the columns {sorted(missing)}")
    schema = StructType.fromDDL(SCHEMAS["page_views"])
    for field in events.schema:
        if field.name not in schema.names:
            schema.add(field)
    return events.to(schema)
