"""Incremental ingestion jobs that sync tables with the click and article landing directories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from broadsheet.functions.clock import local_time
from broadsheet.functions.sql import exprs
from broadsheet.operators.joins import union_all
from broadsheet.sources import article_files, event_files
from broadsheet.sources.folders import InputFolder
from broadsheet.sources.manifest import IncrementalTable, Manifest
from broadsheet.workspace import materialize

_FILE_KEY = ["kind", "file_name"]
_MANIFEST_COLUMNS = [*_FILE_KEY, "run_no", "bytes", "accepted", "rejected"]
# Maps each output table to (source file kind, whether it holds accepted records).
_RECORD_TABLES = {
    "events": ("clicks", True),
    "rejected_lines": ("clicks", False),
    "metadata": ("articles", True),
    "rejected_files": ("articles", False),
}


def sync_deliveries(
    spark: SparkSession, clicks: str, articles: str, output: str
) -> DataFrame:
    """Load new files from the click and article directories and record each in the manifest.

    Accepted records are appended to ``events`` and ``metadata``, and rejected ones to
    ``rejected_lines`` and ``rejected_files``, all with their ``file_name``. Returns the
    ``manifest``, which has one row per file (including hidden and empty files) with its ``kind``,
    ``bytes``, the ``run_no`` that loaded it and its ``accepted`` and ``rejected`` record counts.
    Each file is loaded once, so later changes are ignored. The next run completes an interrupted one.
    """
    folders = _open_delivery_folders(spark, clicks, articles)
    manifest = _open_manifest(spark, output)
    manifest.load_new(
        _list_files(folders), partial(_load_files, folders, manifest, output)
    )
    return manifest.read().select(_MANIFEST_COLUMNS)


def reconcile_deliveries(
    spark: SparkSession, clicks: str, articles: str, output: str
) -> DataFrame:
    """List the files that differ between the landing directories and the output's ``manifest``.

    ``state`` is 'waiting' for files not yet loaded and 'gone' for files that no longer exist. Files
    modified after loading, which a sync does not detect, are 'resized', or 'rewritten' if the size
    is unchanged. This job is read-only.
    """
    manifest_df = _open_manifest(spark, output).read()
    manifest_df = manifest_df.withColumnsRenamed(
        {"bytes": "loaded_bytes", "modified": "loaded_modified"}
    )
    state_expr = """CASE
        WHEN loaded_bytes IS NULL THEN 'waiting'
        WHEN bytes IS NULL THEN 'gone'
        WHEN bytes != loaded_bytes THEN 'resized'
        WHEN modified != loaded_modified THEN 'rewritten'
    END AS state"""
    return (
        _list_files(_open_delivery_folders(spark, clicks, articles))
        .join(manifest_df, _FILE_KEY, "full")
        .selectExpr(*_FILE_KEY, state_expr, "bytes", "loaded_bytes", "run_no")
        .filter("state IS NOT NULL")
    )


def repair_deliveries(
    spark: SparkSession,
    clicks: str,
    articles: str,
    output: str,
    drop_gone: bool = False,
) -> DataFrame:
    """Sync the directories and replace the records of every file modified after loading.

    Loaded files are often archived, so records from missing files are retained unless
    ``drop_gone`` is set. The next repair or sync completes an interrupted repair.
    """
    folders = _open_delivery_folders(spark, clicks, articles)
    manifest = _open_manifest(spark, output)
    manifest.load_changed(
        _list_files(folders), partial(_load_files, folders, manifest, output), drop_gone
    )
    return manifest.read().select(_MANIFEST_COLUMNS)


def audit_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """Compare each file's record counts in the output tables with its ``manifest`` entry.

    ``is_intact`` is true if ``stored_accepted`` and ``stored_rejected`` match the manifest. Records
    with no manifest entry, such as those left by an interrupted run, produce a row with a null
    ``run_no``. This job is read-only.
    """
    lineage_df = union_all(
        IncrementalTable(spark, f"{output}/{name}")
        .read()
        .select(
            lit(kind).alias("kind"), "file_name", lit(is_accepted).alias("is_accepted")
        )
        for name, (kind, is_accepted) in _RECORD_TABLES.items()
    )
    count_columns = ["stored_accepted", "stored_rejected"]
    is_intact_expr = (
        "accepted <=> stored_accepted AND rejected <=> stored_rejected AS is_intact"
    )
    return (
        _open_manifest(spark, output)
        .read()
        .join(
            _count_records(lineage_df).toDF(*_FILE_KEY, *count_columns),
            _FILE_KEY,
            "full",
        )
        .fillna(0, count_columns)
        .selectExpr(*_MANIFEST_COLUMNS, *count_columns, is_intact_expr)
    )


def _load_files(
    folders: dict[str, InputFolder],
    manifest: Manifest,
    output: str,
    files: DataFrame,
    run_no: int,
) -> DataFrame:
    lines_df = folders["clicks"].read_lines(files.filter("kind = 'clicks'"))
    lines_df = materialize(
        event_files.nullify_valid_raw_lines(event_files.parse_event_lines(lines_df))
    )
    raw_articles_df = folders["articles"].read_whole(files.filter("kind = 'articles'"))
    articles_df = materialize(
        article_files.parse_article_files(raw_articles_df.toDF("file_name", "raw_json"))
    )
    events_df = event_files.get_valid_events(lines_df)
    records_by_table = {
        "events": events_df.withColumn("local_time", local_time("event_time")),
        "rejected_lines": event_files.rejected_lines(lines_df),
        "metadata": article_files.extract_article_metadata(
            articles_df, with_file_name=True
        ),
        "rejected_files": article_files.rejected_files(articles_df),
    }
    withdrawn_df = manifest.withdrawn()
    for name, (kind, _) in _RECORD_TABLES.items():
        delete_keys_df = (
            None
            if withdrawn_df is None
            else withdrawn_df.filter(col("kind") == kind).drop("kind")
        )
        IncrementalTable(manifest.spark, f"{output}/{name}").enter(
            records_by_table[name], run_no, delete_keys_df
        )

    lineage_df = lines_df.selectExpr(
        "'clicks' AS kind", "file_name", "reason IS NULL AS is_accepted"
    )
    lineage_df = lineage_df.union(
        articles_df.selectExpr("'articles'", "file_name", "status = 'ok'")
    )
    return files.join(_count_records(lineage_df), _FILE_KEY, "left").fillna(0)


def _count_records(lineage_df: DataFrame) -> DataFrame:
    count_exprs = exprs(
        "count_if(is_accepted) AS accepted", "count_if(!is_accepted) AS rejected"
    )
    return lineage_df.groupBy(*_FILE_KEY).agg(*count_exprs)


def _open_manifest(spark: SparkSession, output: str) -> Manifest:
    return Manifest(spark, f"{output}/manifest", _FILE_KEY)


def _open_delivery_folders(
    spark: SparkSession, clicks: str, articles: str
) -> dict[str, InputFolder]:
    return {
        "clicks": InputFolder(spark, clicks),
        "articles": InputFolder(spark, articles),
    }


def _list_files(folders: dict[str, InputFolder]) -> DataFrame:
    return union_all(
        folder.files(with_times=True).select(lit(kind).alias("kind"), "*")
        for kind, folder in folders.items()
    )
