"""Schemas and readers for the site's Parquet tables."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from broadsheet.sources.storage import VersionedTable

SCHEMAS = {
    "page_views": (
        "event_id BIGINT, user_id STRING, doc_id STRING, event_time BIGINT, title STRING, "
        "url STRING, active_time DOUBLE, category STRING, publish_time STRING, log_file STRING"
    ),
    "event_lines": "file_name STRING, line_no BIGINT, raw_line STRING",
    "article_meta": "doc_id STRING, keywords STRING, title STRING, createtime STRING",
    "article_files": "file_name STRING, raw_json STRING",
    "stop_words": "word STRING, lang STRING",
    "article_ratings": "user_id STRING, doc_id STRING, rating DOUBLE, rated_time BIGINT",
    "served_lists": (
        "user_id STRING, recommender STRING, slot INT, doc_id STRING, score DOUBLE, "
        "served_time BIGINT"
    ),
    "user_factors": "user_id STRING, factors ARRAY<DOUBLE>, bias DOUBLE",
    "article_factors": "doc_id STRING, factors ARRAY<DOUBLE>, bias DOUBLE",
}
DEFAULT_STOP_LANGUAGES = ("norwegian", "english")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a site table inside a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a site table from a data directory."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a ``.parquet`` path or a job's output table with the columns of the named site table."""
    if is_parquet(path):
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return VersionedTable(spark, path).read().select(*column_names(table_name))


def read_distinct_ids(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the distinct non-null ids in a column of a ``.parquet`` path or a job's output table."""
    df = (
        spark.read.parquet(path)
        if is_parquet(path)
        else VersionedTable(spark, path).read()
    )
    return df.select(df[column].cast("string")).dropna().distinct()


def column_names(table_name: str) -> list[str]:
    """Return the column names of a site table."""
    return [column.split()[0] for column in SCHEMAS[table_name].split(", ")]


def is_parquet(path: str) -> bool:
    """Return whether a path is a Parquet file or directory rather than a directory of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read stop words from ``path``, defaulting to Spark's built-in Norwegian and English lists."""
    if path is not None:
        return read_with_schema(spark, path, "stop_words")
    words = [
        (word, language)
        for language in DEFAULT_STOP_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    return spark.createDataFrame(words, SCHEMAS["stop_words"])
