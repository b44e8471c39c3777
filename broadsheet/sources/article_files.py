"""Read and parse article files, each a JSON document with a list of field/value pairs."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType, VariantType

from broadsheet.functions.sql import exprs
from broadsheet.operators.joins import skew_safe_join
from broadsheet.sources.folders import InputFolder
from broadsheet.sources.raw_text import with_json_object
from broadsheet.sources.tables import is_parquet, read_with_schema

# Maps each article metadata field to its output column.
METADATA_FIELDS = {
    "id": "doc_id",
    "keywords": "keywords",
    "title": "title",
    "createtime": "createtime",
}
FIELD_LIST_TYPE = ArrayType(
    StructType().add("field", StringType()).add("value", StringType())
)
ARTICLE_SCHEMA = StructType().add("fields", FIELD_LIST_TYPE)

KeepStrategy = Literal["first", "last"]


def read_article_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw article files as ``file_name, raw_json``.

    ``path`` is either a directory of JSON files, including hidden and empty ones, or a ``.parquet``
    table that already has these columns.
    """
    if is_parquet(path):
        return read_with_schema(spark, path, "article_files")
    folder = InputFolder(spark, path)
    return folder.read_whole(folder.files()).toDF("file_name", "raw_json")


def parse_article_files(files: DataFrame) -> DataFrame:
    """Return each ``file_name`` with a ``status`` and, if that is 'ok', its metadata ``fields``.

    Other fields, such as the body, are dropped here, before anything is stored or shuffled.
    """
    # Reparse only files that do not match the schema, to check whether they are JSON objects.
    fallback_json_sql = "IF(article IS NULL, raw_json, '{}')"
    variant_schema = StructType().add("fields", VariantType())
    return (
        files.transform(with_json_object, "raw_json", ARTICLE_SCHEMA, "article")
        .transform(with_json_object, fallback_json_sql, variant_schema, "loose")
        .transform(with_json_object, fallback_json_sql, StructType(), "object")
        .selectExpr(
            "file_name",
            "object IS NOT NULL AS is_object",
            f"coalesce(article.f0, try_cast(loose.f0 AS {FIELD_LIST_TYPE.simpleString()})) AS entries",
        )
        .selectExpr(
            "file_name",
            """CASE
                WHEN NOT is_object THEN 'not_an_object'
                WHEN forall(entries, entry -> entry IS NOT NULL) THEN 'ok'
                ELSE 'no_fields'
            END AS status""",
            f"filter(entries, entry -> entry.field IN {tuple(METADATA_FIELDS)}) AS fields",
        )
    )


def extract_article_metadata(
    parsed: DataFrame, keep: KeepStrategy = "last", with_file_name: bool = False
) -> DataFrame:
    """Return one metadata row per valid file. ``keep`` selects which duplicate field to use."""
    columns = [
        f"{_value(field, keep)} AS {column}"
        for field, column in METADATA_FIELDS.items()
    ]
    records = parsed.filter("status = 'ok'").selectExpr(*columns, "file_name")
    return records if with_file_name else records.drop("file_name")


def rejected_files(parsed: DataFrame, require_id: bool = False) -> DataFrame:
    """Return each invalid file's name and ``reason``. ``require_id`` also rejects missing IDs."""
    missing_id_sql = f"{_value('id')} IS NULL" if require_id else "false"
    return parsed.filter(f"status != 'ok' OR {missing_id_sql}").selectExpr(
        "file_name", "IF(status = 'ok', 'no_id', status) AS reason"
    )


def audit_article_files(parsed: DataFrame) -> DataFrame:
    """Report each file's missing and duplicate fields, and how many files share its ID."""

    def matching_fields_sql(conditions: dict[str, str]) -> str:
        names_sql = ", ".join(
            f"IF({condition}, '{field}', NULL)"
            for field, condition in conditions.items()
        )
        return f"IF(status = 'ok', array_compact(array({names_sql})), NULL)"

    missing_sql = matching_fields_sql(
        {field: f"{_value(field)} IS NULL" for field in METADATA_FIELDS}
    )
    repeated_sql = matching_fields_sql(
        {field: f"size({_field_entries_sql(field)}) > 1" for field in METADATA_FIELDS}
    )
    files = parsed.selectExpr(
        "file_name",
        "status",
        f"IF(status = 'ok', {_value('id')}, NULL) AS doc_id",
        f"{missing_sql} AS missing_fields",
        f"{repeated_sql} AS repeated_fields",
    )
    id_counts = files.groupBy("doc_id").agg(*exprs("count(*) AS files_with_id"))
    return skew_safe_join(files, id_counts, "doc_id", "left").select(
        *files.columns, "files_with_id"
    )


def _field_entries_sql(field: str) -> str:
    return f"filter(fields, entry -> entry.field = '{field}')"


def _value(field: str, keep: KeepStrategy = "last") -> str:
    position = {"first": 1, "last": -1}[keep]
    return f"nullif(try_element_at({_field_entries_sql(field)}, {position}).value, '')"
