"""Read and write the article metadata CSV, which has a header and escapes quotes by doubling."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from broadsheet.sources.article_files import METADATA_FIELDS
from broadsheet.sources.storage import VersionedOutput
from broadsheet.sources.tables import is_parquet, read_with_schema

# An explicit line separator prevents carriage returns inside values from being rewritten.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_SCHEMA = ", ".join(f"{field} STRING" for field in METADATA_FIELDS)


def write_metadata_csv(
    metadata_df: DataFrame, path: str, quote_all: bool = False, **notes: Any
) -> None:
    """Publish metadata rows as CSV files, replacing the previous output at ``path``."""
    records_df = metadata_df.select(*METADATA_FIELDS.values()).toDF(*METADATA_FIELDS)
    with VersionedOutput(metadata_df.sparkSession, path).publish(
        format="csv", **notes
    ) as version:
        records_df.write.csv(
            version.path,
            quoteAll=quote_all,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_OPTIONS,
        )


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read metadata records from CSV files, a ``.parquet`` table or the output of a job."""
    if is_parquet(path):
        return read_with_schema(spark, path, "article_meta")
    version = VersionedOutput(spark, path).latest()
    if version and not version.matches(format="csv"):
        return read_with_schema(spark, path, "article_meta")
    # External files may use different line endings, so let Spark detect them.
    csv_path, options = (
        (version.path, _CSV_OPTIONS)
        if version
        else (path, {**_CSV_OPTIONS, "lineSep": None})
    )
    records_df = spark.read.csv(csv_path, _SCHEMA, multiLine=True, **options)
    return records_df.toDF(*METADATA_FIELDS.values())
