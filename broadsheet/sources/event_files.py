"""Read and parse clickstream files in JSON Lines format, with one event per line."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    map_filter,
    struct,
    to_json,
    transform_values,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from broadsheet.functions.sql import quoted
from broadsheet.operators.joins import broadcast_if_small, skew_safe_join
from broadsheet.sources.folders import InputFolder
from broadsheet.sources.raw_text import (
    parse_json_members,
    build_json_object,
    with_json_object,
)
from broadsheet.sources.tables import is_parquet, read_with_schema


class Attribute(NamedTuple):
    """Mapping from an event's JSON attribute to its output column and SQL type."""

    name: str
    column: str
    type: str = "STRING"

    @classmethod
    def parse(cls, spec: str) -> "Attribute":
        """Parse a ``name:column`` or ``name:column:type`` specification."""
        return cls(*spec.split(":", 2))


EVENT_ATTRIBUTES = (
    Attribute("eventId", "event_id", "BIGINT"),
    Attribute("userId", "user_id"),
    Attribute("documentId", "doc_id"),
    Attribute("time", "event_time", "BIGINT"),
    Attribute("title", "title"),
    Attribute("url", "url"),
    Attribute("activeTime", "active_time", "DOUBLE"),
    Attribute("category", "category"),
    Attribute("publishtime", "publish_time"),
)
EVENT_COLUMNS = [attribute.column for attribute in EVENT_ATTRIBUTES]
LINE_POSITION_COLUMNS = ["file_name", "line_no"]
# Largest ten-digit timestamp in epoch seconds; larger values were sent in milliseconds.
MAX_EVENT_TIME = 9_999_999_999
# Map column holding a line's undeclared attributes, from attribute name to JSON text.
OTHER_ATTRIBUTES = "other_attributes"
# Metadata columns that describe an event's position in the log rather than the event itself.
_POSITION_COLUMNS = (*LINE_POSITION_COLUMNS, "log_file", "local_time", "seq", "split")
# Column names reserved by downstream jobs. Undeclared attributes must not collide with them.
_ADDED_COLUMNS = (
    f"{OTHER_ATTRIBUTES} raw_line document words earlier_seq earlier_split bucket file_key rank"
).split()


def read_event_lines(
    spark: SparkSession, path: str, files: DataFrame | None = None
) -> DataFrame:
    """Read raw events as ``file_name, line_no, raw_line``, optionally limited to ``files``.

    ``path`` is either a directory of text files, including hidden ones, or a ``.parquet`` table
    that already has these columns.
    """
    if is_parquet(path):
        return filter_by_files(
            read_with_schema(spark, path, "event_lines"), "file_name", files
        )
    folder = InputFolder(spark, path)
    return folder.read_lines(folder.files() if files is None else files)


def filter_by_files(df: DataFrame, column: str, files: DataFrame | None) -> DataFrame:
    """Keep rows whose ``column`` matches a ``file_name`` in the materialized ``files``, if given.

    Daily file names sort by date, so a min/max range filter lets the scan skip most of a long log.
    """
    if files is None:
        return df
    file_names = files.select(col("file_name").alias(column))
    in_range = col(column).between(
        *file_names.agg(F.min(column), F.max(column)).first()
    )
    filtered = skew_safe_join(
        df.filter(in_range), broadcast_if_small(file_names), column, "left_semi"
    )
    return filtered.select(*map(quoted, df.columns))


def parse_event_lines(
    lines: DataFrame,
    extra_attributes: Sequence[Attribute] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Parse each line into typed event columns, with a rejection ``reason`` if it is invalid.

    ``extra_attributes`` extends the declared schema. These never make a line invalid; a value of
    the wrong type becomes null. ``keep_others`` collects all remaining attributes, regardless of
    number or name, in the ``other_attributes`` map column. Also supports streaming DataFrames.
    """
    attributes = [*EVENT_ATTRIBUTES, *extra_attributes]
    # Variants preserve the JSON type, which distinguishes 17 from "17" and 17.0.
    schema = StructType(
        [
            StructField(name, StringType() if sql_type == "STRING" else VariantType())
            for name, _, sql_type in attributes
        ]
    )
    field_refs = {
        attribute.name: f"_event.f{i}" for i, attribute in enumerate(attributes)
    }

    def variant_type_sql(name: str) -> str:
        return f"coalesce(substring_index(schema_of_variant({field_refs[name]}), '(', 1), 'VOID')"

    reason_sql = f"""CASE
        WHEN btrim(coalesce(raw_line, ''), ' \t') = '' THEN 'blank'
        WHEN _event IS NULL THEN 'not_an_object'
        WHEN {variant_type_sql("eventId")} != 'BIGINT' THEN 'bad_event_id'
        WHEN {field_refs["userId"]} IS NULL THEN 'no_user'
        WHEN {variant_type_sql("time")} != 'BIGINT'
            OR try_cast({field_refs["time"]} AS BIGINT) NOT BETWEEN 0 AND {MAX_EVENT_TIME}
            THEN 'bad_time'
        WHEN {variant_type_sql("activeTime")} NOT IN ('VOID', 'BIGINT', 'DECIMAL', 'DOUBLE')
            THEN 'bad_active_time'
    END AS reason"""
    columns = [
        f"try_cast({field_refs[name]} AS {sql_type}) AS {quoted(column)}"
        for name, column, sql_type in attributes
    ]
    parsed = with_json_object(lines, "raw_line", schema, "_event").selectExpr(
        *LINE_POSITION_COLUMNS, reason_sql, "raw_line", *columns
    )
    if not keep_others:
        return parsed
    members = parse_json_members(expr("IF(reason IS NULL, raw_line, NULL)"))
    return parsed.withColumn(
        OTHER_ATTRIBUTES,
        map_filter(members, lambda name, _: ~name.isin(list(field_refs))),
    )


def serialize_event_line(events: DataFrame) -> Column:
    """Serialize each event as a JSON line that ``parse_event_lines`` can read back.

    Declared attributes are always written, as null if missing. Additional columns keep their names
    and override undeclared attributes with the same name.
    """
    json_keys = {column: name for name, column, _ in EVENT_ATTRIBUTES}
    excluded = (*_POSITION_COLUMNS, OTHER_ATTRIBUTES, *json_keys, *json_keys.values())
    json_keys |= {column: column for column in events.columns if column not in excluded}
    event_struct = struct(
        *(col(quoted(column)).alias(name) for column, name in json_keys.items())
    )
    if OTHER_ATTRIBUTES not in events.columns:
        return to_json(event_struct, {"ignoreNullFields": "false"})
    undeclared = map_filter(
        OTHER_ATTRIBUTES, lambda name, _: ~name.isin(list(json_keys.values()))
    )
    return build_json_object(undeclared, event_struct)


def nullify_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null on valid rows, so that it is stored only for rejected ones."""
    return parsed.withColumn("raw_line", expr("nvl2(reason, raw_line, NULL)"))


def get_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the valid events with their source file and line number."""
    return parsed.filter("reason IS NULL").drop("reason", "raw_line")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their file, line number, rejection reason and raw text."""
    return parsed.filter("reason IS NOT NULL").select(
        *LINE_POSITION_COLUMNS, "reason", "raw_line"
    )


def with_attribute_columns(
    events: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Replace ``other_attributes`` with a string column for each of ``attributes``."""

    def decode_json_value(_: Column, value: Column) -> Column:
        return from_json(concat(lit("["), value, lit("]")), "ARRAY<STRING>")[0]

    columns = (
        col(OTHER_ATTRIBUTES)[lit(name)].alias(column) for name, column, _ in attributes
    )
    return (
        events.withColumn(
            OTHER_ATTRIBUTES, transform_values(OTHER_ATTRIBUTES, decode_json_value)
        )
        .select("*", *columns)
        .drop(OTHER_ATTRIBUTES)
    )


def build_undeclared_attributes(names: Iterable[str]) -> list[Attribute]:
    """Build string attributes for the names that are not in the declared schema.

    Each column is named after its attribute, with underscores appended to resolve case-insensitive
    name collisions.
    """
    declared = {attribute.name for attribute in EVENT_ATTRIBUTES}
    used_names = {
        "",
        *map(
            str.lower, (*declared, *EVENT_COLUMNS, *_POSITION_COLUMNS, *_ADDED_COLUMNS)
        ),
    }
    attributes = []
    for name in names:
        if name not in declared:
            column = name
            while column.lower() in used_names:
                column += "_"
            used_names.add(column.lower())
            attributes.append(Attribute(name, column))
    return attributes
