"""Parsing and serialization helpers shared by the raw JSON readers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    length,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}
_SENTINEL = "__seal__"
# Matches the content of a JSON string, excluding the enclosing quotes.
_JSON_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def with_json_object(
    rows: DataFrame, text: str, schema: StructType, output: str
) -> DataFrame:
    """Parse ``text`` into a struct column, null unless it is one JSON object matching ``schema``.

    The struct's fields are named ``f0``, ``f1`` and so on, because JSON keys are case-sensitive
    and Spark field names are not.

    ``from_json`` alone ignores anything after the first value. To detect trailing content, the text
    is parsed as the first element of an array whose second element is a sentinel that must survive.
    """
    checksum_expr = f"string(xxhash64({text}))"
    envelope_expr = f"""concat('{{"__entries__":[', {text}, ',{{"{_SENTINEL}":"', {checksum_expr}, '"}}]}}')"""
    entry_schema = StructType([*schema, StructField(_SENTINEL, StringType())])
    envelope_schema = (
        StructType()
        .add("__entries__", ArrayType(entry_schema))
        .add("failure", StringType())
    )
    output_schema = StructType(
        [StructField(f"f{i}", field.dataType) for i, field in enumerate(entry_schema)]
    )
    is_valid = (
        "_parsed.failure IS NULL AND size(_parsed.__entries__) = 2 "
        f"AND get(_parsed.__entries__, 1).{_SENTINEL} = {checksum_expr}"
    )
    # Wrapping the parse in a generator evaluates it once, however many filters use the result.
    parsed = explode(
        array(from_json(expr(envelope_expr), envelope_schema, _STRICT_JSON_OPTIONS))
    )
    return (
        rows.withColumn("_parsed", parsed)
        .withColumn(
            output,
            expr(f"IF({is_valid}, _parsed.__entries__[0], NULL)").cast(output_schema),
        )
        .drop("_parsed")
    )


def parse_json_members(text: Column) -> Column:
    """Parse a valid JSON object into a map from each key to the JSON text of its value.

    Duplicate keys keep their last value, and nulls stay null. Spark's parsers would turn ``"7"``
    and ``7`` into the same text, or round long numbers. To avoid that, every string and literal is
    first wrapped as ``"literal|string"``, with one half empty, and unwrapped after parsing.
    """
    wrapped = regexp_replace(
        text, rf'"({_JSON_STRING_BODY_PATTERN})"|([-\dtf][-+.\w]*+)', '"$2|$1"'
    )
    entries = map_entries(from_json(wrapped, "MAP<STRING, STRING>"))

    def unwrap(entry: Column) -> Column:
        value = entry["value"]
        value_json = when(~value.rlike(r"^[\[{]"), quote_json_string(value)).otherwise(
            value
        )
        unwrapped = regexp_replace(
            value_json, rf'"([^"|]++)\|"|(")\|({_JSON_STRING_BODY_PATTERN}")', "$1$2$3"
        )
        return struct(substr(entry["key"], lit(2)), unwrapped)

    def deduplicate_keys(entries: Column) -> Column:
        def is_last_occurrence(entry: Column, i: Column) -> Column:
            return ~array_contains(
                F.slice(entries["key"], i + 2, size(entries)), entry["key"]
            )

        has_unique_keys = size(array_distinct(entries["key"])) == size(entries)
        return when(has_unique_keys, entries).otherwise(
            F.filter(entries, is_last_occurrence)
        )

    return map_from_entries(
        transform(transform(array(entries), deduplicate_keys)[0], unwrap)
    )


def build_json_object(members: Column, known_fields: Column | None = None) -> Column:
    """Serialize a ``parse_json_members`` map as a JSON object.

    The fields of the ``known_fields`` struct, if given, come first.
    """

    def serialize_member(entry: Column) -> Column:
        value = coalesce(entry["value"], lit("null"))
        return concat_ws(":", quote_json_string(entry["key"]), value)

    parts = [transform(map_entries(members), serialize_member)]
    if known_fields is not None:
        parts.insert(
            0, _strip_brackets(to_json(known_fields, {"ignoreNullFields": "false"}))
        )
    return concat(lit("{"), concat_ws(",", *parts), lit("}"))


def quote_json_string(text: Column) -> Column:
    """Quote and escape a string as a JSON string literal."""
    return _strip_brackets(to_json(array(text)))


def _strip_brackets(json_text: Column) -> Column:
    return transform(
        array(json_text), lambda text: substring(text, 2, length(text) - 2)
    )[0]
