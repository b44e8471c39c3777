"""Deduplicate incoming deliveries and compare them with stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadsheet.functions.sql import exprs, quoted


def get_latest_event_versions(events: DataFrame) -> DataFrame:
    """Return the last delivered version of each event, with its ``deliveries`` count.

    This is a plain aggregation, so in a streaming query its state tracks redelivered events. If the
    input already has a ``deliveries`` column, those counts are summed.
    """
    value_columns = ", ".join(
        map(quoted, events.drop("event_id", "deliveries").columns)
    )
    count_expr = "sum(deliveries)" if "deliveries" in events.columns else "count(*)"
    latest_expr = (
        f"max_by(struct({value_columns}), struct(file_name, line_no)) AS newest"
    )
    return (
        events.groupBy("event_id")
        .agg(*exprs(latest_expr, f"{count_expr} AS deliveries"))
        .select("event_id", "newest.*", "deliveries")
    )


def with_upsert_outcome(
    source: DataFrame,
    target: DataFrame,
    key: str,
    value_columns: Sequence[str],
    version_column: str | None = None,
) -> DataFrame:
    """Label each ``source`` row with the ``outcome`` of upserting it into ``target``.

    The outcome is 'inserted' for a new key, 'stale' if the row's ``version_column`` is lower than
    the target's, 'updated' if any of ``value_columns`` differs, and 'unchanged' otherwise.
    Comparisons are null-safe, with nulls ordered first. Both tables must have one row per key.
    """
    values_struct = f"struct({', '.join(value_columns)})"
    is_stale = (
        f"struct({version_column}) < struct(stored.{version_column})"
        if version_column
        else "false"
    )
    outcome_expr = f"""CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN {is_stale} THEN 'stale'
        WHEN {values_struct} <=> stored THEN 'unchanged'
        ELSE 'updated'
    END"""
    # Semi-join first: unlike the outer join, it can broadcast the keys of a small source.
    matches = target.join(source, key, "left_semi").selectExpr(
        key, f"{values_struct} AS stored"
    )
    return (
        source.join(matches, key, "left")
        .withColumn("outcome", expr(outcome_expr))
        .drop("stored")
    )


def compute_attribute_coverage(lines: DataFrame) -> DataFrame:
    """Count non-null values (``filled``) per file and attribute, with the file's ``valid_lines``.

    ``lines`` has one row per valid line, with its ``file_name`` and a ``members`` map. Only
    attributes that appear in a file are reported for it.
    """
    return (
        lines.selectExpr("file_name", "explode(members) AS (attribute, value)")
        .groupBy("file_name", "attribute")
        .agg(*exprs("count(*) AS named", "count(value) AS filled"))
        # Every valid line has an event id, so the highest attribute count equals the line count.
        .selectExpr(
            "* EXCEPT (named)",
            "max(named) OVER (PARTITION BY file_name) AS valid_lines",
        )
    )
