"""Row numbering and ranking that avoid shuffling a whole table or group into one partition."""

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from broadsheet.functions.scores import order_by_score_sql
from broadsheet.functions.sql import make_unique_name
from broadsheet.operators.joins import skew_safe_join
from broadsheet.workspace import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Materialized rows sorted by row number, and the total row count."""

    rows: DataFrame
    count: int


def with_monotonic_id(
    rows: DataFrame, order: Sequence[str | Column], output: str
) -> DataFrame:
    """Sort the rows and add a unique, increasing id that is not necessarily consecutive.

    The result is checkpointed, so losing an executor cannot change the ids.
    """
    # Salt with the input partition id so that rows with a hot key stay spread across partitions.
    salt_col = make_unique_name("_origin", rows.columns)
    return materialize(
        rows.withColumn(salt_col, spark_partition_id())
        .repartitionByRange(*order, salt_col)
        .sortWithinPartitions(*order)
        .drop(salt_col)
        .withColumn(output, monotonically_increasing_id())
    )


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], output: str
) -> NumberedRows:
    """Assign consecutive row numbers starting at 1, using a distributed sort.

    Each range partition numbers its own rows; only the partition counts are collected.
    """
    sorted_rows = with_monotonic_id(rows, order, output)
    partition_expr = f"int(shiftright({output}, {_ROW_BITS}))"
    partition_sizes = dict(sorted_rows.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_expr = (
        f"from_json('{json.dumps(list(offsets))}', 'ARRAY<BIGINT>')[{partition_expr}]"
    )
    row_number = expr(f"{offset_expr} + ({output} & {2**_ROW_BITS - 1})")
    return NumberedRows(
        sorted_rows.withColumn(output, row_number), sum(partition_sizes.values())
    )


def number_within(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column], output: str
) -> DataFrame:
    """Number each group's rows from 1. Unlike a window, this splits large groups across tasks."""
    numbered = number_rows(rows, [*group, *order], output).rows
    offset_col = make_unique_name("_first", numbered.columns)
    group_offsets = numbered.groupBy(*group).agg(F.min(output).alias(offset_col))
    return (
        skew_safe_join(numbered, group_offsets, group, "left")
        .withColumn(output, col(output) - col(offset_col) + 1)
        .drop(offset_col)
    )


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    value_col: str,
    output: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group.

    Group keys must not be null. Unlike a window over the group, this splits large groups: each
    range partition sums its own rows, and only the partition totals are accumulated across them.
    """
    id_col, partition_col, offset_col = (
        make_unique_name(name, rows.columns) for name in ("_code", "_part", "_sum")
    )

    def sum_preceding(
        column: str, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    sorted_rows = with_monotonic_id(rows, [*group, *order], id_col)
    sorted_rows = sorted_rows.withColumn(partition_col, shiftright(id_col, _ROW_BITS))
    offsets = sorted_rows.groupBy(*group, partition_col).agg(
        F.sum(value_col).alias(offset_col)
    )
    offsets = offsets.withColumn(
        offset_col, sum_preceding(offset_col, group, partition_col)
    )
    return (
        sorted_rows.join(offsets, [*group, partition_col])
        .withColumn(
            output,
            sum_preceding(value_col, [*group, partition_col], id_col) + col(offset_col),
        )
        .drop(id_col, partition_col, offset_col)
    )


def with_rank(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add a 1-based ``rank`` per group. Intended for small groups, such as one user's list."""
    return rows.withColumn(
        "rank", expr(f"row_number() OVER (PARTITION BY {group} ORDER BY {order})")
    )


def first_per_group(rows: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so groups can
    be any size.
    """
    return with_rank(rows, group, order).filter(f"rank <= {n}")


def best_per_user(scores: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` articles by ``score``, breaking ties by lower id."""
    return first_per_group(scores, "user_id", order_by_score_sql("score", "doc_id"), n)


def prune_to_top_n_candidates(
    rows: DataFrame, group: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Prune rows in one shuffle, keeping all that have one of their group's top ``n`` values.

    Duplicate values count once, and nulls and NaN are dropped. A large group is split across
    tasks that each keep their local top ``n``, so some lower-valued rows may also remain.
    """
    partition_col, rank_col = (
        make_unique_name(name, rows.columns) for name in ("_origin", "_level")
    )
    # Spark applies the limit before the window's shuffle, so only retained rows are reshuffled.
    local_window = Window.partitionBy(partition_col, *group).orderBy(desc(value_col))
    return (
        rows.filter(f"{value_col} IS NOT NULL AND NOT isnan({value_col})")
        .hint("rebalance", *group)
        .withColumn(partition_col, spark_partition_id())
        .withColumn(rank_col, dense_rank().over(local_window))
        .filter(f"{rank_col} <= {n}")
        .drop(partition_col, rank_col)
    )


def top_n_with_ties(
    rows: DataFrame, group: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` rows by ``value_col``, including ties, with their ``rank``.

    Nulls and NaN are dropped. Any number of rows can tie, so the window only finds each group's
    top ``n`` values and a join retrieves the matching rows.
    """
    group_keys = ", ".join(group)
    rows = rows.filter(f"{value_col} IS NOT NULL AND NOT isnan({value_col})")
    value_ranks = (
        first_per_group(
            rows.select(*group, value_col), group_keys, f"{value_col} DESC", n
        )
        .groupBy(*group, value_col)
        .agg(expr("min(rank) AS rank"))
    )
    top_rows = skew_safe_join(rows, value_ranks, [*group, value_col], "left_semi")
    return skew_safe_join(top_rows, value_ranks, [*group, value_col], "left")
