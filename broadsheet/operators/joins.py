"""Join utilities that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from broadsheet.functions.sql import make_unique_name
from broadsheet.workspace import materialize

MAX_BROADCAST_BYTES = 32 << 20
# Number of narrow rows a task can sort or aggregate in memory.
TASK_ROWS = 1_000_000
# Bloom filter size in 64-bit words. More keys raise the false positive rate, but not the size.
FILTER_WORDS = 1 << 19


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting hot keys in ``left`` across multiple tasks.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle
    and the next operator does not rely on the join's partitioning. Joining to an aggregate on the
    same key, or grouping by it afterwards, silently disables this. Adding a hash of the key to the
    join keys forces dedicated shuffles, so skew handling always applies.

    A small side is still broadcast. Prefer ``how='left'`` when every row has a match: it prevents
    Spark from broadcasting a large ``left`` whose size it underestimates.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_col = make_unique_name("_key_hash", left.columns + right.columns)
    key_hash = expr(f"xxhash64({', '.join(join_keys)})")
    return (
        left.withColumn(hash_col, key_hash)
        .join(right.withColumn(hash_col, key_hash), [hash_col, *join_keys], how)
        .drop(hash_col)
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and non-matches, without shuffling them.

    When few rows match, only the possible matches need to be shuffled for an exact join. The keys
    are broadcast as a Bloom filter of bounded size. Key types must be the same on both sides.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    word_col, bits_col = (
        make_unique_name(name, rows.columns + keys.columns)
        for name in ("_word", "_bits")
    )
    word_index = f"pmod({hash_sql} >> 18, {FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(word_index).alias(word_col)).agg(
        expr(f"bit_or({mask}) AS {bits_col}")
    )
    joined = rows.join(
        broadcast(bloom_filter), expr(f"{word_index} = {word_col}"), "left"
    )
    might_match = expr(f"(~coalesce({bits_col}, 0L) & ({mask})) = 0")
    return joined.filter(might_match).drop(word_col, bits_col), joined.filter(
        ~might_match
    ).drop(word_col, bits_col)


def split_by_key_match(
    rows: DataFrame, known_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into ``(matched, unmatched)`` against ``known_keys``, dropping null keys.

    Only the distinct keys, the unmatched rows and a few Bloom filter false positives are shuffled.
    """
    rows = rows.filter(f"{key} IS NOT NULL")
    missing_keys = materialize(
        rows.select(key).distinct().join(known_keys, key, "left_anti")
    )
    maybe_unmatched, matched = prefilter_by_keys(rows, missing_keys, [key])
    matched = matched.unionByName(
        skew_safe_join(maybe_unmatched, missing_keys, key, "left_anti")
    )
    return matched, skew_safe_join(maybe_unmatched, missing_keys, key, "left_semi")


def drop_rare_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows. For most rows with a unique ``key``, only the key is shuffled."""
    duplicate_keys = materialize(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    maybe_duplicates, unique_rows = prefilter_by_keys(rows, duplicate_keys, [key])
    return unique_rows.union(maybe_duplicates.distinct())


def estimate_size_bytes(stored: DataFrame) -> int:
    """Estimate a materialized DataFrame's size from its JSON encoding, for broadcast decisions."""
    (size,) = stored.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    return size or 0


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``MAX_BROADCAST_BYTES``."""
    return (
        broadcast(stored)
        if estimate_size_bytes(stored) <= MAX_BROADCAST_BYTES
        else stored
    )


def translate(
    rows: DataFrame, column: str, dictionary: DataFrame, output: str
) -> DataFrame:
    """Replace ``column`` with ``output`` using a two-column (key, value) lookup table."""
    joined = skew_safe_join(rows, dictionary.toDF(column, "_value"), column, "left")
    return joined.drop(column).withColumnRenamed("_value", output)


def spread(rows: DataFrame, *keys: str, grows_to: int = 0) -> DataFrame:
    """Repartition by ``keys`` across all tasks before an expensive or row-multiplying step.

    Adaptive execution would otherwise coalesce the small input into a few partitions. If the
    output row count is known, pass it as ``grows_to`` to get enough partitions to hold it.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions", str(cores))
    )
    # Spark drops a shuffle identical to an earlier one, so use a non-default partition count.
    return rows.repartition(
        max(shuffle_partitions + cores, grows_to // TASK_ROWS), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def fill_missing_groups(
    report: DataFrame, groups: dict[str, Sequence], zero_fill_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a report row for every group in ``groups``, including groups with no input.

    ``groups`` maps each key column to its values. In added rows, ``zero_fill_cols`` are 0 and the
    other non-key columns are null.
    """
    keys = list(groups)
    expected = report.sparkSession.createDataFrame(pa.table(groups))
    expected = expected.to(report.select(*keys).schema.toNullable())
    return expected.join(report, keys, "left").fillna(0, list(zero_fill_cols))
