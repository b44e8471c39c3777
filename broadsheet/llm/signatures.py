"""Partition-based signatures for set similarity joins: similar sets always share a signature.

Sets with a Jaccard similarity of at least t differ in at most (1 - t) / t times the smaller set's
size. If shingles are hashed into more parts than that, the pigeonhole principle guarantees that the
two sets are identical on some part (Arasu, Ganti and Kaushik 2006). The signatures stay selective
even when every individual shingle is common.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from broadsheet.llm import arrays

# Part counts are rounded up to a geometric sequence with this growth factor, so that sets of
# similar size use the same count.
PART_COUNT_GROWTH = 1.2


def generate_signatures(
    shingle_sets: DataFrame, threshold: Fraction, seed: int
) -> DataFrame:
    """Generate one record per ``signature`` of each ``row``'s ``shingles``.

    Each set is partitioned using the part count for its own size (``is_own``) and the counts for
    any smaller similar set. A similar pair shares a signature with ``is_own`` true for at least
    one of the two.
    """

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_signatures = [
                compute_set_signatures(shingles.values.to_numpy(), threshold, seed)
                for shingles in batch["shingles"]
            ]
            signatures, is_own = map(np.concatenate, zip(*row_signatures))
            row_ids = np.repeat(
                batch["row"].to_numpy(), [len(values) for values, _ in row_signatures]
            )
            yield pa.record_batch(
                {"row": row_ids, "signature": signatures, "is_own": is_own}
            )

    return shingle_sets.mapInArrow(
        compute_signatures, "row LONG, signature LONG, is_own BOOLEAN"
    )


def compute_set_signatures(
    shingles: np.ndarray, threshold: Fraction, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and a mask of those that use the part count for its own size."""
    hashes = arrays.mix64(shingles.view(np.uint64) + np.uint64(seed))
    part_counts = _part_counts(len(shingles), threshold)
    part_sums = []
    for n_parts in part_counts:
        # Seed each sum with a hash of the part index and count, so even empty parts are distinct.
        part_sums.append(
            arrays.mix64(np.arange(n_parts, dtype=np.uint64) + np.uint64(n_parts << 32))
        )
        np.add.at(part_sums[-1], hashes % np.uint64(n_parts), hashes)
    return (
        np.concatenate(part_sums).view(np.int64),
        np.repeat(part_counts, part_counts) == part_counts[-1],
    )


def _part_counts(size: int, threshold: Fraction) -> list[int]:
    """Return the part counts needed to match similar sets of this size or smaller."""
    numerator, denominator = threshold.as_integer_ratio()
    min_size = -(-size * numerator // denominator)
    min_parts, max_parts = (
        set_size * (denominator - numerator) // numerator + 1
        for set_size in (min_size, size)
    )
    part_counts = [1]
    while part_counts[-1] < max_parts:
        part_counts.append(math.ceil(part_counts[-1] * PART_COUNT_GROWTH))
    return [n_parts for n_parts in part_counts if n_parts >= min_parts]
