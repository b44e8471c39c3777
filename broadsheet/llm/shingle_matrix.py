"""Build the document-by-shingle incidence matrix, with columns ordered by ascending frequency.

Shingles are identified by 64-bit hashes. A collision matters only between shingles of the two
documents being compared, which has a probability of about 1e-13 for a thousand shingles each.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first, monotonically_increasing_id, sha2, unhex

from broadsheet.llm import arrays
from broadsheet.llm.frames import checkpoint_and_cleanup, text_or_empty
from broadsheet.llm.words import hash_shingles, hash_words
from broadsheet.operators.joins import spread

# Hashed counters rank shingles by frequency in fixed memory; one byte per counter is broadcast.
COUNTER_BITS = 23
COUNTER_SHARDS = 256


def text_digest() -> Column:
    """Return the SHA-256 digest of a row's full text."""
    return unhex(sha2(text_or_empty(), 256))


def build_prefix_rows(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return a ``row`` id, ``digest``, shingle set ``size`` and ``prefix`` per distinct text.

    The prefix contains just enough of the set's rarest shingles to guarantee that the prefixes of
    two similar sets overlap (prefix filtering). This holds for any fixed ordering, so the frequency
    estimates affect only performance.
    """
    texts = _select_digest_and_text(docs)
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(texts, width)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        prefix_length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        return shingles[
            np.argsort(
                broadcast_frequencies.value[_counter_index(shingles)], kind="stable"
            )[:prefix_length]
        ]

    def compute_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingle_sets = _compute_shingle_sets(batch["text"], width)
            sizes = list(map(len, shingle_sets))
            prefixes = _to_list_array(list(map(select_prefix, shingle_sets)))
            yield pa.record_batch(
                {"digest": batch["digest"], "size": sizes, "prefix": prefixes}
            )

    return checkpoint_and_cleanup(
        texts.mapInArrow(
            compute_prefixes, "digest BINARY, size LONG, prefix ARRAY<LONG>"
        )
        .groupBy("digest")
        .agg(first("size").alias("size"), first("prefix").alias("prefix"))
        .withColumn("row", monotonically_increasing_id())
    )


def build_shingle_rows(docs: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Return the full ``shingles`` set for each ``row`` in ``candidates``, joined on ``digest``."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingle_sets = _to_list_array(_compute_shingle_sets(batch["text"], width))
            yield pa.record_batch({"row": batch["row"], "shingles": shingle_sets})

    return checkpoint_and_cleanup(
        _select_digest_and_text(docs)
        .dropDuplicates(["digest"])
        .join(candidates.select("digest", "row"), "digest")
        .mapInArrow(compute_shingles, "row LONG, shingles ARRAY<LONG>")
    )


def _select_digest_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    shingles, counts = hash_shingles(hash_words(texts), width)
    sorted_shingles = map(
        np.sort, np.split(shingles.view(np.int64), np.cumsum(counts)[:-1])
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_shingles
    ]


def _to_list_array(shingle_sets: list[np.ndarray]) -> pa.ListArray:
    offsets = arrays.lengths_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.concatenate(shingle_sets)
    )


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & ((1 << COUNTER_BITS) - 1)


def _estimate_shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Count all shingles in hashed counters and quantize each counter to the range 0-255."""
    counts = texts.select("text").mapInArrow(
        partial(_count, width), "shard INT, counts BINARY"
    )
    shards = (
        spread(counts, "shard")
        .mapInArrow(_quantize_counts, "shard INT, grades BINARY")
        .collect()
    )
    quantized_counts = np.zeros(
        (COUNTER_SHARDS, (1 << COUNTER_BITS) // COUNTER_SHARDS), np.uint8
    )
    for shard, shard_bytes in shards:
        quantized_counts[shard] = np.frombuffer(shard_bytes, np.uint8)
    return quantized_counts.ravel()


def _count(width: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(1 << COUNTER_BITS, np.uint32)
    for batch in arrays.split_batches(batches):
        shingles, _ = hash_shingles(hash_words(batch["text"]), width)
        np.add.at(counters, _counter_index(shingles), np.uint32(1))
    # Byte planes compress far better than raw integers because the high bytes are nearly all zero.
    byte_planes = counters.view(np.uint8).reshape(COUNTER_SHARDS, -1, counters.itemsize)
    compressed = [zstandard.compress(shard.T.tobytes(), 1) for shard in byte_planes]
    yield pa.record_batch(
        {"shard": np.arange(COUNTER_SHARDS, dtype=np.int32), "counts": compressed}
    )


def _quantize_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for shard, compressed in zip(
            batch["shard"].to_pylist(), batch["counts"].to_pylist()
        ):
            byte_planes = np.frombuffer(
                zstandard.decompress(compressed), np.uint8
            ).reshape(4, -1)
            counts = np.column_stack(byte_planes).view(np.uint32).ravel()
            totals[shard] = totals.get(shard, np.int64(0)) + counts
    for shard, total in totals.items():
        # Subtract the 10th percentile as an estimate of the noise floor from hash collisions.
        excess = np.maximum(total - np.quantile(total, 0.1), 0)
        quantized_counts = np.minimum(8 * np.log2(1 + excess), 255).astype(np.uint8)
        yield pa.record_batch(
            {"shard": np.int32([shard]), "grades": [quantized_counts.tobytes()]}
        )
