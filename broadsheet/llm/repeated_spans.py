"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix. Windows are bucketed by their *anchor*
(minimizer), the minimum hash among their substrings of a fixed shorter length. Equal windows
therefore share a bucket, as do most adjacent windows, which are shuffled together as one *segment*.
Anchors are counted first, so bytes are sent only to buckets with multiple windows. Each bucket is
then sorted by `suffix_sort`, and suffixes with equal rank are duplicates. Hashes are used only for
bucketing; equality is always checked on the bytes.

An oversized bucket is salted into sub-buckets of bounded size. Each sub-bucket forwards one copy of
each distinct window to another pass, which uses the whole window as the anchor. This repeats until
no bucket is oversized.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from broadsheet.llm import arrays
from broadsheet.llm.frames import evaluate_once, checkpoint_and_cleanup, text_or_empty
from broadsheet.llm.suffix_sort import rank_suffixes
from broadsheet.llm.words import HASH_MULTIPLIER
from broadsheet.operators.joins import skew_safe_join, spread, union_all

MIN_SPAN_BYTES = 200
WINDOWS_PER_PIECE = 1 << 14
WINDOWS_PER_BUCKET = 1 << 16
HASH_BATCH_BYTES = 1 << 17
SORT_BATCH_BYTES = 1 << 19
# Ids may be null or duplicated, so the key includes a text hash to distinguish such documents.
DOCUMENT_KEY = ["id", "tag"]
PIECE_KEY = [*DOCUMENT_KEY, "start"]
ANCHOR_SCHEMA = "id LONG, tag LONG, start INT, anchor LONG, skip INT, windows INT"
WINDOW_RUN_SCHEMA = "id LONG, tag LONG, start INT, windows INT, bytes BINARY"


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_SPAN_BYTES,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Find the UTF-8 byte spans covered by repeated substrings of at least ``min_bytes`` bytes.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, the maximal ``spans`` as ``start``
    and ``end`` byte offsets, and the ``kept`` bytes outside them. Every occurrence is included,
    even overlapping ones in the same text, and matches never cross document boundaries. Null texts
    and texts shorter than ``min_bytes`` have no spans. Duplicate rows match each other.
    """
    docs_with_spans = _with_spans(
        docs.select("doc_id", "text"), min_bytes, windows_per_bucket
    )
    content = _to_utf8_bytes(col("row.text"))
    return docs_with_spans.select(
        col("row.doc_id").cast("long").alias("doc_id"),
        length(content).cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(content, col("spans"), whole_characters=False)
        .cast("binary")
        .alias("kept"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_SPAN_BYTES,
    windows_per_bucket: int = WINDOWS_PER_BUCKET,
) -> DataFrame:
    """Return ``docs`` with the spans found by `find_repeated_spans` removed from ``text``.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. All rows
    are retained, even if their text becomes empty, and null texts stay null.
    """
    text = col("row.text").cast("string")
    deduped_text = _remove_spans(
        _to_utf8_bytes(text), col("spans"), whole_characters=True
    )
    row = col("row").withField(
        "text", when(size("spans") > 0, deduped_text).otherwise(text)
    )
    docs_with_spans = _with_spans(docs, min_bytes, windows_per_bucket)
    return docs_with_spans.select(row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, width: int, windows_per_bucket: int) -> DataFrame:
    if width < 1 or windows_per_bucket < 2:
        raise ValueError("min_bytes must be at least 1 and bucket_windows at least 2")
    key_cols = (
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64(text_or_empty()).alias("tag"),
    )
    content = col("content")
    starts = sequence(lit(0), length(content) - width, lit(WINDOWS_PER_PIECE))
    piece = substring(content, col("start") + 1, WINDOWS_PER_PIECE + width - 1)
    pieces = (
        docs.select(*key_cols, _to_utf8_bytes(col("text")).alias("content"))
        .filter(length(content) >= width)
        .withColumn("start", explode(starts))
        .select(*PIECE_KEY, piece.alias("bytes"))
    )
    span = struct("start", (col("start") + col("windows") + width - 1).alias("end"))
    spans = checkpoint_and_cleanup(
        _find_repeated_windows(pieces, width, windows_per_bucket)
        .groupBy(*DOCUMENT_KEY)
        .agg(evaluate_once(collect_set(span), _merge_spans).alias("spans"))
    )
    joined = skew_safe_join(
        docs.select(*key_cols, struct("*").alias("row")), spans, DOCUMENT_KEY, "left"
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def _find_repeated_windows(
    pieces: DataFrame, width: int, windows_per_bucket: int
) -> DataFrame:
    """Return runs of consecutive repeated windows as a ``start`` offset and a ``windows`` count."""
    # Longer anchors give fewer spurious matches; shorter anchors give fewer, longer segments.
    anchor_bytes = max(1, width // 3)
    repeated_runs = []
    while True:
        runs = _sort_buckets(pieces, width, anchor_bytes, windows_per_bucket)
        repeated_runs.append(runs.filter(col("bytes").isNull()))
        pieces = runs.filter(col("bytes").isNotNull()).drop("windows")
        if pieces.isEmpty():
            return union_all(repeated_runs)
        anchor_bytes = width


def _sort_buckets(
    pieces: DataFrame, width: int, anchor_bytes: int, windows_per_bucket: int
) -> DataFrame:
    """Run one pass, returning repeated runs (null ``bytes``) and next-pass runs (non-null)."""
    anchors = pieces.mapInArrow(
        partial(_find_anchors, width, anchor_bytes), ANCHOR_SCHEMA
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("windows").alias("windows"), count("*").alias("segments"))
        .filter("segments > 1")
        .select("anchor", ceil(col("windows") / windows_per_bucket).alias("parts"))
    )
    candidate_segments = checkpoint_and_cleanup(
        skew_safe_join(anchors, shared_anchors, "anchor")
        .groupBy(*PIECE_KEY)
        .agg(
            collect_set(struct("anchor", "parts", "skip", "windows")).alias("segments")
        )
    )
    start = col("start") + col("skip")
    salt = pmod(xxhash64(*DOCUMENT_KEY, start), col("parts"))
    segments = (
        pieces.groupBy(*PIECE_KEY)
        .agg(first("bytes").alias("bytes"), count("*").alias("copies"))
        .join(candidate_segments, PIECE_KEY)
        .select(*PIECE_KEY, "bytes", "copies", inline("segments"))
        .select(
            *DOCUMENT_KEY,
            start.alias("start"),
            xxhash64("anchor", salt).alias("bucket"),
            (col("parts") > 1).alias("salted"),
            "copies",
            substring("bytes", col("skip") + 1, col("windows") + width - 1).alias(
                "bytes"
            ),
        )
    )
    by_bucket = spread(segments, "bucket").sortWithinPartitions("bucket", *PIECE_KEY)
    return checkpoint_and_cleanup(
        by_bucket.mapInArrow(
            partial(_find_duplicate_suffixes, width), WINDOW_RUN_SCHEMA
        )
    )


def _find_anchors(
    width: int, anchor_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each piece into segments of consecutive windows with the same anchor.

    A segment that contains its anchor more than once may have an internal repeat. It is emitted
    twice so that its anchor counts as shared.
    """
    hashes_per_window = width - anchor_bytes + 1
    for batch in arrays.split_batches(batches, "bytes", HASH_BATCH_BYTES):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        hashes = _rolling_reduce(data.astype(np.uint64), anchor_bytes, _hash_pair)
        window_counts = np.diff(offsets) - width + 1
        window_starts, piece_ids = arrays.concat_ranges(
            offsets[:-1], window_counts
        ), arrays.owners(window_counts)
        anchors = _rolling_reduce(hashes, hashes_per_window, np.minimum)[window_starts]
        run_starts, run_lengths = arrays.find_runs(anchors, piece_ids)

        hash_counts = run_lengths + hashes_per_window - 1
        is_anchor = hashes[
            arrays.concat_ranges(window_starts[run_starts], hash_counts)
        ] == np.repeat(anchors[run_starts], hash_counts)
        emit_counts = np.minimum(
            np.add.reduceat(
                is_anchor, arrays.lengths_to_offsets(hash_counts)[:-1], dtype=np.int32
            ),
            2,
        )
        run_starts, run_lengths = np.repeat(run_starts, emit_counts), np.repeat(
            run_lengths, emit_counts
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(piece_ids[run_starts]) for name in PIECE_KEY},
                "anchor": anchors[run_starts].view(np.int64),
                "skip": (
                    window_starts[run_starts] - offsets[piece_ids[run_starts]]
                ).astype(np.int32),
                "windows": run_lengths.astype(np.int32),
            }
        )


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the two halves may overlap."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width += shift
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = left * HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    hashes += right
    return hashes


def _find_duplicate_suffixes(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows by sorting the suffixes in each bucket.

    Identical segments are deduplicated before sorting and weighted by their number of copies.
    """
    for batch in arrays.align_batches_by_key(
        arrays.split_batches(batches, "bytes", SORT_BATCH_BYTES), "bucket"
    ):
        bucket_ids = arrays.owners(arrays.find_runs(batch["bucket"].to_numpy())[1])
        content = batch["bytes"].dictionary_encode().indices.to_numpy()
        _, unique_rows, row_to_segment = np.unique(
            bucket_ids * len(batch) + content, return_index=True, return_inverse=True
        )
        data, offsets = arrays.flatten_bytes(batch["bytes"].take(unique_rows))
        window_counts = np.diff(offsets) - width + 1
        window_starts = arrays.concat_ranges(offsets[:-1], window_counts)
        segment_ids = arrays.owners(window_counts)
        bucket_sizes = np.bincount(bucket_ids[unique_rows], window_counts).astype(
            np.int64
        )
        ranks = rank_suffixes(data, window_starts, bucket_sizes, width)

        copies = np.bincount(row_to_segment, batch["copies"].to_numpy())
        run_starts, run_lengths = _find_marked_runs(
            np.bincount(ranks, copies[segment_ids])[ranks] > 1, segment_ids
        )
        runs_per_segment = np.bincount(
            segment_ids[run_starts], minlength=len(unique_rows)
        )
        run_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(runs_per_segment)[row_to_segment],
            runs_per_segment[row_to_segment],
        )
        relative_starts = window_starts - offsets[segment_ids]
        yield _build_window_run_batch(
            batch,
            arrays.owners(runs_per_segment[row_to_segment]),
            relative_starts[run_starts[run_indices]],
            run_lengths[run_indices],
        )

        is_salted = np.asarray(batch["salted"])[unique_rows]
        if is_salted.any():
            is_representative = np.zeros(len(window_starts), bool)
            is_representative[np.unique(ranks, return_index=True)[1]] = True
            run_starts, run_lengths = _find_marked_runs(
                is_representative & is_salted[segment_ids], segment_ids
            )
            byte_lengths = run_lengths + width - 1
            forwarded_bytes = data[
                arrays.concat_ranges(window_starts[run_starts], byte_lengths)
            ]
            content = arrays.split_bytes(
                forwarded_bytes, arrays.lengths_to_offsets(byte_lengths)
            ).cast(pa.binary())
            yield _build_window_run_batch(
                batch,
                unique_rows[segment_ids[run_starts]],
                relative_starts[run_starts],
                run_lengths,
                content,
            )


def _find_marked_runs(
    mask: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_starts, run_lengths = arrays.find_runs(mask, segment_ids)
    return run_starts[mask[run_starts]], run_lengths[mask[run_starts]]


def _build_window_run_batch(
    segments: pa.RecordBatch,
    row_indices: np.ndarray,
    relative_starts: np.ndarray,
    run_lengths: np.ndarray,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: segments[name].take(row_indices) for name in DOCUMENT_KEY},
            "start": (
                segments["start"].to_numpy()[row_indices] + relative_starts
            ).astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "bytes": (
                pa.nulls(len(row_indices), pa.binary()) if content is None else content
            ),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    endpoints = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return evaluate_once(endpoints, merge)


def _to_utf8_bytes(text: Column) -> Column:
    return coalesce(text.cast("string"), lit("")).cast("binary")


def _remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    def concat_gaps(content: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            return F.filter(
                sequence(offset, offset + 3 * step),
                lambda pos: ~substring(content, pos + 1, 1).between(b"\x80", b"\xbf"),
            )[0]

        def extract_gap(start: Column, end: Column) -> Column:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
            return substring(content, start + 1, end - start).cast("string")

        gap_starts = array_prepend(spans["end"], 0)
        gap_ends = array_append(spans["start"], length(content))
        return array_join(zip_with(gap_starts, gap_ends, extract_gap), "")

    return evaluate_once(content, concat_gaps)
