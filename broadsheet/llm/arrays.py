"""Array utilities for tasks that process Arrow batches of text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 1 << 20

# The shifts and multipliers of the SplitMix64 finalizer.
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
SPLITMIX_FINAL_SHIFT = 31


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View ``data`` as an Arrow binary array whose values are delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all ``keys`` are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two arrays and their counts. Values must be below 2**31."""
    keys = np.sort(major.astype(np.int64) << 32 | minor)
    starts, counts = find_runs(keys)
    return keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, counts


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap ``values`` in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``limit``; a heavier element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each value in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds about ``limit`` bytes each, to bound memory usage."""
    for batch in batches:
        for row_slice in slice_by_weight(byte_lengths(batch[column]), limit):
            yield batch[row_slice]


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches close to either limit; an oversized ``text`` gets its own batch."""
    pending, num_bytes, num_rows = [], 0, 0
    for batch in split_batches(batches, limit=min(max_bytes, MAX_BATCH_BYTES)):
        for start in range(0, len(batch), max_rows):
            chunk = batch.slice(start, max_rows)
            chunk_bytes = int(byte_lengths(chunk["text"]).sum())
            if pending and (
                num_bytes + chunk_bytes > max_bytes or num_rows + len(chunk) > max_rows
            ):
                yield pa.concat_batches(pending)
                pending, num_bytes, num_rows = [], 0, 0
            pending.append(chunk)
            num_bytes = num_bytes + chunk_bytes
            num_rows = num_rows + len(chunk)
    if pending:
        yield pa.concat_batches(pending)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(find_runs(batch[key].to_numpy())[0][-1])
        if last_run_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, which is bijective."""
    for shift, multiplier in SPLITMIX_STEPS:
        values = values ^ (values >> np.uint64(shift))
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(SPLITMIX_FINAL_SHIFT))
