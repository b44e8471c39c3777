"""Vectorized word splitting and word n-gram hashing for batches of texts."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm import arrays

# 2**64 divided by the golden ratio: an odd multiplier for order-sensitive hash combining.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Possible leading bytes of a UTF-8 encoded Unicode whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
WORDS_PER_PART = 1 << 17


class HashedWords(NamedTuple):
    """Flattened word hashes and lengths for a batch of texts, plus the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Split on ASCII whitespace, lowercase ASCII letters and hash each word to 64 bits."""
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    windows = arrays.sliding_uint64(data)
    hashes = arrays.mix64(windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_pos = 8 * arrays.concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[word_idx] + chunk_pos]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_pos, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        arrays.mix64(
            arrays.mix64(chunks) + chunk_pos.view(np.uint64) * HASH_MULTIPLIER
        ),
    )
    hashes = arrays.mix64(hashes + lengths.view(np.uint64))
    return HashedWords(hashes, lengths, np.diff(np.searchsorted(starts, offsets)))


def hash_shingles(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, including duplicates, and per-text counts.

    A text with fewer than ``width`` words yields a single shingle. A text with no words yields none.
    """
    offsets = arrays.lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for i in range(width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += padded[i : i + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return (
        arrays.mix64(window_hashes[arrays.concat_ranges(offsets[:-1], counts)]),
        counts,
    )


def encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield token ids for successive slices of ``texts``, encoding each distinct word only once.

    Texts are split into words before each space that is not followed by whitespace. This is valid
    for any tokenizer that never merges tokens across such a boundary.
    """
    words, word_offsets = _split_before_spaces(texts)
    token_ids = encode(words.dictionary.cast(pa.string()))
    for text_slice in arrays.slice_by_weight(np.diff(word_offsets), WORDS_PER_PART):
        slice_offsets = word_offsets[text_slice.start : text_slice.stop + 1]
        slice_token_ids = token_ids.take(
            words.indices[slice_offsets[0] : slice_offsets[-1]]
        )
        yield text_slice, concat_lists(
            slice_token_ids, slice_offsets - slice_offsets[0]
        )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    boundaries[space_idx] = ~np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))[
        data[1:][space_idx]
    ]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return arrays.split_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )
