"""Deep-shallow suffix sorting (Manzini and Ferragina 2004) of the buckets in one task.

Multikey quicksort orders the suffixes by their first few bytes. Groups that remain tied share long
prefixes, which quicksort would scan repeatedly, so each is sorted with a blind trie instead. Both
phases are vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from broadsheet.llm import arrays

QUICKSORT_DEPTH_BYTES = 16


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing only the first ``depth`` bytes.

    ``starts`` holds the suffix offsets grouped by bucket, and each must have at least ``depth``
    bytes remaining in ``data``. Buckets are sorted independently, and tied suffixes all get the
    lowest rank of their group.
    """
    shallow_depth = min(QUICKSORT_DEPTH_BYTES, (depth - 1) // 8 * 8)
    order, tie_offsets, tie_sizes = _multikey_quicksort(
        data, starts, bucket_sizes, shallow_depth
    )
    ranks = np.empty(len(starts), np.int64)
    ranks[order] = np.arange(len(starts))
    if len(tie_sizes):
        tied_ids = order[arrays.concat_ranges(tie_offsets, tie_sizes)]
        tries = _BlindTries(
            data, starts[tied_ids] + shallow_depth, tie_sizes, depth - shallow_depth
        )
        ranks[tied_ids] = tries.ranks(tie_offsets)
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``max_depth`` bytes, using 8-byte keys.

    Return the sort order and the offset and size of each group of tied suffixes.
    """
    key_at = arrays.sliding_uint64(data, ">").astype(np.uint64)
    order = np.arange(len(starts))
    offsets = arrays.lengths_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    rng = np.random.default_rng(0)
    ties = []
    while True:
        is_tied = (sizes > 1) & (depths == max_depth)
        is_unsorted = (sizes > 1) & (depths < max_depth)
        ties.append((offsets[is_tied], sizes[is_tied]))
        if not is_unsorted.any():
            return order, *map(np.concatenate, zip(*ties))
        offsets = offsets[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]

        positions = arrays.concat_ranges(offsets, sizes)
        suffix_ids = order[positions]
        keys = key_at[starts[suffix_ids] + np.repeat(depths, sizes)]
        key_offsets = arrays.lengths_to_offsets(sizes)[:-1]
        pivots = np.repeat(keys[key_offsets + rng.integers(sizes)], sizes)
        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 8),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, key_offsets, dtype=np.int64)
            order[arrays.concat_ranges(offsets, counts)] = suffix_ids[
                np.flatnonzero(mask)
            ]
            partitions.append((offsets, counts, depths + depth_step))
            offsets = offsets + counts
        offsets, sizes, depths = map(np.concatenate, zip(*partitions))


class _BlindTries:
    """One binary blind trie per group of strings of ``length`` bytes.

    An internal node stores only its branching bit position. String s is assigned leaf ``~s`` and
    internal node s, whose children are ``links[2s]`` and ``links[2s + 1]``. A group's first string
    needs no internal node, so its first link stores the root.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
    ):
        self._data = data
        self._starts = starts
        self._length = length
        group_offsets = arrays.lengths_to_offsets(sizes)[:-1]
        self._roots = 2 * group_offsets
        self._root_of = np.repeat(self._roots, sizes)
        self._links = np.zeros(2 * len(starts), np.int64)
        self._links[self._roots] = ~group_offsets
        self._parting_bits = np.zeros(len(starts), np.int64)
        self._leaf_of = np.arange(len(starts))
        pending = np.delete(self._leaf_of, group_offsets)
        rng = np.random.default_rng(0)
        while len(pending):
            pending = rng.permutation(self._insert(pending))

    def ranks(self, base_ranks: np.ndarray) -> np.ndarray:
        """Return each string's in-order rank in its trie, offset by its group's base rank."""
        n_strings = len(self._starts)
        # Negative indices address the second half, so one array holds both nodes and leaves.
        subtree_sizes = np.zeros(2 * n_strings, np.int64)
        subtree_sizes[~np.arange(n_strings)] = np.bincount(
            self._leaf_of, minlength=n_strings
        )
        levels, nodes = [], self._links[self._roots]
        while len(nodes := nodes[nodes >= 0]):
            levels.append((nodes, self._links[2 * nodes], self._links[2 * nodes + 1]))
            nodes = np.concatenate(levels[-1][1:])
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        node_ranks = np.zeros(2 * n_strings, np.int64)
        node_ranks[self._links[self._roots]] = base_ranks
        for nodes, left, right in levels:
            node_ranks[left], node_ranks[right] = (
                node_ranks[nodes],
                node_ranks[nodes] + subtree_sizes[left],
            )
        return node_ranks[~self._leaf_of]

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Insert at most one new string per edge and return the strings that must be retried."""
        n_bits = 8 * self._length
        leaves = ~self._links[
            self._descend(string_ids, np.full(len(string_ids), n_bits))
        ]
        diff_bits = self._first_difference(string_ids, leaves)
        is_duplicate = diff_bits == n_bits
        self._leaf_of[string_ids[is_duplicate]] = leaves[is_duplicate]
        string_ids = string_ids[~is_duplicate]
        diff_bits = diff_bits[~is_duplicate]

        edges, selected = np.unique(
            self._descend(string_ids, diff_bits), return_index=True
        )
        new_ids = string_ids[selected]
        branch = self._bit(new_ids, diff_bits[selected])
        self._parting_bits[new_ids] = diff_bits[selected]
        self._links[2 * new_ids + branch] = ~new_ids
        self._links[2 * new_ids + 1 - branch] = self._links[edges]
        self._links[edges] = new_ids
        return np.delete(string_ids, selected)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Follow each string's bits down its trie and return the edge where it stops.

        Descent stops at a leaf or at a node that branches at or after the string's bit limit.
        """
        edges = self._root_of[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._links[edges[active]]
            can_descend = (nodes >= 0) & (
                self._parting_bits[nodes] < bit_limits[active]
            )
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = 2 * nodes + self._bit(
                string_ids[active], self._parting_bits[nodes]
            )
        return edges

    def _bit(self, string_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[string_ids] + (positions >> 3)]
            >> (7 - (positions & 7))
        ) & 1

    def _first_difference(
        self, string_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        windows = sliding_window_view(self._data, self._length)
        diff = windows[self._starts[string_ids]]
        diff ^= windows[self._starts[other_ids]]
        byte_index = (diff != 0).argmax(axis=1)
        bit_length = np.frexp(
            diff[np.arange(len(string_ids)), byte_index].astype(np.float32)
        )[1]
        return np.where(
            bit_length > 0, 8 * byte_index + 8 - bit_length, 8 * self._length
        )
