"""Similarity search within one tile of a ``SparseJoin``.

Sources and targets are identified by their index in the tile's sorted ids. A pair is encoded as
one integer key holding both indices, so that pairs sort by source and then by target.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from broadsheet.functions.scores import ROUNDING_SCALE, TIE_TOLERANCE
from broadsheet.operators.sparse_tiles import (
    Lists,
    Tile,
    distinct,
    expand_ranges,
    stable_argsort,
    split_into_strips,
)


class Matches(NamedTuple):
    """Scored pairs, sorted by source and then by target."""

    src: np.ndarray
    dst: np.ndarray
    shared: np.ndarray
    score: np.ndarray

    def take(self, selector: np.ndarray | slice) -> "Matches":
        """Return the pairs selected by an index array, boolean mask or slice."""
        return Matches(*(column[selector] for column in self))


class _FeatureEntries:
    """One side's entries for the given features, sorted by vector and then in ``features`` order."""

    def __init__(self, postings: Lists, features: np.ndarray):
        self.features, entry_idx = postings.by_owner(features)
        self.owners = postings.owners[entry_idx]
        self.weights = postings.values["weight"][entry_idx]
        self.sizes = np.bincount(self.owners, minlength=len(postings.ids))
        self.starts = np.r_[0, np.cumsum(self.sizes)]

    def of(self, start: int, stop: int) -> slice:
        """Return the slice of entries that belong to the vectors in ``[start, stop)``."""
        return slice(self.starts[start], self.starts[stop])

    def per_owner(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` per vector with ``ufunc``. Vectors with no entries get 0."""
        result = np.zeros(len(self.sizes), values.dtype)
        result[self.sizes > 0] = ufunc.reduceat(
            values, self.starts[:-1][self.sizes > 0]
        )
        return result


class _CommonFeatureEntries(_FeatureEntries):
    """Entries for common features, most frequent feature first.

    For each vector, ``norms`` holds the L2 norm of these entries and ``marks`` holds a 64-bit mask
    with a bit set for each of its features.
    """

    def __init__(self, postings: Lists, features: np.ndarray):
        super().__init__(postings, features)
        feature_ranks = np.zeros(len(postings.sizes), np.int32)
        feature_ranks[features] = np.arange(len(features))
        self.features = feature_ranks[self.features]
        self.norms = np.sqrt(self.per_owner(np.add, self.weights**2))
        self.marks = self.per_owner(np.bitwise_or, np.int64(1) << (self.features & 63))

    def tails(self) -> np.ndarray:
        """Return each entry's prefix norm, over its vector's entries that are at least as common."""
        return np.sqrt(
            pd.Series(self.weights**2).groupby(self.owners).cumsum().to_numpy()
        )

    def lookalikes(self) -> tuple[np.ndarray, np.ndarray]:
        """Group vectors with identical entries and return each one's 0-based rank and group size."""
        salts = pd.util.hash_array(self.features.astype(np.int64) + 1)
        hashes = pd.util.hash_array(pd.util.hash_array(self.weights) + salts)
        fingerprints = pd.Series(self.per_owner(np.add, hashes))
        groups = fingerprints.groupby(fingerprints, sort=False)
        return groups.cumcount().to_numpy(), groups.transform("size").to_numpy()


class TileSearch:
    """Search a tile for matches one strip of sources at a time, excluding its marked pairs.

    Among targets with identical common-feature entries, the first ``k + stand_ins`` go into the
    primary posting lists and the rest (*spares*) into overflow lists. Unless a rare feature
    distinguishes them, spares can only tie with lower ids, so a source scans the overflow lists
    only if it excludes more than ``stand_ins`` of the primary targets that have spares.
    """

    def __init__(
        self,
        tile: Tile,
        is_common: np.ndarray,
        chunk: int,
        k: int | None,
        stand_ins: int,
    ):
        self._tile, self._chunk, self._k = tile, chunk, k
        self._bits = len(tile.targets.ids).bit_length()
        self._excluded = np.sort(self._key(*tile.marked))
        common = np.flatnonzero(is_common)
        common = common[np.argsort(-tile.targets.sizes[common], kind="stable")]
        self._rare = _FeatureEntries(tile.sources, np.flatnonzero(~is_common))
        self._sources = _CommonFeatureEntries(tile.sources, common)
        self._targets = _CommonFeatureEntries(tile.targets, common)
        self._tails, targets = self._sources.tails(), self._targets
        self._lookup = targets.owners.astype(np.int64) << 32 | targets.features

        max_primary = np.inf if k is None else k + stand_ins
        dup_ranks, dup_counts = targets.lookalikes()
        has_spares = (
            (dup_ranks < max_primary) & (dup_counts > max_primary) & (targets.sizes > 0)
        )
        src, dst = tile.marked
        excluded_counts = np.bincount(
            src[has_spares[dst]], minlength=len(tile.sources.ids)
        )
        self._needs_spares = excluded_counts > stand_ins

        list_ids = 2 * targets.features + (dup_ranks >= max_primary)[targets.owners]
        prefix_norms = targets.tails()
        self._listed = np.lexsort((-prefix_norms, list_ids))
        self._sizes = np.bincount(list_ids, minlength=2 * len(common))
        self._starts = np.cumsum(self._sizes) - self._sizes
        chunk_counts = -(-self._sizes // chunk)
        self._first_chunks = np.cumsum(chunk_counts) - chunk_counts
        chunk_list_ids, chunk_idx = expand_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        # Complex numbers sort by real part first, so one binary search finds both list and depth.
        self._heads = (
            chunk_list_ids
            - 1j
            * prefix_norms[
                self._listed[self._starts[chunk_list_ids] + chunk_idx * chunk]
            ]
        )

    def top(
        self, threshold_ratio: float, min_scores: np.ndarray | None = None
    ) -> Iterator[tuple[Matches, np.ndarray]]:
        """Yield each source's top ``k`` matches and their ranks, subject to any ``min_scores``."""
        k, sources = self._k, self._sources
        min_scores = np.zeros(len(sources.sizes)) if min_scores is None else min_scores
        for start, stop, rare_matches in self._rare_sums(2 * k * sources.sizes):
            list_ids = self._lists(start, stop)
            if not len(list_ids):
                yield _top_k_matches(
                    rare_matches.take(
                        rare_matches.score >= min_scores[rare_matches.src]
                    ),
                    k,
                )
                continue
            thresholds = np.maximum(min_scores[start:stop], 0)
            seed_depths = 0
            if sources.sizes[start:stop][thresholds == 0].any():
                # The k-th score among a few strong candidates is a lower bound for the true top k.
                seed_depths = np.minimum(self._sizes[list_ids], [2 * k, 0])
                candidates, partial_matches = self._with_common(
                    rare_matches, start, stop, seed_depths
                )
                top_idx = np.sort(_top_k_indices(partial_matches, 2 * k)[0])
                seed_matches, ranks = _top_k_matches(
                    self._complete(candidates.take(top_idx)), k
                )
                kth_matches = seed_matches.take(ranks == k)
                np.maximum.at(
                    thresholds,
                    kth_matches.src - start,
                    kth_matches.score - TIE_TOLERANCE,
                )
            depths = np.maximum(
                seed_depths, self._depths(start, stop, thresholds / threshold_ratio)
            )
            for matches in self._reaching(rare_matches, start, thresholds, depths):
                yield _top_k_matches(matches, k)

    def pairs(self, min_score: float) -> Iterator[Matches]:
        """Yield all matches that score at least ``min_score``."""
        for start, stop, rare_matches in self._rare_sums(self._sources.sizes):
            thresholds = np.full(stop - start, min_score)
            yield from self._reaching(
                rare_matches, start, thresholds, self._depths(start, stop, thresholds)
            )

    def _key(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        return src.astype(np.int64) << self._bits | dst

    def _matches(self, keys: np.ndarray, *sums: np.ndarray) -> list[np.ndarray]:
        """Drop excluded pairs from the sorted ``keys`` and return source, target and ``sums``."""
        if len(keys) and len(self._excluded):
            excluded_keys = self._excluded[
                slice(*self._excluded.searchsorted([keys[0], keys[-1] + 1]))
            ]
            positions = keys.searchsorted(excluded_keys)
            keep_mask = np.ones(len(keys), bool)
            keep_mask[positions[keys[positions] == excluded_keys]] = False
            keys, sums = keys[keep_mask], [values[keep_mask] for values in sums]
        return [keys >> self._bits, keys & ((1 << self._bits) - 1), *sums]

    def _rare_sums(self, extra_costs: np.ndarray) -> Iterator[tuple[int, int, Matches]]:
        """Yield the bounds of each strip of sources and its dot products over rare features."""
        rare, targets = self._rare, self._tile.targets
        for start, stop in split_into_strips(
            rare.per_owner(np.add, targets.sizes[rare.features]) + extra_costs
        ):
            entry_slice = rare.of(start, stop)
            features = rare.features[entry_slice]
            src_entries, dst_entries = expand_ranges(
                targets.starts[features], targets.sizes[features]
            )
            keys, inverse = distinct(
                self._key(
                    rare.owners[entry_slice][src_entries], targets.owners[dst_entries]
                )
            )
            products = (
                rare.weights[entry_slice][src_entries]
                * targets.values["weight"][dst_entries]
            )
            sums = np.bincount(inverse), np.bincount(inverse, products).astype(
                float, copy=False
            )
            yield start, stop, Matches(*self._matches(keys, *sums))

    def _lists(self, start: int, stop: int) -> np.ndarray:
        """Return the primary and overflow list ids for each common entry of a range of sources."""
        return 2 * self._sources.features[
            self._sources.of(start, stop), None
        ] + np.arange(2)

    def _depths(self, start: int, stop: int, thresholds: np.ndarray) -> np.ndarray:
        """Return how deep to scan each posting list for pairs that could meet the threshold.

        The score of a pair that shares no rare feature is bounded above by the product of its
        prefix norms at the least common feature it shares.
        """
        entry_slice = self._sources.of(start, stop)
        list_ids = self._lists(start, stop)
        src_idx = self._sources.owners[entry_slice]
        min_norms = thresholds[src_idx - start] / np.maximum(
            self._tails[entry_slice], np.sqrt(np.finfo(float).tiny)
        )
        chunk_ends = self._heads.searchsorted(
            list_ids - 1j * min_norms[:, None], "right"
        )
        depths = np.minimum(
            (chunk_ends - self._first_chunks[list_ids]) * self._chunk,
            self._sizes[list_ids],
        )
        depths[:, 1] *= self._needs_spares[src_idx]
        return depths

    def _with_common(
        self, rare_matches: Matches, start: int, stop: int, depths: np.ndarray
    ) -> tuple[Matches, Matches]:
        """Add candidates by scanning to ``depths``. Return their rare-only and running sums."""
        entry_slice = self._sources.of(start, stop)
        src_entries, dst_entries = expand_ranges(
            self._starts[self._lists(start, stop)].ravel(), depths.ravel()
        )
        src_entries = entry_slice.start + (src_entries >> 1)
        dst_entries = self._listed[dst_entries]
        common_keys = self._key(
            self._sources.owners[src_entries], self._targets.owners[dst_entries]
        )
        keys, inverse = distinct(
            np.concatenate([self._key(rare_matches.src, rare_matches.dst), common_keys])
        )
        rare_idx, common_idx = np.split(inverse, [len(rare_matches.src)])
        shared = np.zeros(len(keys), np.int64)
        score = np.zeros(len(keys))
        shared[rare_idx], score[rare_idx] = rare_matches.shared, rare_matches.score
        products = (
            self._sources.weights[src_entries] * self._targets.weights[dst_entries]
        )
        common_sums = np.bincount(common_idx, minlength=len(keys)), np.bincount(
            common_idx, products, len(keys)
        )
        src, dst, *sums = self._matches(
            keys, shared, score, shared + common_sums[0], score + common_sums[1]
        )
        return Matches(src, dst, *sums[:2]), Matches(src, dst, *sums[2:])

    def _reaching(
        self,
        rare_matches: Matches,
        start: int,
        thresholds: np.ndarray,
        depths: np.ndarray,
    ) -> Iterator[Matches]:
        """Yield the pairs that meet their source's threshold, with exact scores.

        Rescoring a candidate costs one lookup per common feature. Where that outweighs the savings
        from pruning, the source scans its posting lists in full, so its sums are already exact.
        """
        sources = self._sources
        stop = start + len(thresholds)
        entry_slice = sources.of(start, stop)
        full_depths = self._sizes[self._lists(start, stop)]
        src_offsets = sources.owners[entry_slice] - start
        pruned_cost, full_cost = (
            np.bincount(src_offsets, d.sum(axis=1), len(thresholds))
            for d in (depths, full_depths)
        )
        use_full_scan = full_cost <= pruned_cost * sources.sizes[start:stop]
        depths = np.where(use_full_scan[src_offsets, None], full_depths, depths)

        def can_reach_threshold(pairs: Matches) -> np.ndarray:
            max_common_score = sources.norms[pairs.src] * self._targets.norms[pairs.dst]
            return pairs.score + max_common_score >= thresholds[pairs.src - start]

        # A pair pruned here may reappear without its rare sum, but then it scores even lower.
        rare_matches = rare_matches.take(can_reach_threshold(rare_matches))
        for strip_start, strip_stop in split_into_strips(
            np.where(use_full_scan, full_cost, pruned_cost)
        ):
            strip_start = start + strip_start
            strip_stop = start + strip_stop
            strip_slice = sources.of(strip_start, strip_stop)
            candidates, matches = self._with_common(
                rare_matches.take(
                    slice(*rare_matches.src.searchsorted([strip_start, strip_stop]))
                ),
                strip_start,
                strip_stop,
                depths[
                    strip_slice.start
                    - entry_slice.start : strip_slice.stop
                    - entry_slice.start
                ],
            )
            rescore_idx = np.flatnonzero(
                ~use_full_scan[candidates.src - start] & can_reach_threshold(candidates)
            )
            _, _, matches.shared[rescore_idx], matches.score[rescore_idx] = (
                self._complete(candidates.take(rescore_idx))
            )
            yield matches.take(matches.score >= thresholds[matches.src - start])

    def _complete(self, rare_matches: Matches) -> Matches:
        """Add the common-feature products to the rare sums. Bitmasks avoid most lookup misses."""
        sources, targets = self._sources, self._targets
        shared = rare_matches.shared.copy()
        score = rare_matches.score.copy()
        bitmasks = sources.marks[rare_matches.src] & targets.marks[rare_matches.dst]
        sizes = sources.sizes[rare_matches.src] * (bitmasks != 0)
        for start, stop in split_into_strips(sizes):
            pair_idx, src_entries = expand_ranges(
                sources.starts[rare_matches.src[start:stop]], sizes[start:stop]
            )
            maybe_shared = (
                bitmasks[start:stop][pair_idx] >> (sources.features[src_entries] & 63)
                & 1
                == 1
            )
            pair_idx = pair_idx[maybe_shared]
            src_entries = src_entries[maybe_shared]
            lookup_keys = (
                rare_matches.dst[start:stop][pair_idx] << 32
                | sources.features[src_entries]
            )
            dst_entries = np.minimum(
                self._lookup.searchsorted(lookup_keys), len(self._lookup) - 1
            )
            is_shared = self._lookup[dst_entries] == lookup_keys
            products = sources.weights[src_entries] * targets.weights[dst_entries]
            shared[start:stop] += np.bincount(
                pair_idx[is_shared], minlength=stop - start
            )
            score[start:stop] += np.bincount(
                pair_idx[is_shared], products[is_shared], stop - start
            )
        return Matches(rare_matches.src, rare_matches.dst, shared, score)


def _top_k_indices(pairs: Matches, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each source's top ``k`` pairs. Lower targets win ties."""
    if not len(pairs.src):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    rounded = np.floor(pairs.score * ROUNDING_SCALE + 0.5)
    src = pairs.src - pairs.src[0]
    sort_keys = rounded.max() - rounded
    if not sort_keys.max() < 1 << 32:
        sort_keys = np.unique(-rounded, return_inverse=True)[1]
    order = stable_argsort(src << 32 | sort_keys.astype(np.int64))
    sizes = np.bincount(src)
    group_idx, ranks = expand_ranges(np.zeros_like(sizes), np.minimum(sizes, k))
    return order[(np.cumsum(sizes) - sizes)[group_idx] + ranks], (ranks + 1).astype(
        np.int32
    )


def _top_k_matches(pairs: Matches, k: int) -> tuple[Matches, np.ndarray]:
    indices, ranks = _top_k_indices(pairs, k)
    return pairs.take(indices), ranks
