"""Exact top-k search over one shard's posting lists, using range-maximum queries.

A document's score is the sum of its impacts in a query's posting lists. The sum of each list's
maximum impact within a document interval is therefore an upper bound on any score in it, and a
sparse table provides each maximum in constant time. The search is best-first branch and bound: it
takes the intervals with the highest upper bounds, scores the document with the maximum impact (the
pivot), and splits the interval around it. An interval is pruned without being read once its upper
bound cannot beat the k-th result.

The search is vectorized over all queries in a block, so each step is a few array operations.
"""

from typing import NamedTuple

import numpy as np

from broadsheet.llm import arrays

DOC_ID_BITS = 16
MAX_DOCUMENTS = (1 << DOC_ID_BITS) - 1
# Fibonacci hashing: 2**16 divided by the golden ratio. Impact ties are broken by document ID times
# this value, so a run of duplicates is split in its interior rather than one at a time from an end.
SCRAMBLE_MULTIPLIER = 40_503
UNSCRAMBLE_MULTIPLIER = pow(SCRAMBLE_MULTIPLIER, -1, 1 << DOC_ID_BITS)
# Approximate number of (interval, posting list) pairs processed per step.
LOOKUPS_PER_STEP = 1 << 17


class PostingLists:
    """Concatenated non-empty posting lists of ascending ``docs`` and their ``impacts``.

    Lists must be ordered longest first. Level j of the sparse table holds the maximum of each
    window of 2**j postings. It covers only the leading lists that are at least that long.
    """

    def __init__(self, lengths: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        docs = docs.astype(np.int64)
        keys = arrays.owners(lengths) << DOC_ID_BITS | docs
        # Append a sentinel posting so that the position past the end is a valid index.
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self.impacts = np.append(impacts, 0)
        levels = [impacts << DOC_ID_BITS | docs * SCRAMBLE_MULTIPLIER & MAX_DOCUMENTS]
        while num_postings := int(lengths[lengths >= 1 << len(levels)].sum()):
            half_window = 1 << len(levels) - 1
            prev_level = levels[-1]
            num_windows = num_postings - 2 * half_window + 1
            levels.append(
                np.maximum(
                    prev_level[:num_windows],
                    prev_level[half_window : half_window + num_windows],
                )
            )
        self._level_starts = arrays.lengths_to_offsets([len(level) for level in levels])
        self._table = np.concatenate(levels)

    def position(self, list_ids: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return the position of each list's first posting at or after the given document."""
        return np.searchsorted(self._keys, list_ids << DOC_ID_BITS | docs)

    def holds(
        self, positions: np.ndarray, list_ids: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Check whether the posting at each position matches the given list and document."""
        return self._keys[positions] == (list_ids << DOC_ID_BITS | docs)

    def peaks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each range's maximum as a packed impact and scrambled document ID; 0 if empty."""
        maxima = np.zeros(len(starts), np.int64)
        non_empty = np.flatnonzero(ends > starts)
        starts, ends = starts[non_empty], ends[non_empty]
        levels = np.frexp(ends - starts)[1] - 1
        level_starts = self._level_starts[levels]
        maxima[non_empty] = np.maximum(
            self._table[level_starts + starts],
            self._table[level_starts + ends - (1 << levels)],
        )
        return maxima


class TopKResults(NamedTuple):
    """The top documents per query in rank order, and the total number of documents ``scored``."""

    queries: np.ndarray
    scores: np.ndarray
    docs: np.ndarray
    scored: int


# Row indices of an interval matrix: query, upper bound, first document, exclusive end and pivot.
# A result matrix has only the first three, with the actual score in place of the upper bound.
_QUERY, _SCORE, _FIRST, _END, _PEAK = range(5)


def search_top_k(
    postings: PostingLists,
    list_ids: np.ndarray,
    list_counts: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> TopKResults:
    """Return each query's top ``k`` documents that reach its minimum score.

    ``list_ids`` concatenates the posting list IDs of all queries, and ``list_counts`` gives the
    number of lists per query. ``min_scores`` must be positive. Lower document IDs win ties.
    """
    list_offsets = arrays.lengths_to_offsets(list_counts)

    def get_list_ids(queries: np.ndarray) -> np.ndarray:
        return list_ids[
            arrays.concat_ranges(list_offsets[queries], list_counts[queries])
        ]

    def build_intervals(
        queries, start_docs, end_docs, start_positions, end_positions
    ) -> np.ndarray:
        maxima = postings.peaks(start_positions, end_positions)
        offsets = arrays.lengths_to_offsets(list_counts[queries])[:-1]
        pivots = (
            np.maximum.reduceat(maxima, offsets) & MAX_DOCUMENTS
        ) * UNSCRAMBLE_MULTIPLIER & MAX_DOCUMENTS
        upper_bounds = np.add.reduceat(maxima >> DOC_ID_BITS, offsets)
        return np.stack([queries, upper_bounds, start_docs, end_docs, pivots])

    def score_and_split(
        intervals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        queries, _, start_docs, end_docs, pivots = intervals
        query_lists = get_list_ids(queries)
        interval_indices = arrays.owners(list_counts[queries])
        low, middle, high = (
            postings.position(query_lists, docs[interval_indices])
            for docs in (start_docs, pivots, end_docs)
        )
        has_pivot = postings.holds(middle, query_lists, pivots[interval_indices])
        impacts = postings.impacts[middle] * has_pivot
        scores = np.add.reduceat(
            impacts, arrays.lengths_to_offsets(list_counts[queries])[:-1]
        )
        left = build_intervals(queries, start_docs, pivots, low, middle)
        right = build_intervals(queries, pivots + 1, end_docs, middle + has_pivot, high)
        return np.stack([queries, scores, pivots]), left, right

    threshold_scores = min_scores.copy()
    threshold_docs = np.full(len(list_counts), MAX_DOCUMENTS)

    def prune(entries: np.ndarray) -> np.ndarray:
        loses_ties = entries[_FIRST] > threshold_docs[entries[_QUERY]]
        return entries[
            :, entries[_SCORE] >= threshold_scores[entries[_QUERY]] + loses_ties
        ]

    non_empty_queries = np.flatnonzero(list_counts)
    doc_limits = (0, MAX_DOCUMENTS)
    full_range = (np.full(len(non_empty_queries), limit) for limit in doc_limits)
    frontier = prune(
        build_intervals(
            non_empty_queries,
            *full_range,
            *(postings.position(list_ids, doc) for doc in doc_limits),
        )
    )
    results = np.empty((3, 0), np.int64)
    num_scored = 0
    while frontier.size:
        frontier, ranks = _rank_within_query(frontier)
        should_split = ranks < max(
            1, LOOKUPS_PER_STEP // list_counts[frontier[_QUERY, ranks == 0]].sum()
        )
        candidates, left, right = score_and_split(frontier[:, should_split])
        num_scored += candidates.shape[1]

        results, ranks = _rank_within_query(np.hstack([results, prune(candidates)]))
        filled_queries, kth_scores, kth_docs = results[:, ranks == k - 1]
        threshold_scores[filled_queries], threshold_docs[filled_queries] = (
            kth_scores,
            kth_docs,
        )
        results = results[:, ranks < k]
        frontier = prune(np.hstack([frontier[:, ~should_split], left, right]))
    return TopKResults(*results, num_scored)


def _rank_within_query(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort intervals or results best first within each query; return them with 0-based ranks."""
    entries = entries[
        :, np.lexsort((entries[_FIRST], -entries[_SCORE], entries[_QUERY]))
    ]
    return entries, arrays.concat_ranges(0, arrays.find_runs(entries[_QUERY])[1])
