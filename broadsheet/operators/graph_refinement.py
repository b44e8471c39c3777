"""Approximate nearest neighbours by graph refinement, for vectors with only frequent features.

Bounds cannot prune such data, so an exact search scores nearly all pairs. NN-Descent (Dong,
Charikar and Li 2011) instead assumes that a neighbour's neighbours are likely to be neighbours.
Each iteration runs a local join on every vector's *neighbourhood* (the ``circle`` column): its
neighbours and at most as many reverse neighbours. Each vector retains its best candidates. The cost
per vector and iteration is independent of the dataset size, and features are never join keys.

Initial neighbourhoods group vectors that are adjacent when sorted by a MinHash of their features.
After each iteration, recall is measured against an exact search on a random sample. Iteration stops
once recall exceeds the target by a safety margin. If the graph converges before that, the search
falls back to the exact algorithm.
"""

import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, get, lit, pmod, xxhash64

from broadsheet.functions.scores import (
    ROUNDING_SCALE,
    TIE_TOLERANCE,
    order_by_score_sql,
)
from broadsheet.functions.sql import exprs
from broadsheet.operators.joins import skew_safe_join, spread, union_all
from broadsheet.operators.ordering import first_per_group, number_rows
from broadsheet.operators.sparse_join import SparseJoin
from broadsheet.workspace import materialize

TARGET_RECALL = 0.9
# Sample size for estimating recall, and the required margin above the target in standard errors.
SAMPLE_SIZE = 400
STANDARD_ERRORS = 3
# With fewer neighbours per node, the search gets stuck in local optima.
MIN_DEGREE = 20
# Number of MinHash orderings used to build the initial neighbourhoods.
INITIAL_ORDERINGS = 4
# Vectors with more entries than this are excluded from the graph and use the exact search.
MAX_ENTRIES = 1_000
# Limits on the neighbourhoods and total vector entries in a block, which is scored by one task.
NEIGHBOURHOODS_PER_BLOCK = 512
ENTRIES_PER_BLOCK = 4_000_000
# The graph has converged when an iteration improves neither hits nor misses by this fraction.
LEAST_PROGRESS = 0.03

_ADJACENCY_SCHEMA = (
    "id LONG, neighbours ARRAY<LONG>, scores ARRAY<DOUBLE>, are_new ARRAY<BOOLEAN>"
)
_EDGE_EXPRS = (
    "id AS src",
    "inline(arrays_zip(neighbours, scores, are_new)) AS (dst, score, is_new)",
)


class RefinementResult(NamedTuple):
    """Nearest neighbours as ``src, dst, score, rank``, and the recall after each iteration.

    ``is_exact`` is true if the graph converged too early and the exact search was used instead.
    """

    nearest: DataFrame
    recalls: list[float]
    is_exact: bool = False


def refine_neighbours(
    vectors: DataFrame,
    k: int,
    recall: float = TARGET_RECALL,
    max_entries: int = MAX_ENTRIES,
) -> RefinementResult:
    """Find the approximate ``k`` nearest neighbours of each vector, excluding itself.

    ``vectors`` must be materialized, with integer ``id`` and ``feature`` columns and a positive
    ``weight``. Scores are exact dot products greater than 0. Mean recall is at least ``recall``,
    with tied neighbours treated as interchangeable.
    """
    if not 0 < recall < 1 or k < 1:
        raise ValueError(
            "Refinement needs a recall between 0 and 1, and at least one neighbour"
        )
    entry_counts = materialize(vectors.groupBy("id").count())
    is_wide = f"count > {max_entries}"
    n_wide, n_nodes, mean_entries = entry_counts.agg(
        *exprs(f"count_if({is_wide})", "count(*)", f"avg(least(count, {max_entries}))")
    ).first()
    narrow_df, exact_dfs = vectors, []
    if n_wide:
        narrow_df, wide_df = (
            materialize(
                skew_safe_join(vectors, entry_counts.filter(is_wide), "id", how)
            )
            for how in ("left_anti", "left_semi")
        )
        exact_dfs = [
            _compute_exact_neighbours(wide_df, vectors, k),
            _compute_exact_neighbours(narrow_df, wide_df, k),
        ]

    nodes = narrow_df.groupBy("id").agg(
        expr("collect_list(struct(feature, weight)) AS entries")
    )
    nodes = nodes.selectExpr(
        "id", "entries.feature AS features", "entries.weight AS weights"
    )
    nodes = materialize(nodes)
    degree = max(k, MIN_DEGREE)
    block_size = min(
        NEIGHBOURHOODS_PER_BLOCK, ENTRIES_PER_BLOCK / (2 * degree * (mean_entries or 1))
    )
    graph = _KnnGraph(nodes, degree, max(1, math.ceil(n_nodes / block_size)))
    ground_truth = _sample_ground_truth(nodes, n_nodes - n_wide, k)
    recalls = []
    for iteration in count():
        graph.introduce(
            graph.neighbour_circles(iteration) if iteration else graph.hashed_circles()
        )
        mean_recall, std_error = _measure_recall(graph.edges(k), ground_truth)
        recalls.append(mean_recall)
        if mean_recall - STANDARD_ERRORS * std_error >= recall:
            candidates = union_all([graph.edges(k), *exact_dfs]).select(
                "src", "dst", "score"
            )
            return RefinementResult(
                first_per_group(
                    candidates, "src", order_by_score_sql("score", "dst"), k
                ),
                recalls,
            )
        if iteration and mean_recall - recalls[-2] <= LEAST_PROGRESS * min(
            mean_recall, 1 - mean_recall
        ):
            return RefinementResult(
                _compute_exact_neighbours(vectors, vectors, k), recalls, is_exact=True
            )


class _KnnGraph:
    """Adjacency lists sorted by descending score, flagging edges added in the last iteration."""

    def __init__(self, nodes: DataFrame, degree: int, n_blocks: int):
        self._nodes = nodes
        self._degree = degree
        self._blocks = n_blocks
        self._lists = nodes.sparkSession.createDataFrame([], _ADJACENCY_SCHEMA).limit(0)

    def edges(self, k: int) -> DataFrame:
        """Return the top ``k`` edges of each node as ``src, dst, score, is_new``."""
        sliced_columns = {
            column: F.slice(column, 1, k) for column in self._lists.columns[1:]
        }
        return self._lists.withColumns(sliced_columns).selectExpr(*_EDGE_EXPRS)

    def hashed_circles(self) -> DataFrame:
        """Group adjacent nodes in several orderings by their two lowest feature hashes."""
        minhash_sql = "slice(array_sort(transform(features, f -> xxhash64(f, turn))), 1, 2) AS lowest"
        replicated = self._nodes.selectExpr(
            "*", f"explode(sequence(1, {INITIAL_ORDERINGS})) AS turn"
        )
        keyed = replicated.selectExpr(
            "id", "turn", minhash_sql, "xxhash64(id, turn) AS draw"
        )
        return number_rows(keyed, ["turn", "lowest", "draw"], "place").rows.selectExpr(
            f"place DIV {2 * self._degree} AS circle",
            "id",
            "true AS is_new",
            "true AS listens",
        )

    def neighbour_circles(self, number: int) -> DataFrame:
        """Group each node's neighbours with a new sample of its reverse neighbours.

        A hub node can appear in every neighbourhood, but receives candidates (``listens``) only
        through its sampled edges. This keeps both the neighbourhood size and the number of
        candidates per node independent of the dataset size.
        """
        edges = self.edges(self._degree)
        sampled_edges = first_per_group(
            edges, "dst", f"xxhash64(src, dst, {number})", self._degree
        )
        active_members = sampled_edges.selectExpr(
            "stack(2, src, dst, dst, src)", "is_new", "true"
        )
        passive_members = edges.selectExpr(
            "src AS circle", "dst AS id", "is_new", "false AS listens"
        )
        return passive_members.union(active_members)

    def introduce(self, neighbourhoods: DataFrame) -> None:
        """Score the pairs within each neighbourhood and retain each node's top neighbours."""
        degree = self._degree
        members = neighbourhoods.withColumn(
            "block", pmod(xxhash64("circle"), lit(self._blocks))
        )
        thresholds = self._lists.select("id", get("scores", degree - 1).alias("floor"))
        nodes = self._nodes.join(thresholds, "id", "left").fillna(0.0, ["floor"])
        block_nodes = skew_safe_join(
            members.selectExpr("block AS owner", "id").distinct(), nodes, "id"
        )
        candidates = (
            spread(members.withColumnRenamed("id", "member"), "block")
            .groupBy("block")
            .cogroup(spread(block_nodes, "owner").groupBy("owner"))
            .applyInArrow(
                lambda member_table, node_table: _score_neighbourhoods(
                    degree, member_table, node_table
                ),
                _ADJACENCY_SCHEMA,
            )
        )
        existing = self._lists.withColumn(
            "are_new", expr("array_repeat(false, size(scores))")
        )
        partition_key = pmod(xxhash64("id"), lit(self._blocks))
        grouped = spread(
            candidates.union(existing).withColumn("home", partition_key), "home"
        ).groupBy("home")
        merged = grouped.applyInArrow(
            lambda adjacency: _merge_neighbour_lists(degree, adjacency),
            _ADJACENCY_SCHEMA,
        )
        self._lists = materialize(merged)


def _compute_exact_neighbours(
    sources: DataFrame, targets: DataFrame, k: int
) -> DataFrame:
    self_pairs = sources.selectExpr("id AS src", "id AS dst").distinct()
    return SparseJoin(sources, targets, self_pairs).top(k).drop("shared")


def _sample_ground_truth(nodes: DataFrame, n_nodes: int, k: int) -> DataFrame:
    """Return each sampled node's exact top-k ``length``, ``last`` score and ``ties`` with it."""
    oversampled = nodes.filter(
        f"pmod(xxhash64(id), {max(n_nodes, 1)}) < {2 * SAMPLE_SIZE}"
    )
    sample = oversampled.orderBy(xxhash64("id")).limit(SAMPLE_SIZE)
    explode_template = "inline(arrays_zip(features, weights)) AS (feature, {})"
    # The broadcast is limited to SAMPLE_SIZE vectors, each with a bounded number of entries.
    queries = broadcast(sample.selectExpr("id AS src", explode_template.format("own")))
    return materialize(
        spread(nodes, "id")
        .selectExpr("id AS dst", explode_template.format("other"))
        .join(queries, "feature")
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(expr("sum(own * other) AS score"))
        .transform(first_per_group, "src", "score DESC", k)
        .selectExpr("*", "min(score) OVER (PARTITION BY src) AS last")
        .groupBy("src", "last")
        .agg(
            *exprs(
                "count(*) AS length",
                f"count_if(score <= last + {TIE_TOLERANCE}D) AS ties",
            )
        )
    )


def _measure_recall(edges: DataFrame, ground_truth: DataFrame) -> tuple[float, float]:
    """Return the mean recall over the sample and its standard error."""
    strict_hits = f"count_if(score > last + {TIE_TOLERANCE}D)"
    tied_hits = f"least(max(ties), count_if(abs(score - last) <= {TIE_TOLERANCE}D))"
    grouped = edges.join(broadcast(ground_truth), "src").groupBy("src")
    recalls = grouped.agg(expr(f"({strict_hits} + {tied_hits}) / max(length) AS share"))
    recalls = (
        ground_truth.join(recalls, "src", "left")
        .fillna(0.0)
        .toArrow()["share"]
        .to_numpy()
    )
    return (
        (float(recalls.mean()), recalls.std() / len(recalls) ** 0.5)
        if len(recalls)
        else (1.0, 0.0)
    )


class _Pairs(NamedTuple):
    src: np.ndarray
    dst: np.ndarray
    score: np.ndarray
    is_new: np.ndarray

    def take(self, indices: np.ndarray) -> "_Pairs":
        return _Pairs(*(column[indices] for column in self))

    def best_lists(self, degree: int) -> pa.Table:
        """Return one row per source with its top distinct pairs. Existing pairs win ties."""
        pairs = self.take(np.lexsort((self.is_new, self.dst, self.src)))
        is_first = np.ones(len(pairs.src), bool)
        is_first[1:] = (np.diff(pairs.src) != 0) | (np.diff(pairs.dst) != 0)
        pairs = pairs.take(is_first)
        rounded = np.floor(pairs.score * ROUNDING_SCALE + 0.5)
        pairs = pairs.take(np.lexsort((pairs.is_new, -rounded, pairs.src)))
        pairs = pairs.take(
            np.arange(len(rounded)) - np.searchsorted(pairs.src, pairs.src) < degree
        )
        ids, starts = np.unique(pairs.src, return_index=True)
        offsets = np.append(starts, len(pairs.src)).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column) for column in pairs[1:]
        )
        return pa.table([ids, *list_arrays], ["id", "neighbours", "scores", "are_new"])


def _merge_neighbour_lists(degree: int, adjacency: pa.Table) -> pa.Table:
    sources = adjacency["id"].take(pc.list_parent_indices(adjacency["neighbours"]))
    columns = (
        pc.list_flatten(adjacency[name]) for name in ("neighbours", "scores", "are_new")
    )
    return _Pairs(*(column.to_numpy() for column in (sources, *columns))).best_lists(
        degree
    )


def _score_neighbourhoods(degree: int, members: pa.Table, nodes: pa.Table) -> pa.Table:
    """Return the top pairs in a block that score above the receiving member's ``floor``.

    Pairs in which neither member is new are skipped, as they were compared in an earlier iteration.
    """
    nodes = nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    min_scores = nodes["floor"].to_numpy() + TIE_TOLERANCE
    features = nodes["features"].combine_chunks()
    offsets = features.offsets.to_numpy()
    feature_ids = features.values.to_numpy()
    weights = pc.list_flatten(nodes["weights"]).to_numpy()

    candidates = []
    for rows, is_new, is_receiver in _iter_neighbourhoods(members, ids):
        sizes = offsets[rows + 1] - offsets[rows]
        member_idx = np.repeat(np.arange(len(rows)), sizes)
        entry_idx = (
            np.arange(len(member_idx))
            + (offsets[rows + 1] - np.cumsum(sizes))[member_idx]
        )
        # Only features shared by at least two members become columns of the dense matrix.
        _, inverse, feature_counts = np.unique(
            feature_ids[entry_idx], return_inverse=True, return_counts=True
        )
        columns = np.cumsum(feature_counts > 1)
        is_shared = feature_counts[inverse] > 1
        dense = np.zeros((len(rows), columns[-1]))
        dense[member_idx[is_shared], columns[inverse[is_shared]] - 1] = weights[
            entry_idx[is_shared]
        ]

        scores = dense @ dense.T
        np.fill_diagonal(scores, 0)
        thresholds = np.where(is_receiver, min_scores[rows], np.inf)
        src_idx, dst_idx = np.nonzero(
            (scores > thresholds[:, None]) & (is_new[:, None] | is_new)
        )
        candidates.append(
            (ids[rows[src_idx]], ids[rows[dst_idx]], scores[src_idx, dst_idx])
        )
    sources, targets, scores = map(np.concatenate, zip(*candidates))
    return _Pairs(sources, targets, scores, np.ones(len(scores), bool)).best_lists(
        degree
    )


def _iter_neighbourhoods(
    members: pa.Table, ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each neighbourhood's indices into ``ids`` and its ``is_new`` and ``listens`` flags."""
    aggregations = [("is_new", "any"), ("listens", "any")]
    members = members.group_by(["circle", "member"], use_threads=False).aggregate(
        aggregations
    )
    members = members.sort_by("circle")
    rows = np.searchsorted(ids, members["member"].to_numpy())
    split_points = np.flatnonzero(np.diff(members["circle"].to_numpy())) + 1
    columns = rows, members["is_new_any"].to_numpy(), members["listens_any"].to_numpy()
    return zip(*(np.split(column, split_points) for column in columns))
