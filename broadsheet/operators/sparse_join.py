"""Dot-product similarity join of sparse vectors that avoids pair explosion on popular features.

User, article and text similarity all reduce to this operation, as do neighbourhood
recommendations. A naive join on the feature emits every pair that shares one, so a hot key, such
as a live page opened by a fifth of all users, makes the output quadratic. Features are therefore
split into two classes:

* A *rare* feature has a short posting list of targets. All of its products are summed, at a
  bounded cost per entry.
* A *common* feature's posting list is sorted by an upper bound on each target's remaining score
  contribution, and a source scans it only while a pair could still reach the required score.
  This is prefix filtering with L2 bounds (Bayardo et al. 2007; Anastasiu and Karypis 2014).

The few remaining candidate pairs are fully scored by looking up their common features, so the
results are exact. Spark partitions the posting lists into tiles of bounded size
(``sparse_tiles``), and each tile's products are summed and pruned within its task
(``sparse_search``), so only results are emitted as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from broadsheet.functions.scores import TIE_TOLERANCE, meets_threshold
from broadsheet.operators.joins import skew_safe_join, union_all
from broadsheet.operators.sparse_search import Matches, TileSearch
from broadsheet.operators.sparse_tiles import TopKSpec, Tile, join_in_tiles, plan_grid
from broadsheet.workspace import materialize

# Approximation ratio: an approximate search is guaranteed this fraction of the optimal scores.
APPROXIMATE_SHARE = 0.9


@dataclass(frozen=True)
class Limits:
    """Tuning thresholds that control how work is partitioned. They do not affect exact results."""

    # A feature with more targets than this in a tile is treated as common.
    rare_targets: int = 500
    # Skip pruning if the common features generate at most this many products in total.
    cheap_products: int = 12_000_000
    # A source with more entries than this has its products summed across multiple tasks.
    source_entries: int = 5_000
    # A common feature's posting list is scanned in chunks of this many targets.
    chunk_targets: int = 64
    # Number of equivalent targets kept beyond the top k, as replacements for excluded ones.
    stand_ins: int = 100

    def for_estimates(self) -> "Limits":
        """Return limits that make an approximate search prune regardless of input size."""
        return replace(self, cheap_products=0)


class SparseJoin:
    """Similarity join of ``sources`` and ``targets``, both with columns ``id, feature, weight``.

    Weights must be positive, and features must be unique within a vector. ``excluded_pairs``
    lists ``src, dst`` pairs to omit from the results. The inputs are read several times, so they
    should be materialized. Results contain ``src``, ``dst``, their dot product ``score`` and the
    number of ``shared`` features.
    """

    def __init__(
        self,
        sources: DataFrame,
        targets: DataFrame,
        excluded_pairs: DataFrame | None = None,
        limits: Limits = Limits(),
    ):
        columns = "id", "feature", "double(weight) AS weight"
        sources, self._targets = sources.selectExpr(*columns), targets.selectExpr(
            *columns
        )
        self._exclude = excluded_pairs
        self._limits = (
            replace(limits, stand_ins=0) if excluded_pairs is None else limits
        )
        src_type, dst_type = (
            df.schema["id"].dataType.simpleString() for df in (sources, targets)
        )
        self._schema = f"src {src_type}, dst {dst_type}, shared LONG, score DOUBLE"

        entry_counts = sources.groupBy("id").count()
        is_wide = col("count") > limits.source_entries
        num_narrow, num_wide = entry_counts.agg(
            count_if(~is_wide), count_if(is_wide)
        ).first()
        # Each source group gets its own grid. Tuples are (entries, source count, are_wide).
        self._groups = [(sources, num_narrow, False)]
        if num_wide:
            wide_ids = materialize(entry_counts.filter(is_wide).select("id"))
            self._groups = [
                (
                    skew_safe_join(sources, wide_ids, "id", "left_anti"),
                    num_narrow,
                    False,
                ),
                (skew_safe_join(sources, wide_ids, "id", "left_semi"), num_wide, True),
            ]

    def top(self, k: int, share: float = 1.0) -> DataFrame:
        """Return each source's top ``k`` matches with their ``rank``, breaking ties by lower id.

        ``share`` is the approximation ratio. Below 1, the search may miss a match, but only if
        the source's ``k``-th score is within that factor of it. Scores remain exact, so for any
        input, the score at every rank of every source is at least ``share`` times the optimum.
        """
        if not 0 < share <= 1:
            raise ValueError(f"share must be above 0 and at most 1, not {share}")
        search_fn = partial(_find_top_k_in_tile, self._limits, k, share)
        schema = f"{self._schema}, rank INT"
        results = []
        targets = self._targets
        excluded_pairs = self._exclude
        for sources, num_sources, are_wide in self._groups:
            grid = plan_grid(sources, targets, num_sources * k, are_wide)
            top_k_spec = TopKSpec(k, num_sources)
            results.append(
                join_in_tiles(
                    sources,
                    targets,
                    grid,
                    search_fn,
                    schema,
                    excluded_pairs,
                    best=top_k_spec,
                )
            )
        return union_all(results)

    def pairs(
        self,
        min_score: float = 0.0,
        condition: str = "true",
        name_lookup: DataFrame | None = None,
    ) -> DataFrame:
        """Return all matches that reach ``min_score`` and satisfy ``condition`` on ``src, dst``.

        If ``name_lookup`` maps every ``id`` to a ``name``, results also include ``src_name`` and
        ``dst_name``. When matches far outnumber ids, this shuffles much less data than joining
        the names afterwards.
        """
        search_fn = partial(
            _find_pairs_in_tile, self._limits, min_score - TIE_TOLERANCE
        )
        targets = self._targets
        results, schema = [], self._schema
        if name_lookup is not None:
            name_type = name_lookup.schema["name"].dataType.simpleString()
            schema += f", src_name {name_type}, dst_name {name_type}"
        for sources, _, are_wide in self._groups:
            grid = plan_grid(sources, targets, are_wide=are_wide)
            pairs = join_in_tiles(
                sources, targets, grid, search_fn, schema, self._exclude, name_lookup
            )
            results.append(pairs)
        return (
            union_all(results)
            .filter(condition)
            .filter(meets_threshold("score", min_score))
        )


def _find_top_k_in_tile(
    limits: Limits, k: int, share: float, tile: Tile
) -> Iterator[dict]:
    for matches, ranks in _build_tile_search(tile, limits, k).top(share, tile.floors):
        yield {**_with_ids(matches, tile), "rank": ranks}


def _find_pairs_in_tile(limits: Limits, floor: float, tile: Tile) -> Iterator[dict]:
    for matches in _build_tile_search(tile, limits, None).pairs(floor):
        name_columns = zip(
            ("src_name", "dst_name"), tile.names, (matches.src, matches.dst)
        )
        yield _with_ids(matches, tile) | {
            column: names.take(indices) for column, names, indices in name_columns
        }


def _build_tile_search(tile: Tile, limits: Limits, k: int | None) -> TileSearch:
    is_common = tile.targets.sizes > limits.rare_targets
    product_counts = tile.targets.sizes * tile.targets.sizes.clip(
        min=tile.sources.sizes
    )
    is_common &= product_counts[is_common].sum() > limits.cheap_products
    return TileSearch(tile, is_common, limits.chunk_targets, k, limits.stand_ins)


def _with_ids(matches: Matches, tile: Tile) -> dict:
    ids = {
        "src": tile.sources.ids.take(matches.src),
        "dst": tile.targets.ids.take(matches.dst),
    }
    return matches._asdict() | ids
