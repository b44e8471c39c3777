"""Join two tables of sparse vectors on the feature, without shuffling one row per pair.

Sources are hash-partitioned into *blocks* and targets into *shards*. Within each partition, a
feature's entries are packed into a posting list, and the posting lists are joined. A *tile* (one
block paired with one shard) therefore receives each list it needs once, however many of its sources
use it. Pairs are materialized only inside the tile's task, one *strip* (a batch of sources) at a
time. More data increases the number of tiles, not their size.

Every block needs the posting list of a common feature, so replication grows quadratically with the
data. When it would be too costly, both sides are stored once instead, and the tiles read their
posting lists from the stored partitions (see ``crossing``).
"""

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, expr, struct
from pyspark.sql.pandas.types import to_arrow_type

from broadsheet.functions.scores import order_by_score_sql
from broadsheet.functions.sql import exprs
from broadsheet.operators import crossing
from broadsheet.operators.joins import TASK_ROWS, skew_safe_join, spread, union_all
from broadsheet.operators.ordering import first_per_group

# Maximum entries per tile on each side, and the minimum number of products that justifies a tile.
TILE_SOURCE_ENTRIES = 1_000_000
TILE_TARGET_ENTRIES = 8_000_000
MIN_TILE_PRODUCTS = 500_000
# Above this many replicated target entries, storing the posting lists pays off.
MIN_STORED_COPIES = 500_000
# Entries per stored shard, and the maximum top-k matches that a task buffers across shards.
STORED_SHARD_ENTRIES = 2_000_000
MAX_BUFFERED_MATCHES = 1_000_000
# Approximate number of products computed per strip.
PRODUCTS_PER_STRIP = 1 << 17


class TileGrid(NamedTuple):
    """The number of hash partitions for the sources and the targets, with size statistics.

    ``entries`` is the total entry count of both sides, and ``longest`` the maximum for one feature.
    ``listed`` is the number of target entries, and ``copies`` their replicated count over all tiles.
    """

    blocks: int
    shards: int
    entries: int
    longest: int
    listed: int
    copies: int


class TopKSpec(NamedTuple):
    """A request for only the top ``k`` rows per source. ``sources`` is the number of sources."""

    k: int
    sources: int


class Lists:
    """One side of a tile: a posting list per feature, stored contiguously.

    ``owners`` holds each entry's index into the sorted ``ids``, and ``values`` its other columns.
    """

    def __init__(self, packed: dict[str, list[pa.Array]]):
        ids = pa.chunked_array(packed.pop("id"))
        self.sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = pc.unique(pc.list_flatten(ids)).sort()
        self.owners = pc.index_in(pc.list_flatten(ids), self.ids).to_numpy()
        del ids
        self.values = {
            name: pc.list_flatten(pa.chunked_array(packed.pop(name))).to_numpy()
            for name in list(packed)
        }

    def only(self, features: np.ndarray) -> "Lists":
        """Return the posting lists of ``features``, in that order, leaving ``ids`` unchanged."""
        subset = copy.copy(self)
        sizes = self.sizes[features]
        entry_idx = expand_ranges(self.starts[features], sizes)[1]
        subset.sizes, subset.starts = sizes, np.cumsum(sizes) - sizes
        subset.owners = self.owners[entry_idx]
        subset.values = {
            name: values[entry_idx] for name, values in self.values.items()
        }
        return subset

    def by_owner(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and index of each entry of ``features``, sorted by vector id."""
        list_idx, entry_idx = expand_ranges(self.starts[features], self.sizes[features])
        order = stable_argsort(self.owners[entry_idx])
        return features[list_idx[order]], entry_idx[order]


class Tile(NamedTuple):
    """Both sides' posting lists for their shared features, and the indices of the marked pairs.

    ``names`` holds the names of each side's sorted ids, if provided. ``floors`` holds the minimum
    score that each source's matches must reach, if known from other tiles.
    """

    sources: Lists
    targets: Lists
    marked: tuple[np.ndarray, np.ndarray]
    names: tuple[pa.Array, ...] = ()
    floors: np.ndarray | None = None


class _PackedPartition(NamedTuple):
    """A stored block or shard: a posting list per feature, plus any marked pairs and names."""

    features: pa.Array
    lists: Lists
    marked: list[pa.ChunkedArray]
    names: tuple[pa.Array, ...]


def plan_grid(
    sources: DataFrame,
    targets: DataFrame,
    results_per_shard: int = 0,
    are_wide: bool = False,
) -> TileGrid:
    """Choose the grid with the lowest shuffle cost among those whose tiles fit in a task.

    ``results_per_shard`` is the number of rows each shard returns for merging. Set ``are_wide`` if
    a single source may need every posting list, in which case only more shards shrink a tile.
    """
    tagged_entries = sources.selectExpr("feature", "1 AS s", "0 AS t").union(
        targets.selectExpr("feature", "0", "1")
    )
    # Bucket features by log2 of their source count, with one bucket for those on only one side.
    histogram = (
        tagged_entries.groupBy("feature")
        .agg(*exprs("double(sum(s)) AS s", "double(sum(t)) AS t"))
        .groupBy(expr("IF(s > 0 AND t > 0, floor(log2(s)), -1)"))
        .agg(*exprs("sum(s)", "sum(t)", "sum(s * t)", "max(s + t)"))
        .collect()
    )
    histogram = np.array(sorted(histogram), float).reshape(-1, 5)
    size_stats = (
        int(histogram[:, 1:3].sum()),
        int(histogram[:, 4].max(initial=0)),
        int(histogram[:, 2].sum()),
    )
    source_counts, target_counts, products = histogram[histogram[:, 0] >= 0, 1:4].T
    cores = sources.sparkSession.sparkContext.defaultParallelism
    useful_parallelism = min(cores, int(products.sum() // MIN_TILE_PRODUCTS))
    min_blocks = max(
        1, useful_parallelism, math.ceil(source_counts.sum() / TILE_SOURCE_ENTRIES)
    )

    def estimate_cost(num_blocks: int) -> tuple[float, TileGrid]:
        hit_probability = (
            1 if are_wide else 1 - (1 - 1 / num_blocks) ** (products / target_counts)
        )
        entries_needed = (target_counts * hit_probability).sum()
        num_shards = max(1, math.ceil(entries_needed / TILE_TARGET_ENTRIES))
        # Each result is shuffled as a separate row, which costs as much as several packed entries.
        cost = num_blocks * entries_needed + num_shards * (
            source_counts.sum() + 4 * results_per_shard
        )
        return cost, TileGrid(
            num_blocks, num_shards, *size_stats, int(num_blocks * entries_needed)
        )

    return min(estimate_cost(min_blocks << doublings) for doublings in range(8))[1]


def join_in_tiles(
    sources: DataFrame,
    targets: DataFrame,
    grid: TileGrid,
    reduce_tile: Callable[[Tile], Iterable[dict]],
    schema: str,
    marked_pairs: DataFrame | None = None,
    names: DataFrame | None = None,
    best: TopKSpec | None = None,
) -> DataFrame:
    """Apply ``reduce_tile`` to each tile whose sides share a feature, and return the output rows.

    Both sides have ``id``, ``feature`` and any other numeric columns, all non-null.
    ``marked_pairs`` lists ``src, dst`` pairs to pass to their tile, and ``names`` maps every ``id``
    to its ``name``. With ``best``, the output is merged into a top k across tiles, which requires
    ``src, dst, score`` columns and ``rank`` as the last column.
    """
    result = _join_stored_postings(
        sources, targets, grid, reduce_tile, schema, marked_pairs, names, best
    )
    if result is None:
        result = (
            _join_replicated_postings(
                sources, targets, grid, reduce_tile, schema, marked_pairs, names
            ),
            grid.shards,
        )
    joined, tasks_per_source = result
    if best and tasks_per_source > 1:
        return first_per_group(
            joined, "src", order_by_score_sql("score", "dst"), best.k
        )
    return joined


def _join_stored_postings(
    sources: DataFrame,
    targets: DataFrame,
    grid: TileGrid,
    reduce_tile: Callable[[Tile], Iterable[dict]],
    schema: str,
    marked_pairs: DataFrame | None,
    names: DataFrame | None,
    best: TopKSpec | None,
) -> tuple[DataFrame, int] | None:
    """Join via stored partitions, returning the output and the number of tasks per source.

    Return None if replicating the posting lists is preferable: when there are few copies, when a
    tile needs little of its shard, or when a single vector makes its partition too large for a task.
    """
    cores = sources.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(grid.listed / STORED_SHARD_ENTRIES)
    needs_merge = best is not None and num_shards > 1
    num_blocks = max(
        min(cores, grid.blocks * grid.shards),
        math.ceil((grid.entries - grid.listed) / TILE_SOURCE_ENTRIES),
        math.ceil(best.k * best.sources / MAX_BUFFERED_MATCHES) if needs_merge else 1,
    )
    if grid.copies <= max(
        MIN_STORED_COPIES, num_blocks * grid.listed / crossing.READS_PER_COPY
    ):
        return None

    def assign_partitions(
        entries: DataFrame, num_partitions: int, *metadata_dfs: DataFrame | None
    ) -> DataFrame:
        dfs = [
            entries.where("feature IS NOT NULL"),
            *(df for df in metadata_dfs if df is not None),
        ]
        return union_all(dfs).selectExpr("*", _part("id", num_partitions, "part"))

    pairs = (
        None if marked_pairs is None else marked_pairs.selectExpr("src AS id", "dst")
    )
    sides = assign_partitions(sources, num_blocks, pairs, names), assign_partitions(
        targets, num_shards, names
    )
    if any(crossing.max_part_size(side) > TILE_TARGET_ENTRIES for side in sides):
        return None

    def process_block(
        block: _PackedPartition | None, shards: Iterator[_PackedPartition | None]
    ) -> Iterator[dict | pa.RecordBatch]:
        if block is None:
            return
        tiles = filter(None, (_build_tile(block, shard) for shard in shards if shard))
        if needs_merge:
            top_k = crossing.TopKAccumulator(block.lists.ids, "src", "dst", best.k)
            for tile in tiles:
                top_k.add(reduce_tile(tile._replace(floors=top_k.floors)))
            yield from top_k.ranked()
        else:
            for tile in tiles:
                yield from reduce_tile(tile)

    pack_fns = (
        partial(_pack_partition, to_arrow_type(df.schema["id"].dataType))
        for df in (sources, targets)
    )
    stored = map(crossing.store_parts, sides, (num_blocks, num_shards), pack_fns)
    num_tasks = crossing.tasks_per_block(num_shards)
    return (
        crossing.cross_join_parts(*stored, num_tasks, process_block, schema),
        num_tasks,
    )


def _join_replicated_postings(
    sources: DataFrame,
    targets: DataFrame,
    grid: TileGrid,
    reduce_tile: Callable[[Tile], Iterable[dict]],
    schema: str,
    marked_pairs: DataFrame | None,
    names: DataFrame | None,
) -> DataFrame:
    """Join by replicating each posting list to every tile that needs it."""
    postings = _join_posting_lists(sources, targets, grid).drop("feature")
    metadata_dfs = []
    if marked_pairs is not None:
        partition_exprs = _part("src", grid.blocks, "block"), _part(
            "dst", grid.shards, "shard"
        )
        metadata_dfs.append(marked_pairs.selectExpr(*partition_exprs, "src", "dst"))
    if names is not None:
        axes = ("block", grid.blocks), ("shard", grid.shards)
        for (axis, axis_size), (other_axis, other_size) in (axes, axes[::-1]):
            partition_exprs = (
                _part("id", axis_size, axis),
                f"explode(sequence(0, {other_size - 1})) AS {other_axis}",
            )
            metadata_dfs.append(names.selectExpr(*partition_exprs, "id", "name"))
    for metadata_df in metadata_dfs:
        # Use empty lists, since runs of null lists would take quadratic time to convert to Arrow.
        for side in ("sources", "targets"):
            empty_arrays = (
                array().cast(f.dataType).alias(f.name)
                for f in postings.schema[side].dataType
            )
            metadata_df = metadata_df.withColumn(side, struct(*empty_arrays))
        postings = union_all([postings, metadata_df])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if tile := _unpack_tile(batches):
            pa.default_memory_pool().release_unused()
            yield from map(pa.record_batch, reduce_tile(tile))

    # One partition per tile avoids having to sort the posting lists.
    tile_id = expr(f"block * {grid.shards} + shard")
    return postings.repartitionById(grid.blocks * grid.shards, tile_id).mapInArrow(
        process_partition, schema
    )


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges, returning the range index and the value of each element."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(sizes) + sizes)[range_idx],
    )


def split_into_strips(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split ``costs`` into ranges costing at most ``PRODUCTS_PER_STRIP`` beyond their first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(costs) // PRODUCTS_PER_STRIP, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(costs)])


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, via a much faster plain sort if possible."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the index of each input key among them."""
    order = stable_argsort(keys)
    sorted_keys = keys[order]
    inverse = np.empty(len(keys), np.int64)
    is_first = np.diff(sorted_keys, prepend=-1) != 0
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def _part(key: str, num_partitions: int, name: str) -> str:
    # Hash the id as a string so its partition does not depend on the width of its integer type.
    return f"int(pmod(xxhash64(string({key})), {num_partitions})) AS {name}"


def _join_posting_lists(
    sources: DataFrame, targets: DataFrame, grid: TileGrid
) -> DataFrame:
    """Join each feature's posting list in every block with its posting list in every shard.

    If every feature fits in a task, a single shuffle serves both the aggregation and the join.
    """
    features_fit = grid.longest <= TILE_SOURCE_ENTRIES

    def build_postings(
        entries: DataFrame, num_partitions: int, partition_col: str, name: str
    ) -> DataFrame:
        with_partition = entries.selectExpr(
            "*", _part("id", num_partitions, partition_col)
        )
        shuffle_keys = ["feature"] if features_fit else ["feature", partition_col]
        if grid.entries > TASK_ROWS:
            return _collect_posting_lists(
                spread(with_partition, *shuffle_keys, grows_to=grid.entries),
                partition_col,
                name,
            )
        return _collect_posting_lists(
            with_partition.repartition(*shuffle_keys), partition_col, name
        )

    source_postings = build_postings(sources, grid.blocks, "block", "sources")
    target_postings = build_postings(targets, grid.shards, "shard", "targets")
    if features_fit:
        return source_postings.join(target_postings.hint("merge"), "feature")
    return skew_safe_join(source_postings, target_postings, "feature")


def _collect_posting_lists(
    entries: DataFrame, partition_col: str, name: str
) -> DataFrame:
    value_cols = [
        column for column in entries.columns if column not in ("feature", partition_col)
    ]
    array_fields = ", ".join(f"entries.{column} AS {column}" for column in value_cols)
    return (
        entries.groupBy("feature", partition_col)
        .agg(collect_list(struct(*value_cols)).alias("entries"))
        .selectExpr("feature", partition_col, f"struct({array_fields}) AS {name}")
    )


def _pack_partition(id_type: pa.DataType, rows: pa.Table) -> _PackedPartition | None:
    """Pack a partition into posting lists. Rows with a null feature are marked pairs or names."""
    entries = rows.drop([name for name in ("dst", "name") if name in rows.column_names])
    metadata = rows.filter(rows["feature"].is_null())
    if len(metadata) == len(rows):
        return None
    if len(metadata):
        entries = entries.filter(entries["feature"].is_valid())
    features = entries["feature"].dictionary_encode().combine_chunks()
    order = stable_argsort(features.indices.to_numpy())
    offsets = np.r_[0, np.cumsum(np.bincount(features.indices))]
    columns = {
        name: entries[name] for name in entries.column_names if name != "feature"
    }
    columns["id"] = columns["id"].cast(id_type)
    postings = Lists(
        {
            name: [
                pa.LargeListArray.from_arrays(
                    offsets, values.combine_chunks().take(order)
                )
            ]
            for name, values in columns.items()
        }
    )
    marked_pairs, names = [], ()
    if "dst" in metadata.column_names:
        marked_pairs = metadata.select(["id", "dst"]).drop_null().columns
    if "name" in metadata.column_names:
        name_rows = metadata.filter(metadata["name"].is_valid())
        names = (
            name_rows["name"]
            .combine_chunks()
            .take(pc.index_in(postings.ids, name_rows["id"])),
        )
    return _PackedPartition(features.dictionary, postings, marked_pairs, names)


def _build_tile(block: _PackedPartition, shard: _PackedPartition) -> Tile | None:
    index_in_block = (
        pc.index_in(shard.features, block.features).fill_null(-1).to_numpy()
    )
    shared_features = np.flatnonzero(index_in_block >= 0)
    if not len(shared_features):
        return None
    sides = block.lists.only(index_in_block[shared_features]), shard.lists.only(
        shared_features
    )
    pair_columns = [column.chunks for column in block.marked] or [[], []]
    return Tile(
        *sides, _index_marked_pairs(pair_columns, sides), block.names + shard.names
    )


def _index_marked_pairs(
    pair_columns: Iterable[list[pa.Array]], sides: Iterable[Lists]
) -> tuple[np.ndarray, ...]:
    """Map marked pairs to indices into each side's ids, dropping pairs with an id not in the tile."""
    src, dst = (
        pc.index_in(pa.chunked_array(chunks or [postings.ids[:0]]), postings.ids)
        .fill_null(-1)
        .to_numpy()
        for chunks, postings in zip(pair_columns, sides)
    )
    in_tile = (src >= 0) & (dst >= 0)
    return src[in_tile], dst[in_tile]


def _unpack_tile(batches: Iterator[pa.RecordBatch]) -> Tile | None:
    sides = {"sources": {}, "targets": {}}
    pair_columns = {"src": [], "dst": []}
    name_columns = {"id": [], "name": []}
    for batch in batches:
        is_metadata = pc.equal(pc.list_value_length(batch["sources"].field("id")), 0)
        for side, columns in sides.items():
            postings = batch[side].filter(pc.invert(is_metadata))
            for field, values in zip(
                postings.type, postings.flatten() if len(postings) else ()
            ):
                columns.setdefault(field.name, []).append(values)
        if is_metadata.true_count:
            for column, chunks in (pair_columns | name_columns).items():
                if column in batch.column_names:
                    chunks.append(batch[column].filter(is_metadata))
    if not sides["sources"]:
        return None
    sources, targets = map(Lists, sides.values())
    tile = Tile(
        sources, targets, _index_marked_pairs(pair_columns.values(), (sources, targets))
    )
    if not name_columns["id"]:
        return tile
    ids, names = map(pa.concat_arrays, name_columns.values())
    return tile._replace(
        names=tuple(names.take(pc.index_in(side.ids, ids)) for side in tile[:2])
    )
