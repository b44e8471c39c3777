"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Overlaps are the entries of the incidence matrix multiplied by its transpose. Duplicate texts share
one matrix row, and the product is computed in two stages:

1. Candidate generation multiplies the short (low-frequency) columns of the row prefixes. Partial
   overlaps are summed per pair, and pairs that cannot reach the minimum overlap for their sizes
   are pruned. The remaining pairs, and the rows of each long column, form candidate *buckets*
   (the ``crowd`` column). Any two similar rows share a bucket.
2. Verification splits each bucket's full rows into blocks of bounded size. A task multiplies one
   pair of blocks (a *tile*) at a time, which gives exact overlaps.

When finding groups, each tile emits only a spanning forest, and rows that are already connected
are not multiplied again. The cost of a huge group of near duplicates is therefore roughly linear
in its size. A large bucket that is not connected, such as pages from one template, is first split
using ``generate_signatures``.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from broadsheet.functions.sql import exprs
from broadsheet.llm import arrays
from broadsheet.llm.components import (
    connected_components,
    contract_edges,
    relabel_nodes,
)
from broadsheet.llm.frames import select_surviving_rows, checkpoint_and_cleanup
from broadsheet.llm.shingle_matrix import (
    build_shingle_rows,
    build_prefix_rows,
    text_digest,
)
from broadsheet.llm.signatures import generate_signatures
from broadsheet.llm.sparse_product import label_components, find_similar_pairs
from broadsheet.operators.joins import skew_safe_join, spread, union_all

SHORT_COLUMN_ROWS = 24
BLOCK_ROWS = 512
# When sizing blocks, a long document counts as one row per this many shingles.
ROW_SHINGLES = 1024
# Try to split a bucket if its mean replication factor across tiles would exceed this.
MAX_COPIES = 3
TILE_COLUMNS = ["crowd", "left", "right"]


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group documents into the connected components of their Jaccard similarity graph.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's shingles are its distinct
    sequences of ``width`` words, or a single shingle of all its words if it has fewer.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the lowest
    ID in the group. Null texts and texts without words match nothing. Rows that share an ID are
    each compared by their own text, and ``component_id`` is null only if every ID in the group is
    null. Long texts are not truncated, other columns are ignored regardless of their names, and
    empty input returns no rows.
    """
    members = _find_group_members(docs, width, threshold, block_rows)
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    component_id = when(col("size") > 0, col("lowest")).otherwise(col("doc_id"))
    return skew_safe_join(members, min_ids, "component", "left").select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest ID in each group, with all its columns; null IDs sort last.

    Rows without words belong to no group and are kept, deduplicated by ID and text digest.
    """
    members = _find_group_members(docs, width, threshold, BLOCK_ROWS)
    first_member = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias(
        "first"
    )
    representatives = members.filter("size > 0").groupBy("component").agg(first_member)
    empty_docs = members.filter("size = 0").select("doc_id", "digest").distinct()
    keys_to_keep = representatives.select("first.doc_id", "first.digest").union(
        empty_docs
    )
    return select_surviving_rows(docs, text_digest(), keys_to_keep)


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    A text is identified by the lowest ID among its duplicates. The first DataFrame has
    ``text_id``, ``other_text_id`` and ``jaccard``; the second has ``doc_id`` and ``text_id`` for
    each input row. The number of pairs is quadratic in the size of a near-duplicate group;
    `find_near_duplicate_groups` avoids that cost.
    """
    similarity_join = _TiledSimilarityJoin(docs, width, threshold, block_rows)
    members = checkpoint_and_cleanup(similarity_join.members())
    text_ids = members.groupBy("row").agg(F.min("doc_id").alias("text_id"))
    edges = similarity_join.all_links()
    for side in "ab":
        edges = skew_safe_join(edges, text_ids.toDF(side, f"{side}_id"), side)
    sorted_ids = sort_array(array("a_id", "b_id"))
    return (
        edges.select(
            sorted_ids[0].alias("text_id"),
            sorted_ids[1].alias("other_text_id"),
            "jaccard",
        ),
        skew_safe_join(members, text_ids, "row", "left").select("doc_id", "text_id"),
    )


def _find_group_members(
    docs: DataFrame, width: int, threshold: float, block_rows: int
) -> DataFrame:
    similarity_join = _TiledSimilarityJoin(docs, width, threshold, block_rows)
    members = similarity_join.members().withColumnRenamed("row", "component")
    for components in similarity_join.components():
        members = relabel_nodes(members, "component", components)
    return checkpoint_and_cleanup(members)


class _TiledSimilarityJoin:
    """Similarity self-join over a corpus's candidate buckets and their full shingle sets."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, block_rows: int):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._docs, self._block_rows = docs, block_rows
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = build_prefix_rows(docs, width, self._threshold)
        self._crowds = checkpoint_and_cleanup(self._with_blocks(self._find_crowds()))
        candidate_rows = self._rows.join(
            self._crowds.select("row").distinct(), "row", "left_semi"
        )
        self._sets = build_shingle_rows(docs, candidate_rows, width)

    def members(self) -> DataFrame:
        """Return each document's ``digest``, matrix ``row`` and shingle set ``size``."""
        doc_digests = self._docs.select(
            col("doc_id").cast("long"), text_digest().alias("digest")
        )
        return skew_safe_join(doc_digests, self._rows.drop("prefix"), "digest", "left")

    def all_links(self) -> DataFrame:
        """Return each distinct pair of similar rows ``a`` and ``b`` with its ``jaccard`` score."""
        assignments = self._pair_blocks(self._crowds.withColumn("outsider", lit(True)))
        return self._multiply(assignments, forest=False).distinct()

    def components(self) -> Iterator[DataFrame]:
        """Yield mappings that, applied in order, resolve each row to its connected component.

        Two independent hash partitionings into diagonal tiles connect nearly all rows of a dense
        group. The rest of the product then skips pairs within each bucket's largest component.
        """
        seeds = expr("IF(blocks > 1, array(0, 1), array(0))")
        replicated = self._crowds.withColumn("left", explode(seeds))
        assignments = replicated.withColumn(
            "right", pmod(xxhash64("row", "left"), col("blocks"))
        )
        initial_components = connected_components(
            checkpoint_and_cleanup(self._multiply(assignments, forest=True))
        )
        yield initial_components

        large_buckets = self._crowds.filter("blocks > 1")
        if large_buckets.isEmpty():
            return
        large_buckets = relabel_nodes(
            large_buckets.withColumn("component", col("row")),
            "component",
            initial_components,
        )
        remaining_edges = self._multiply(
            self._pair_blocks(self._divided(large_buckets)), forest=True
        )
        remaining_edges = checkpoint_and_cleanup(
            contract_edges(remaining_edges, initial_components)
        )
        if not remaining_edges.isEmpty():
            yield connected_components(remaining_edges)

    def _divided(self, members: DataFrame) -> DataFrame:
        """Split expensive buckets by row signature for as long as each split halves the cost.

        Similar rows that are not yet connected still share a bucket, whether or not it is split.
        """
        members = self._with_costs(members.withColumn("is_own", lit(True)))
        finished = []
        for depth in count():
            finished.append(members.filter(f"copies <= {MAX_COPIES}"))
            expensive = members.filter(f"copies > {MAX_COPIES}").withColumn(
                "family", col("crowd")
            )
            if expensive.isEmpty():
                return union_all(finished).select("crowd", "row", "weight", "outsider")
            if depth == 0:
                # The initial buckets mostly hold the same rows, so merge those that overlap.
                min_buckets = expensive.groupBy("row").agg(F.min("crowd").alias("a"))
                overlaps = (
                    expensive.join(min_buckets, "row")
                    .selectExpr("a", "crowd AS b")
                    .distinct()
                )
                expensive = checkpoint_and_cleanup(
                    relabel_nodes(
                        expensive,
                        "family",
                        connected_components(checkpoint_and_cleanup(overlaps)),
                    )
                )

            rows = expensive.select("family", "row", "weight", "component").distinct()
            signatures = generate_signatures(
                self._sets.join(rows, "row", "left_semi"), self._threshold, depth
            )
            sub_buckets = rows.join(signatures, "row").withColumn(
                "crowd", xxhash64("family", "signature")
            )
            sub_buckets = self._with_costs(
                checkpoint_and_cleanup(sub_buckets.drop("signature"))
            )
            accepted_splits = checkpoint_and_cleanup(
                expensive.select("family", "copies")
                .union(sub_buckets.selectExpr("family", "-2 * copies"))
                .groupBy("family")
                .agg(F.sum("copies").alias("saved"))
                .filter("saved > 0")
            )
            finished.append(
                skew_safe_join(expensive, accepted_splits, "family", "left_anti")
            )
            members = checkpoint_and_cleanup(
                skew_safe_join(sub_buckets, accepted_splits, "family", "left_semi")
            )

    def _with_costs(self, members: DataFrame) -> DataFrame:
        """Keep the members of buckets that may contain a new edge, and add their estimated cost.

        ``copies`` is the bucket's mean replication factor across tiles. ``outsider`` flags rows
        outside the bucket's largest component (its core), or all rows if the bucket fits one tile.
        """
        bucket_stats = (
            members.groupBy("crowd", "component")
            .agg(*exprs("sum(weight) AS load", "bool_or(is_own) AS has_own"))
            .groupBy("crowd")
            .agg(
                F.max(struct("load", "component")).alias("core"),
                F.sum("load").alias("total"),
                expr("count(*) > 1 AND bool_or(has_own) AS is_open"),
            )
            .filter("is_open")
        )
        non_core_load = col("total") - col("core.load")
        non_core_blocks, core_blocks = (
            ceil(load / self._block_rows) for load in (non_core_load, col("core.load"))
        )
        fits_one_tile = col("total") <= self._block_rows
        cost_columns = {
            "outsider": fits_one_tile | (col("component") != col("core.component")),
            "copies": when(fits_one_tile, 1.0).otherwise(
                non_core_blocks + core_blocks * non_core_load / col("total")
            ),
        }
        with_costs = skew_safe_join(members, bucket_stats, "crowd").withColumns(
            cost_columns
        )
        return checkpoint_and_cleanup(
            with_costs.drop("core", "total", "is_open", "is_own")
        )

    def _find_crowds(self) -> DataFrame:
        """Return each bucket member's ``row`` and ``size``, keyed by a representative row ID."""
        entries = self._rows.select(
            "row", "size", posexplode("prefix").alias("place", "shingle")
        )
        shingle_stats = (
            entries.groupBy("shingle")
            .agg(*exprs("count(*) AS rows", "min(row) AS crowd", "min(size) AS least"))
            .filter("rows > 1")
        )
        shared_entries = checkpoint_and_cleanup(
            skew_safe_join(entries, shingle_stats, "shingle")
        )
        is_long_column = col("rows") > SHORT_COLUMN_ROWS
        # Positional filter: a pair is found via its first common shingle, so nothing earlier matches.
        can_reach_threshold = self._enough(
            col("size") - col("place"), col("size"), col("least")
        )
        column_buckets = shared_entries.filter(
            is_long_column & can_reach_threshold
        ).select("crowd", "row", "size")

        pairs = self._candidate_pairs(
            shared_entries.filter(~is_long_column),
            shared_entries.filter(is_long_column),
        )
        # Key each pair by the minimum neighbor of its lower row, so a clique maps to one bucket.
        min_neighbors = pairs.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("component")
        )
        pair_buckets = relabel_nodes(
            pairs.withColumn("crowd", col("a")), "crowd", min_neighbors
        ).selectExpr("crowd", "stack(2, a, a_size, b, b_size) AS (row, size)")
        return checkpoint_and_cleanup(column_buckets.union(pair_buckets).distinct())

    def _candidate_pairs(
        self, short_entries: DataFrame, long_entries: DataFrame
    ) -> DataFrame:
        """Self-join the short prefix columns and keep the pairs that may still meet the threshold.

        Up to the end of whichever prefix ends first, uncounted common shingles can only be in long
        columns. Beyond that point, the overlap is bounded by that row's suffix length.
        """
        t = self._threshold
        suffix_length = expr(f"({t.numerator} * size - 1) DIV {t.denominator}")
        long_counts = long_entries.groupBy("row").agg(F.count("*").alias("hidden"))
        max_uncounted = suffix_length + coalesce("hidden", lit(0))
        entries = short_entries.join(long_counts, "row", "left").select(
            "shingle", "row", "size", max_uncounted
        )
        a, b = (
            entries.toDF("shingle", side, f"{side}_size", f"{side}_unseen")
            for side in "ab"
        )
        sizes = col("a_size"), col("b_size")
        passes_length_filter = t.denominator * least(*sizes) >= t.numerator * greatest(
            *sizes
        )
        return checkpoint_and_cleanup(
            a.join(b, "shingle")
            .filter((col("a") < col("b")) & passes_length_filter)
            .groupBy("a", "b", *sizes)
            .agg(
                (F.count("*") + F.max(greatest("a_unseen", "b_unseen"))).alias("reach")
            )
            .filter(self._enough(col("reach"), *sizes))
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        min_ratio = self._threshold / (1 + self._threshold)
        return min_ratio.denominator * overlap >= min_ratio.numerator * (
            size + other_size
        )

    def _with_blocks(self, buckets: DataFrame) -> DataFrame:
        weight = least(ceil(col("size") / ROW_SHINGLES), lit(-(-self._block_rows // 2)))
        buckets = buckets.select("crowd", "row", weight.alias("weight"))
        totals = buckets.groupBy("crowd").agg(
            F.count("*").alias("rows"), self._blocks_for(lit(True)).alias("blocks")
        )
        return skew_safe_join(buckets, totals.filter("rows > 1").drop("rows"), "crowd")

    def _blocks_for(self, condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / self._block_rows
        )

    def _pair_blocks(self, members: DataFrame) -> DataFrame:
        """Assign rows to tiles, pairing each non-core block once with every block in its bucket.

        Non-core (``outsider``) rows take the lowest block numbers. Tile (left, right), with
        left <= right, contains the rows of both blocks.
        """
        is_non_core = col("outsider")
        non_core_blocks = col("outer")
        core_blocks = col("inner")
        block_counts = members.groupBy("crowd").agg(
            self._blocks_for(is_non_core).alias("outer"),
            self._blocks_for(~is_non_core).alias("inner"),
        )
        row_hash = xxhash64("row")
        block = when(is_non_core, pmod(row_hash, non_core_blocks)).otherwise(
            non_core_blocks + pmod(row_hash, core_blocks)
        )
        paired_blocks = sequence(
            lit(0),
            when(is_non_core, non_core_blocks + core_blocks).otherwise(non_core_blocks)
            - 1,
        )
        return (
            skew_safe_join(members, block_counts.filter(non_core_blocks > 0), "crowd")
            .select(
                "crowd",
                "row",
                block.alias("block"),
                explode(paired_blocks).alias("partner"),
            )
            .withColumn("left", least("block", "partner"))
            .withColumn("right", greatest("block", "partner"))
        )

    def _multiply(self, assignments: DataFrame, forest: bool) -> DataFrame:
        assignments = assignments.select("row", xxhash64(*TILE_COLUMNS).alias("tile"))
        tiles = spread(skew_safe_join(assignments, self._sets, "row"), "tile")
        return tiles.sortWithinPartitions("tile", "row").mapInArrow(
            partial(_multiply_tiles, self._threshold, forest),
            "a LONG, b LONG" + ("" if forest else ", jaccard DOUBLE"),
        )


def _multiply_tiles(
    threshold: Fraction, forest: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.align_batches_by_key(batches, "tile"):
        edges = []
        for start, num_rows in zip(*arrays.find_runs(batch["tile"].to_numpy())):
            tile = batch[start : start + num_rows]
            row_ids = tile["row"].to_numpy()
            shingle_sets = tile["shingles"]
            sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
            left, right, overlaps = find_similar_pairs(
                shingle_sets.flatten().to_numpy(), sizes, threshold
            )
            if forest:
                roots = row_ids[label_components(left, right, num_rows)]
                edges.append(
                    {"a": roots[roots != row_ids], "b": row_ids[roots != row_ids]}
                )
            else:
                jaccard = overlaps / (sizes[left] + sizes[right] - overlaps)
                edges.append(
                    {"a": row_ids[left], "b": row_ids[right], "jaccard": jaccard}
                )
        yield pa.concat_batches([pa.record_batch(tile_edges) for tile_edges in edges])
