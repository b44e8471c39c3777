"""Sum over user-item-user-item paths, for the requested (user, item) pairs only.

A three-hop path and its request edge form a 4-cycle. Each cycle is counted from its highest-degree
node as two wedges (two-hop paths) that meet at the opposite node, so the middle node of a wedge
never has a higher degree than its source. This avoids pairing up all users of a hot item or all
items of a crawler. The cost is the sum, over all rating edges, of the smaller endpoint degree
(Chiba and Nishizeki 1985).

All wedges with the same source and target land in the same tile of a join on the middle node, so
they are paired locally and never shuffled.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from broadsheet.functions.sql import exprs
from broadsheet.operators.joins import skew_safe_join, union_all
from broadsheet.operators.sparse_tiles import (
    Tile,
    distinct,
    join_in_tiles,
    plan_grid,
    expand_ranges,
    split_into_strips,
)
from broadsheet.workspace import materialize


def compute_three_hop_sums(ratings_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """For each request (u, i), sum R[u,j] * R[v,j] * R[v,i] over all items j and users v.

    ``over_users`` divides each term by the norm of v, and ``over_items`` by the norm of j. Both
    inputs have ``user_code``, ``item_code``, ``user_norm`` and ``item_norm``; user and item codes
    must be disjoint. ``ratings_df`` also has ``rating``. Requests with no path are omitted.
    """
    edges_df = _build_edges(ratings_df, requests_df)

    def sum_cycles_via(middle: str, end: str, degree_filter: str) -> DataFrame:
        columns = [
            f"{end}_code AS id",
            f"{middle}_code AS feature",
            f"{end}_degree AS degree",
        ]
        columns += ["rating", f"{end}_norm AS norm"]
        second_hop_df = edges_df.selectExpr(*columns)
        first_hop_df = edges_df.filter(degree_filter).selectExpr(
            *columns, f"{middle}_code AS middle", f"{middle}_norm AS middle_norm"
        )
        grid = plan_grid(first_hop_df, second_hop_df, are_wide=True)
        schema = f"{middle}_code LONG, {end}_code LONG, over_{middle}s DOUBLE, over_{end}s DOUBLE"
        return join_in_tiles(
            first_hop_df, second_hop_df, grid, _sum_cycles_in_tile, schema
        )

    # Break degree ties by ranking users above items, then higher codes above lower ones.
    partial_sums = (
        sum_cycles_via("user", "item", "item_degree > user_degree"),
        sum_cycles_via("item", "user", "user_degree >= item_degree"),
    )
    return (
        union_all(partial_sums)
        .groupBy("user_code", "item_code")
        .agg(*exprs("sum(over_users) AS over_users", "sum(over_items) AS over_items"))
    )


def _sum_cycles_in_tile(tile: Tile) -> Iterator[dict]:
    """Yield per-request sums over the 4-cycles in a tile.

    Each cycle's highest-degree node is a tile source, and its opposite node is a tile target.
    """
    sources, targets = tile.sources, tile.targets
    src_values = sources.values
    dst_values = targets.values
    src_ids = sources.ids.to_numpy()
    dst_ids = targets.ids.to_numpy()
    middles, src_edges = sources.by_owner(np.arange(len(sources.sizes)))
    owners = sources.owners[src_edges].astype(np.int64)
    request_indices = [
        np.flatnonzero(np.isnan(values["rating"]))
        for values in (src_values, dst_values)
    ]
    totals = [np.zeros((2, len(request_idx))) for request_idx in request_indices]

    for strip in split_into_strips(np.bincount(owners, targets.sizes[middles])):
        rows = slice(*owners.searchsorted(strip))
        hop1, hop2 = expand_ranges(
            targets.starts[middles[rows]], targets.sizes[middles[rows]]
        )
        src = owners[rows][hop1]
        hop1 = src_edges[rows][hop1]
        dst = targets.owners[hop2]
        rank_diff = src_values["degree"][hop1] - dst_values["degree"][hop2]
        rank_diff = np.where(rank_diff == 0, src_ids[src] - dst_ids[dst], rank_diff)
        valid_idx = np.flatnonzero(rank_diff >= 0)
        hop1 = hop1[valid_idx]
        hop2 = hop2[valid_idx]
        is_loop = rank_diff[valid_idx] == 0
        _, pair_idx = distinct(src[valid_idx] * len(dst_ids) + dst[valid_idx])

        ratings = src_values["rating"][hop1], dst_values["rating"][hop2]
        hop1_is_request, hop2_is_request = map(np.isnan, ratings)
        products = np.where(
            hop1_is_request | hop2_is_request, 0, ratings[0] * ratings[1]
        )
        raw_sums = np.bincount(pair_idx, products)[pair_idx]
        scaled_sums = np.bincount(pair_idx, products / src_values["middle_norm"][hop1])[
            pair_idx
        ]
        # Select wedges with one request edge and one rating edge. A wedge that loops back to its
        # source is counted in one direction only.
        cases = (
            (hop1_is_request & ~hop2_is_request, hop1, hop2, dst_values),
            (hop2_is_request & ~hop1_is_request & ~is_loop, hop2, hop1, src_values),
        )
        for (mask, request_edge, rating_edge, values), request_idx, sums in zip(
            cases, request_indices, totals
        ):
            closed = np.flatnonzero(mask & (raw_sums != 0))
            positions = request_idx.searchsorted(request_edge[closed])
            rating = values["rating"][rating_edge[closed]]
            np.add.at(sums[0], positions, rating * scaled_sums[closed])
            np.add.at(
                sums[1],
                positions,
                rating * raw_sums[closed] / values["norm"][rating_edge[closed]],
            )

    for side, request_idx, sums in zip((sources, targets), request_indices, totals):
        request_idx, sums = request_idx[sums[0] != 0], sums[:, sums[0] != 0]
        yield {
            "middle": src_values["middle"][
                sources.starts[side.starts.searchsorted(request_idx, "right") - 1]
            ],
            "end": side.ids.take(side.owners[request_idx]),
            "over_middles": sums[0],
            "over_ends": sums[1],
        }


def _build_edges(ratings_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Union ratings and requests into an edge list with ``user_degree`` and ``item_degree``.

    Degrees count both edge types. Request edges are marked by a NaN rating.
    """
    columns = [f"bigint({side}_code) AS {side}_code" for side in ("user", "item")]
    columns += ["user_norm", "item_norm"]
    edges_df = base_edges_df = ratings_df.selectExpr(
        *columns, "double(rating) AS rating"
    ).union(requests_df.selectExpr(*columns, "double('nan')"))
    for side in ("user", "item"):
        degrees_df = base_edges_df.groupBy(f"{side}_code").agg(
            *exprs(f"int(count(*)) AS {side}_degree")
        )
        edges_df = skew_safe_join(edges_df, degrees_df, f"{side}_code", "left")
    return materialize(edges_df)
