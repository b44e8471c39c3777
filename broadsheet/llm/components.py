"""Connected components of an edge list, computed by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from broadsheet.llm.frames import checkpoint_and_cleanup
from broadsheet.operators.joins import skew_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a ``component``, identified by a member.

    Each iteration merges every node into the minimum of itself and its neighbors. Iterations
    alternate between natural node order, which collapses a star centered on its minimum node in
    one pass, and hash order, which shrinks any graph by a constant fraction on average (Bögeholz,
    Brand and Todor 2020). High-degree nodes are pre-aggregated before each shuffle and split in
    each join to avoid skew.
    """
    mappings = []
    for iteration in count():
        directed_edges = edges.select(
            inline(array(_edge_struct("a", "b"), _edge_struct("b", "a")))
        )
        node_key, neighbor_key = (
            xxhash64(endpoint, lit(iteration)) if iteration % 2 else col(endpoint)
            for endpoint in ("node", "other")
        )
        min_node = min_by(
            when(neighbor_key < node_key, col("other")).otherwise(col("node")),
            least(node_key, neighbor_key),
        )
        mappings.append(
            checkpoint_and_cleanup(
                directed_edges.groupBy("node").agg(min_node.alias("component"))
            )
        )
        edges = checkpoint_and_cleanup(contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = relabel_nodes(mappings.pop(), "component", components)
    return checkpoint_and_cleanup(components) if iteration else components


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct edges between ``components``, dropping self-loops."""
    return (
        relabel_nodes(relabel_nodes(edges, "a", components), "b", components)
        .filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("renamed")
    )
    joined = skew_safe_join(df, mapping, column, "left")
    return joined.withColumn(column, coalesce("renamed", column)).drop("renamed")


def _edge_struct(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("node"), col(dst_col).alias("other"))
