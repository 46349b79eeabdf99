"""Connected components by iterative graph contraction."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hopledger.operators.joins import skew_safe_join
from hopledger.session import block_rows, register_pickle_by_value
from hopledger.sources.scratch import stage

register_pickle_by_value(__name__)


def edges_by_shared_key(members_df: DataFrame) -> DataFrame:
    """Build edges between `node` values that share a `link`, with one edge per row instead of one per pair."""
    hubs_df = (
        members_df.groupBy("link")
        .agg(F.min("node").alias("b"), count("*").alias("_size"))
        .filter("_size > 1")
    )
    return skew_safe_join(members_df, hubs_df, "link", "inner").select(
        col("node").alias("a"), "b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with an arbitrary `component` label.

    Each iteration maps every node to the lowest-ranked of itself and its neighbours under a new pseudo-random
    ranking. This removes a constant fraction of the nodes regardless of topology, so even a long chain takes a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis").
    Once the remaining edges fit in one block, a single task finishes with union-find. Nodes with no edge to
    another node are omitted.
    """
    contraction_maps = []
    remaining_edges = stage(_normalize_edges(edges))
    while remaining_edges.count() > block_rows(edges.sparkSession):
        mapping_df = stage(
            _compute_contraction_map(remaining_edges, salt=len(contraction_maps))
        )
        contraction_maps.append(mapping_df)
        remaining_edges = stage(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges, "a", mapping_df), "b", mapping_df
                )
            )
        )

    labels_df = remaining_edges.groupBy().applyInArrow(
        _label_block_components, "node long, component long"
    )
    for mapping_df in reversed(contraction_maps):
        labels_df = _relabel_nodes(mapping_df, "component", labels_df)
    return stage(labels_df)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_contraction_map(edges: DataFrame, salt: int) -> DataFrame:
    def hash_rank(node_col: str) -> Column:
        return xxhash64(lit(salt), node_col)

    symmetric_edges = edges.union(edges.select("b", "a"))
    min_neighbours_df = symmetric_edges.groupBy("a").agg(
        min_by("b", hash_rank("b")).alias("b")
    )
    representative = when(hash_rank("b") < hash_rank("a"), col("b")).otherwise(col("a"))
    return min_neighbours_df.select(
        col("a").alias("node"), representative.alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its mapped component, leaving unmapped nodes unchanged."""
    joined_df = skew_safe_join(
        df,
        mapping_df.select(col("node").alias(column), col("component").alias("_to")),
        column,
    )
    return joined_df.withColumn(column, coalesce("_to", column)).drop("_to")


def _label_block_components(edges: pa.Table) -> pa.Table:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parents[find_root(b)] = find_root(a)
    return pa.table(
        {"node": list(parents), "component": [find_root(node) for node in parents]}
    )
