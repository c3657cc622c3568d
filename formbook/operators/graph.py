"""Connected components and breadth-first search over edge lists."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from formbook.operators.joins import KeyedRows, Lookup
from formbook.runtime import (
    broadcast_bytes,
    pin,
    checkpoint_and_count,
    release_checkpoints,
    ship_library,
)

# Materialise the BFS levels as one table once this many accumulate, to keep the query plan small.
_LEVELS_PER_TABLE = 32
_EDGE_BYTES = 32


def connected_components(df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with a neighbour in a two-column edge list.

    Components are labelled by their minimum node ID. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into the neighbour with the lowest hash. This removes a
    constant fraction of the nodes per iteration, so even a long path needs only O(log n) iterations.
    Once the remaining edges fit the broadcast threshold, a single task finishes with union-find.
    """
    edges_df, n_edges = _to_undirected_edges(df)
    mapping_dfs = []
    while n_edges * _EDGE_BYTES > broadcast_bytes(df.sparkSession):
        seed = len(mapping_dfs)
        representative_sql = (
            f"least(struct(xxhash64(node, {seed}) AS hash, node AS id), "
            f"min(struct(xxhash64(other, {seed}) AS hash, other AS id))).id AS component"
        )
        mapping = Lookup(
            edges_df.groupBy("node").agg(expr(representative_sql)), ["node"]
        )
        mapping_dfs.append(mapping.table)
        src_mapped_df = mapping.attach(edges_df.filter("node < other"), reread=True)
        reversed_df = src_mapped_df.selectExpr("other AS node", "component AS other")
        stale_dfs = edges_df, src_mapped_df
        edges_df, n_edges = _to_undirected_edges(
            mapping.attach(reversed_df).select("component", "other")
        )
        release_checkpoints(*stale_dfs)

    labels_df = (
        _local_components(edges_df) if n_edges else edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(mapping_dfs):
        lookup = Lookup(labels_df.toDF("component", "final"), ["component"])
        labels_df = lookup.attach(mapping_df).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return _relabel_by_min_node(pin(labels_df)) if mapping_dfs else labels_df


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the in-memory union-find ``roots`` after merging each ``src[i]`` with ``dst[i]``.

    ``roots`` maps each index to the lowest index in its component. Initialise it to ``arange(n)``.
    """
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _local_components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components in a single task, for a graph already known to be small."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = pa.concat_arrays(pa.concat_batches(list(batches)).columns)
        nodes = endpoints.unique().sort()
        src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = union_roots(np.arange(len(nodes)), src, dst)
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})

    ship_library(edges_df.sparkSession)
    schema = edges_df.toDF("node", "component").schema
    return pin(
        edges_df.filter("node < other").coalesce(1).mapInArrow(label_components, schema)
    )


def _relabel_by_min_node(labels_df: DataFrame) -> DataFrame:
    min_nodes = Lookup(
        labels_df.groupBy("component").agg(F.min("node").alias("lowest")), ["component"]
    )
    return min_nodes.attach(labels_df).selectExpr("node", "lowest AS component")


def _to_undirected_edges(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count the distinct edges in both directions, excluding self-loops."""
    edges_df = df.toDF("node", "other").filter("node != other")
    symmetric_df = edges_df.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return checkpoint_and_count(symmetric_df.distinct())


def find_nearest_sources(
    memberships_df: DataFrame, sources_df: DataFrame, member: str, group: Sequence[str]
) -> DataFrame:
    """Return each reachable member's nearest ``source`` and the hop count to it, as ``links``.

    Two members are adjacent if they share a group, and ties go to the lowest source ID. The
    multi-source BFS alternates between members and groups to avoid generating pairs within a group.
    """
    frontier = Lookup(
        sources_df.selectExpr(member, f"{member} AS source", "0 AS links"), [member]
    )
    level_dfs = [frontier.table]
    visited_df = frontier.table
    with (
        KeyedRows(memberships_df, [member]).for_loop() as by_member,
        KeyedRows(memberships_df, group).for_loop() as by_group,
    ):
        for depth in count(1):
            grouped_frontier = by_member.join(frontier, "inner").groupBy(*group)
            group_sources = Lookup(
                grouped_frontier.agg(F.min("source").alias("source")), group
            )
            reached_df = by_group.join(group_sources, "inner").select(member, "source")
            next_frontier = Lookup(
                _next_frontier(reached_df, visited_df, member, depth), [member]
            )
            if next_frontier.is_empty:
                return reduce(DataFrame.union, level_dfs)
            # The graph is undirected, so only members of the last two levels can be revisited.
            visited_df, frontier = (
                frontier.table.union(next_frontier.table),
                next_frontier,
            )
            level_dfs.append(next_frontier.table)
            if len(level_dfs) == _LEVELS_PER_TABLE:
                level_dfs = [pin(reduce(DataFrame.union, level_dfs))]


def _next_frontier(
    reached_df: DataFrame, visited_df: DataFrame, member: str, depth: int
) -> DataFrame:
    """Return the reached members that are still unvisited, each with its lowest source ID."""
    return (
        reached_df.unionByName(
            visited_df.select(member, "links"), allowMissingColumns=True
        )
        .groupBy(member)
        .agg(F.min("source").alias("source"), F.count("links").alias("visits"))
        .filter("visits = 0")
        .select(member, "source", lit(depth).alias("links"))
    )
