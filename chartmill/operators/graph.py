"""Algorithms for undirected graphs represented as (`src`, `dst`) edge lists.

Each algorithm runs to convergence, materializes intermediate state in the shared scratch directory,
and salts the edges of high-degree nodes so that no single task receives all their neighbours.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.frames import union_all
from chartmill.operators.sizes import get_rows_per_task, get_shuffle_partitions
from chartmill.operators.skew import HotKeys, salted_join
from chartmill.sources.scratch import (
    IterationStateStore,
    cached,
    written,
    materialize_and_count,
)

HOPS_PER_PRUNING = 8
PAGERANK_STEPS_PER_CHECK = 6


def build_adjacency(edges: DataFrame) -> DataFrame:
    """Materialize each edge once per direction, without self-loops, as the algorithms here expect."""
    return written(_symmetrize_edges(edges))


def compute_degrees(adjacency: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `degree`."""
    return adjacency.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("degree")
    )


def connected_components(nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the component's lowest node) and `component_size`."""
    with_roots = nodes.join(find_component_roots(adjacency), "node", "left")
    members = written(with_roots.withColumn("root", F.coalesce("root", "node")))
    components = members.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(members, components, ["root"]).drop("root")


def find_component_roots(adjacency: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to a `root`, an arbitrary representative of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node points to the node with
    the lowest hash among itself and its neighbours, and is merged into a leader found by following
    two pointers. The contracted graph shrinks by a constant factor per iteration, so even a long
    chain takes a logarithmic number of iterations. Once the remaining edges fit in a single task,
    their components are computed in memory.
    """
    leader_mappings = []
    state_store = IterationStateStore()
    while adjacency.count() > get_rows_per_task(adjacency.sparkSession):
        hot_keys = HotKeys(adjacency, ["src"])
        leaders = _assign_leaders(adjacency, hot_keys, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        adjacency = state_store.written(
            _symmetrize_edges(_contract_edges(adjacency, leaders, hot_keys))
        )

    def find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if edge_batches := list(batches):
            edges = pd.concat(edge_batches)
            nodes, local_roots = find_local_components(
                edges["src"].to_numpy(), edges["dst"].to_numpy()
            )
            yield pd.DataFrame({"src": nodes, "dst": local_roots})

    roots = written(
        adjacency.coalesce(1)
        .mapInPandas(find_local_roots, adjacency.schema)
        .toDF("node", "root")
    )
    for leaders in reversed(leader_mappings):
        leader_roots = roots.withColumnRenamed("node", "leader")
        roots = salted_join(
            leaders, leader_roots, ["leader"], "left", spread_by=["node"]
        ).select("node", F.coalesce("root", "leader").alias("root"))
    return roots


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the lowest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return nodes, nodes[parent]


def compute_hop_distances(adjacency: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` reachable from `start_nodes` with its shortest distance in `hops`.

    `via` is the node's lowest predecessor on a shortest path. Uses breadth-first search. In an
    undirected graph a hop can only revisit the last two levels, so older levels and their edges are
    periodically pruned, and later iterations scan only the remaining edges.
    """
    hot_keys = HotKeys(adjacency, ["src"])
    null_node = F.lit(None).cast(adjacency.schema["src"].dataType)
    levels = [
        written(
            start_nodes.select("node", F.lit(0).alias("hops"), null_node.alias("via"))
        )
    ]
    pruned_levels = []
    for hops in count(1):
        if len(levels) == HOPS_PER_PRUNING + 2:
            pruned_levels.append(written(union_all(levels[:-2])))
            adjacency = written(
                _join_edges_on_source(
                    adjacency, pruned_levels[-1], "left_anti", hot_keys
                )
            )
            levels = levels[-2:]
        neighbours = _join_edges_on_source(
            adjacency, levels[-1], "left_semi", hot_keys
        ).select(
            F.col("dst").alias("node"),
            F.lit(hops).alias("hops"),
            F.col("src").alias("via"),
        )
        min_distances = (
            union_all([neighbours, *levels[-2:]])
            .groupBy("node")
            .agg(F.min("hops").alias("hops"), F.min("via").alias("via"))
        )
        frontier, frontier_size = materialize_and_count(
            min_distances.where(F.col("hops") == hops)
        )
        if not frontier_size:
            return union_all([*pruned_levels, *levels])
        levels.append(frontier)


def pagerank(
    adjacency: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each non-isolated `node` with its `degree` and PageRank `score`, scaled to mean 1.

    Stops when a power iteration would change no score by more than `tolerance * (1 - damping)`,
    which bounds each score's relative error by `tolerance`. Chebyshev acceleration (Golub and Varga,
    1961) applies because the graph is undirected, and cuts the iteration count by two thirds.
    """
    state = written(
        compute_degrees(adjacency).withColumns(
            {"score": F.lit(1.0), "earlier": F.lit(1.0)}
        )
    )
    num_salts = HotKeys(state, ["node"], weight="degree").pieces(["src"])
    # Self-loops carry each node's own state forward, so an iteration reads the state only once.
    edges = adjacency.unionByName(
        state.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    )
    salted = edges.withColumn("salt", F.pmod(F.hash("dst"), num_salts))
    # Partition and cache the edges once, so only the scores are shuffled in each iteration.
    with cached(
        salted.repartition(
            get_shuffle_partitions(adjacency.sparkSession), "src", "salt"
        )
    ) as cached_edges:
        return _iterate_until_converged(
            cached_edges, state, num_salts, damping, tolerance
        )


def _iterate_until_converged(
    edges: DataFrame,
    state: DataFrame,
    num_salts: Column,
    damping: float,
    tolerance: float,
) -> DataFrame:
    def self_loop_value(column: str) -> Column:
        return F.max(F.when(F.col("src") == F.col("dst"), F.col(column)))

    contributions = F.sum(
        F.when(F.col("src") != F.col("dst"), F.col("score") / F.col("degree"))
    )
    power_update = (1 - damping) + damping * contributions
    chebyshev_weight = 1.0
    salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    state_store = IterationStateStore()
    for iteration in count(1):
        src_state = state.withColumnRenamed("node", "src").withColumn("salt", salts)
        state = (
            edges.join(src_state.hint("shuffle_hash"), ["src", "salt"])
            .groupBy(F.col("dst").alias("node"))
            .agg(
                self_loop_value("degree").alias("degree"),
                (
                    self_loop_value("earlier")
                    + chebyshev_weight * (power_update - self_loop_value("earlier"))
                ).alias("score"),
                self_loop_value("score").alias("earlier"),
                F.abs(power_update - self_loop_value("score")).alias("residual"),
            )
        )
        chebyshev_weight = 1 / (
            1 - damping**2 * (0.5 if iteration == 1 else chebyshev_weight / 4)
        )
        if iteration % PAGERANK_STEPS_PER_CHECK == 0:
            state = state_store.written(state)
            if state.where(F.col("residual") > tolerance * (1 - damping)).isEmpty():
                # Return the previous iteration's scores, since the residual was measured on them.
                return state.select("node", "degree", F.col("earlier").alias("score"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    adjacency = edges.where(F.col("src") != F.col("dst")).select(
        F.inline(F.array(forward, backward))
    )
    return adjacency.distinct()


def _join_edges_on_source(
    adjacency: DataFrame, nodes: DataFrame, how: str, hot_keys: HotKeys
) -> DataFrame:
    return salted_join(
        adjacency,
        nodes.select(F.col("node").alias("src")),
        ["src"],
        how,
        hot_keys,
        ["dst"],
    )


def _assign_leaders(adjacency: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Map each non-isolated `node` to the `leader` it is merged into in this iteration.

    A leaf always points to its only neighbour, so a star graph contracts in one iteration. Two
    leaves may point to each other; choosing the lower hash of the two hops gives both one leader.
    """

    def min_by_hash(*node_cols: str) -> Column:
        hashed_nodes = (
            (F.xxhash64(F.lit(seed), column), F.col(column).alias("node"))
            for column in node_cols
        )
        return F.least(*(F.struct(*fields) for fields in hashed_nodes))

    target = F.when(F.count("*") == 1, F.min("dst")).otherwise(
        F.min(min_by_hash("src", "dst"))["node"]
    )
    pointers = written(
        adjacency.groupBy(F.col("src").alias("node")).agg(target.alias("next"))
    )
    two_hop_pointers = salted_join(
        pointers, pointers.toDF("next", "after_next"), ["next"], hot=hot_keys
    )
    return written(
        two_hop_pointers.select(
            "node", min_by_hash("next", "after_next")["node"].alias("leader")
        )
    )


def _contract_edges(
    adjacency: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each undirected edge once, with both endpoints replaced by their leaders."""
    edges = adjacency.where(F.col("src") < F.col("dst"))
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        endpoint_leaders = leaders.withColumnRenamed("node", endpoint)
        edges = salted_join(
            edges,
            endpoint_leaders,
            [endpoint],
            hot=hot_keys,
            spread_by=[other_endpoint],
        )
        edges = edges.select(F.col("leader").alias(endpoint), other_endpoint)
    return edges
