"""Graph connectivity algorithms whose number of passes is logarithmic in the graph size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.blocks import with_group_totals
from candlemill.operators.skew import get_block_rows, salted_join
from candlemill.session import materialize

# Edge rows are narrow, so one task can handle this many blocks of them.
_BLOCKS_PER_PARTITION = 8


def find_min_reachable_nodes(
    source: np.ndarray, target: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Find the minimum reachable node for each of the nodes 0 to ``n_nodes - 1``, in memory."""
    parents = np.arange(n_nodes)
    while len(source):
        np.minimum.at(parents, np.maximum(source, target), np.minimum(source, target))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        source, target = parents[source], parents[target]
        roots_differ = source != target
        source = source[roots_differ]
        target = target[roots_differ]
    return parents


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each connected ``node`` and its ``component``, identified by one of its nodes.

    The undirected (``source``, ``target``) edges are split into partitions of bounded size, and
    each partition elects a leader per local component by random priority. Every node is then
    contracted into its top-priority leader, which shrinks the graph by a constant factor
    (Łącki et al., "Connected Components at Scale via Local Contractions", 2018). The
    contracted graph is solved recursively.
    """
    edges = materialize(edges.where("source != target").select("source", "target"))
    n_partitions = (
        math.ceil(
            edges.count() / (_BLOCKS_PER_PARTITION * get_block_rows(edges.sparkSession))
        )
        or 1
    )
    node_type = dict(edges.dtypes)["source"]
    local_leaders = (
        edges.select(
            "*",
            *(
                F.xxhash64(F.lit(seed), name).alias(f"{name}_draw")
                for name in edges.columns
            ),
            F.pmod(
                F.xxhash64(F.monotonically_increasing_id()), F.lit(n_partitions)
            ).alias("part"),
        )
        .groupBy("part")
        .applyInArrow(
            _elect_leaders, f"node {node_type}, leader {node_type}, draw bigint"
        )
    )
    if n_partitions == 1:
        return materialize(local_leaders.selectExpr("node", "leader AS component"))
    local_leaders = materialize(local_leaders)
    leaders = materialize(
        local_leaders.groupBy("node").agg(F.min_by("leader", "draw").alias("into"))
    )
    contracted_edges = (
        local_leaders.join(leaders.toDF("node", "source"), "node")
        .join(leaders.toDF("leader", "target"), "leader")
        .select("source", "target")
        .distinct()
    )
    components = connected_components(contracted_edges, seed + 1).withColumnRenamed(
        "node", "into"
    )
    assignments = leaders.join(components, "into", "left")
    return materialize(
        assignments.selectExpr("node", "coalesce(component, `into`) AS component")
    )


def _elect_leaders(edges: pa.Table) -> pa.Table:
    def concat_endpoints(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            edges[f"source{suffix}"].chunks + edges[f"target{suffix}"].chunks
        )

    endpoints = concat_endpoints("").dictionary_encode()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[endpoints.indices] = concat_endpoints("_draw")
    order = np.argsort(priorities)
    source, target = np.argsort(order)[endpoints.indices].reshape(2, -1)
    leader = find_min_reachable_nodes(source, target, len(order))
    nodes = endpoints.dictionary.take(order)
    return pa.table(
        {"node": nodes, "leader": nodes.take(leader), "draw": priorities[order][leader]}
    )


def group_by_shared_labels(node_labels: DataFrame) -> DataFrame:
    """Group the nodes of (``node``, ``label``) rows that share a label, directly or transitively.

    Returns (``node``, ``root``) for every connected node except the root, which is the group's
    minimum node. Nodes are linked to the minimum node of each label rather than pairwise.
    """
    edges = with_group_totals(node_labels, ["label"], ["node"], target=F.min("node"))
    components = connected_components(edges.selectExpr("node AS source", "target"))
    node_roots = with_group_totals(
        components, ["component"], ["node"], root=F.min("node")
    )
    return node_roots.where("node != root").select("node", "root")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of (``source``, ``target``) edges, excluding self-loops.

    ``depth`` is the length of the shortest path. Each iteration doubles the depth covered, from n
    to 2n, by extending the paths of exactly length n with all known paths.
    """
    distinct_edges = (
        edges.where("source != target").select("source", "target").distinct()
    )
    paths = materialize(distinct_edges.withColumn("depth", F.lit(1)))
    max_depth = 1
    while not (frontier := paths.where(f"depth = {max_depth}")).isEmpty():
        suffixes = paths.selectExpr(
            "source AS via", "target", f"depth + {max_depth} AS depth"
        )
        extended = salted_join(
            frontier.selectExpr("source", "target AS via"), suffixes, ["via"]
        )
        paths = materialize(
            paths.unionByName(extended.where("source != target").drop("via"))
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        max_depth *= 2
    return paths
