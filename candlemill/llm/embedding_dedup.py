"""Exact near-duplicate detection for embeddings using dual-tree traversal of per-label cover trees.

Identical vectors are deduplicated into one weighted point. The top levels of a large label's tree
are stored as DataFrames: an oversized node is covered by balls of at most half its radius, plus one
child for outliers, and joins expand the node pairs that their covering radii cannot resolve. Below
those levels, each subtree has a bounded size, is built once, and is compared only with subtrees
that were not pruned. Siblings are shuffled together, so a subtree is sent once per sibling group it
is compared with.

Directions spread uniformly over many dimensions have no small cover, so such nodes are split by
size instead. As with any exact method, little can be pruned in that case, and the cost is quadratic
in the number of distinct vectors per label.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.columns import let
from candlemill.llm.arrays import pack_arrays, concat_ranges, unpack_arrays
from candlemill.llm.corpus import digest
from candlemill.llm.cover_tree import (
    DIAMETER,
    TOLERANCE,
    CoverTree,
    chord_distance,
    finest_cover,
    find_linked_nodes,
)
from candlemill.operators.graphs import connected_components, find_min_reachable_nodes
from candlemill.operators.skew import get_block_rows, lookup_join, salted_join
from candlemill.session import materialize, materialize_with_metrics, write_scratch

# Maximum number of balls in a node's cover, and of parts when it is split by size instead.
_MOST_BALLS, _MOST_PARTS = 256, 16
# Approximate number of points sampled per node as candidate centres.
_MAX_CANDIDATES = 2048
# Minimum average ball size, as a fraction of a subtree's capacity.
_MIN_FILL_RATIO = 1 / 32


def group_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, leaf_points: int = 2048
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``threshold``.

    For each input row, returns ``vec_id``, ``n_links`` (the number of other directly linked rows),
    ``component_id`` (the minimum non-null id in its connected component) and ``kept`` (whether
    that id is its own). A row has no links if its label is null or its ``embedding`` is null,
    empty, zero or not all finite; vectors of different lengths never link. Repeated rows count as
    duplicates of each other. Other columns are ignored, and empty input gives empty output.
    ``leaf_points`` limits subtree size without affecting the result; a task holds at most about
    32 times that many points.
    """
    vectors = _rows(embeddings)
    forest = _Forest.grow(vectors, threshold, leaf_points, settles_wholesale=True)
    leaf_links = forest.traverse(
        _count_links, "point binary, linked bigint, target binary"
    )
    links = write_scratch(leaf_links.unionByName(forest.wholesale_tallies()), "tallies")
    components = connected_components(
        links.selectExpr("point AS source", "target").distinct()
    )
    points = materialize(
        forest.points.select("point", "vec_id")
        .join(
            links.groupBy("point").agg((F.sum("linked") - 1).alias("n_links")), "point"
        )
        .join(components.toDF("point", "component"), "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
    )
    min_ids = materialize(
        points.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    )
    assignments = salted_join(points.drop("vec_id"), min_ids, ["component"])
    invalid = vectors.where("point IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    valid = vectors.where("point IS NOT NULL").select("vec_id", "point")
    result = (
        salted_join(valid, assignments, ["point"])
        .select(invalid.columns)
        .unionByName(invalid)
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = 0.98, leaf_points: int = 2048
) -> DataFrame:
    """Return ``vec_id``, ``other_id`` and ``cosine`` once per linked pair of distinct vectors.

    Duplicates are represented by their minimum id. Links are defined by :func:`group_embeddings`.
    """
    forest = _Forest.grow(
        _rows(embeddings), threshold, leaf_points, settles_wholesale=False
    )
    return forest.traverse(_list_pairs, "vec_id bigint, other_id bigint, cosine double")


def pruning_ratio(
    embeddings: DataFrame, threshold: float = 0.98, leaf_points: int = 2048
) -> float:
    """Return the fraction of node pairs pruned at the last DataFrame level; near 0 means slow."""
    forest = _Forest.grow(
        _rows(embeddings), threshold, leaf_points, settles_wholesale=True
    )
    n_nodes = forest.points.select("node").distinct().count()
    return 1 - forest.undecided.count() / max(math.comb(n_nodes + 1, 2), 1)


def _rows(embeddings: DataFrame) -> DataFrame:
    """Compute each row's ``point`` key (null if invalid), root ``node`` and scaled vector."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = F.isnotnull("label") & is_finite & (max_abs > 0)
    # Dividing by a power of two is exact, and keeps the squares of any doubles within range.
    scale = F.pow(2.0, F.least(F.floor(F.log2(max_abs)), F.lit(1023)))
    prepared = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest("label", vector)).alias("point"),
        digest("label", F.size(vector)).alias("node"),
        F.when(is_valid, _divide_vector(vector, scale)).alias("vector"),
    )
    return write_scratch(prepared, "vectors")


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return let(divisor, lambda scale: F.transform(vector, lambda x: x / scale))


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return _l2_norm(F.zip_with(left, right, lambda x, y: x - y))


@dataclass(frozen=True)
class _Forest:
    """The top levels of all cover trees, after traversal.

    Attributes:
        points: Distinct vectors with their ``weight``, deepest ``node``, ``parent`` and ``path``.
        undecided: Candidate pairs (``one``, ``other``) of deepest nodes still to be compared.
        wholesale: Node pairs, at any level, whose points are all linked.
    """

    points: DataFrame
    undecided: DataFrame
    wholesale: list[DataFrame]
    threshold: float
    leaf_points: int

    @classmethod
    def grow(
        cls,
        vectors: DataFrame,
        threshold: float,
        leaf_points: int,
        settles_wholesale: bool,
    ) -> "_Forest":
        if not -1 <= threshold <= 1 - TOLERANCE:
            raise ValueError(f"threshold must be from -1 to {1 - TOLERANCE}")
        deduplicated = (
            vectors.where("point IS NOT NULL")
            .groupBy("point", "node")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("weight"),
                F.first("vector").alias("vector"),
            )
        )
        root_columns = {
            "gap": F.lit(DIAMETER),
            "path": F.array("node"),
            "parent": F.col("node"),
        }
        points = write_scratch(deduplicated.withColumns(root_columns), "points")
        nodes, max_size = _materialize_with_max_size(points.groupBy("node").count())
        pairs = nodes.selectExpr("node AS one", "node AS other")
        fully_linked_pairs = []
        nodes = nodes.withColumn("centre", F.lit(None).cast("array<double>"))
        max_dist = float(chord_distance(threshold))
        for level in range(
            math.ceil(math.log(max_size / leaf_points, _MOST_PARTS / 4))
        ):
            if level and max_size <= 2 * leaf_points:
                break
            points, nodes = _split_oversized_nodes(points, nodes, level, leaf_points)
            nodes, max_size = _materialize_with_max_size(nodes)
            candidates = materialize(
                _child_pairs(pairs, nodes).where(f"gap - play <= {max_dist}")
            )
            all_linked = F.lit(settles_wholesale) & (
                F.col("gap") + F.col("play") <= max_dist
            )
            fully_linked_pairs.append(candidates.where(all_linked))
            pairs = candidates.where(~all_linked).selectExpr(
                "a.node AS one", "b.node AS other"
            )
        return cls(points, pairs, fully_linked_pairs, threshold, leaf_points)

    def wholesale_tallies(self) -> DataFrame:
        """Return the equivalent of :func:`_count_links` for the fully linked node pairs."""
        if not self.wholesale:
            return self.points.limit(0).selectExpr(
                "point", "0L AS linked", "point AS target"
            )
        directed_pairs = reduce(DataFrame.unionByName, self.wholesale).selectExpr(
            "inline(array_distinct(array(struct(a, b), struct(b AS a, a AS b))))"
        )
        link_counts = directed_pairs.groupBy(
            "a.node", F.col("a.anchor").alias("target")
        ).agg(F.sum("b.weight").alias("linked"))
        point_nodes = self.points.select("point", F.explode("path").alias("node"))
        edges = directed_pairs.selectExpr(
            "a.anchor AS point", "0L AS linked", "b.anchor AS target"
        )
        return (
            salted_join(point_nodes, link_counts, ["node"])
            .drop("node")
            .unionByName(edges)
        )

    def traverse(self, compare_fn: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Build the subtrees and apply ``compare_fn`` to each candidate pair.

        Nodes that are still oversized are hash-partitioned into several subtrees.
        """
        load = F.col("count") / self.leaf_points
        cum_load = F.sum(F.least(load, F.lit(1))).over(
            Window.partitionBy("parent").orderBy("node")
        )
        partitioning = (
            self.points.groupBy("parent", "node")
            .count()
            .select(
                "node",
                F.ceil(load).alias("parts"),
                F.ceil(cum_load / _MOST_PARTS).alias("brood"),
            )
        )
        part = F.pmod(F.xxhash64("point"), "parts")
        subtrees = write_scratch(
            lookup_join(self.points, materialize(partitioning), ["node"])
            .withColumns(
                {
                    "leaf": digest("node", part),
                    "family": digest("parent", "brood", part),
                }
            )
            .groupBy("leaf")
            .applyInArrow(_build_tree, _TREE_SCHEMA),
            "subtrees",
        )
        leaves = subtrees.select("node", F.struct("leaf", "family"))
        tasks = (
            self.undecided.join(leaves.toDF("one", "a"), "one")
            .join(leaves.toDF("other", "b"), "other")
            .where("one != other OR a.leaf <= b.leaf")
            .selectExpr(
                "concat(least(a.family, b.family), greatest(a.family, b.family)) AS meeting",
                "stack(2, a.leaf, b.leaf, b.leaf, NULL) AS (leaf, partner)",
            )
            .groupBy("meeting", "leaf")
            .agg(F.collect_list("partner").alias("partners"))
        )
        threshold = self.threshold

        def compare_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(batches)
            trees = [CoverTree(*unpack_arrays(packed)) for packed in group["tree"]]
            leaf_ids = group["leaf"].to_pylist()
            members = group.drop_columns("tree")
            for i, partner_ids in enumerate(group["partners"].to_pylist()):
                for j in map(leaf_ids.index, partner_ids):
                    pair = members.take([i] if i == j else [i, j])
                    yield from compare_fn(
                        pair, trees[i], trees[j], threshold
                    ).to_batches()

        return (
            tasks.join(subtrees, "leaf")
            .groupBy("meeting")
            .applyInArrow(compare_group, schema)
        )


def _materialize_with_max_size(nodes: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        nodes, largest="coalesce(max(count), 1)"
    )
    return materialized, metrics["largest"]


def _build_child_nodes(oversized: DataFrame, level: int, leaf_points: int) -> DataFrame:
    """Return each ``child`` of an oversized ``node`` with its ``centre`` and distance ``limit``."""

    def select_centres(sample: pa.Table) -> pa.Table:
        sample, load = sample.sort_by("draw"), sample["count"][0].as_py() / leaf_points
        unit_vectors = _unit_vectors(sample)
        if cover := finest_cover(
            unit_vectors, min(int(load / _MIN_FILL_RATIO), _MOST_BALLS)
        ):
            centres, limits = [*cover[0], 0], [cover[1]] * len(cover[0]) + [math.inf]
        else:
            centres = list(
                range(min(math.ceil(2 * load), _MOST_PARTS, len(unit_vectors)))
            )
            limits = [2 * DIAMETER] * len(centres)
        columns = {
            name: sample[name].take(centres) for name in ("node", "count", "point")
        }
        return pa.table(
            {**columns, "centre": list(unit_vectors[centres]), "limit": limits}
        )

    hashed = oversized.withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(level), "point"), "count")
    )
    schema = (
        "node binary, count bigint, point binary, centre array<double>, limit double"
    )
    return (
        hashed.where(F.col("draw") < _MAX_CANDIDATES)
        .select("node", "count", "point", "draw", "vector")
        .groupBy("node")
        .applyInArrow(select_centres, schema)
        .withColumn("child", digest(F.lit(level), "point", "limit"))
    )


def _assign_to_children(points: pa.Table, children: pa.Table) -> pa.Table:
    """Assign each point to the nearest child or, if beyond its limit, to the outlier child."""
    distances, nearest = np.empty(0), np.empty(0, int)
    if len(points):
        centres = (
            _flatten_column(children, "centre").to_numpy().reshape(len(children), -1)
        )
        cosines = _unit_vectors(points) @ centres.T
        limits = children["limit"].to_numpy()
        nearest = np.where(limits < np.inf, cosines, -2).argmax(axis=1)
        idx = np.arange(len(points))
        nearest[chord_distance(cosines[idx, nearest]) > limits[nearest]] = (
            limits.argmax()
        )
        distances = chord_distance(cosines[idx, nearest])
    unchanged = {
        name: points[name] for name in ("point", "vec_id", "weight", "vector", "path")
    }
    updated = {
        "parent": points["node"],
        "node": children["child"].take(nearest),
        "gap": distances,
    }
    return pa.table(unchanged | updated)


def _unit_vectors(points: pa.Table) -> np.ndarray:
    vectors = _flatten_column(points, "vector").to_numpy().reshape(len(points), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_oversized_nodes(
    points: DataFrame, nodes: DataFrame, level: int, leaf_points: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized nodes, one block of points at a time, and pass other nodes through."""
    sizes = nodes.where(F.col("count") > leaf_points).select("node", "count")
    sized = lookup_join(points, sizes, ["node"], "left")
    oversized = sized.where("count IS NOT NULL")
    small = sized.where("count IS NULL").drop("count")
    children = materialize(_build_child_nodes(oversized, level, leaf_points))
    n_blocks = F.ceil(F.col("count") / get_block_rows(points.sparkSession))
    salted = oversized.withColumn("block", F.pmod(F.xxhash64("point"), n_blocks))
    replicated = children.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    cogrouped = salted.groupBy("node", "block").cogroup(
        replicated.groupBy("node", "block")
    )
    reassigned = cogrouped.applyInArrow(_assign_to_children, points.schema.toNullable())
    all_points = reassigned.unionByName(small.withColumn("parent", F.col("node")))
    path = F.array_union("path", F.array("node"))
    points = write_scratch(all_points.withColumn("path", path), "points")
    node_stats = points.groupBy("parent", "node").agg(
        F.count("*").alias("count"),
        F.sum("weight").alias("weight"),
        F.max("gap").alias("radius"),
        F.min("point").alias("anchor"),
    )
    centres = nodes.select("node", "centre").union(children.select("child", "centre"))
    return points, node_stats.join(centres, "node")


def _child_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return child pairs ``a``, ``b`` with centre distance ``gap`` and summed radii ``play``."""
    children = nodes.select("parent", F.struct("*"))
    centre_distance = _euclidean_distance(F.col("a.centre"), F.col("b.centre"))
    return (
        pairs.join(children.toDF("one", "a"), "one")
        .join(children.toDF("other", "b"), "other")
        .where("one != other OR a.node <= b.node")
        .select(
            *(F.col(side).dropFields("centre").alias(side) for side in "ab"),
            F.when(F.expr("a.node = b.node"), 0.0)
            .otherwise(centre_distance)
            .alias("gap"),
            (F.col("a.radius") + F.col("b.radius") + TOLERANCE).alias("play"),
        )
    )


_TREE_SCHEMA = (
    "node binary, leaf binary, family binary, tree binary, "
    "point array<binary>, vec_id array<bigint>, weight array<bigint>"
)


def _build_tree(points: pa.Table) -> pa.Table:
    tree = CoverTree.build(
        _flatten_column(points, "vector").to_numpy().reshape(len(points), -1)
    )
    members = {
        name: pa.ListArray.from_arrays(
            [0, len(points)], points[name].take(tree.order).chunk(0)
        )
        for name in ("point", "vec_id", "weight")
    }
    keys = {name: points[name][:1] for name in ("node", "leaf", "family")}
    return pa.table({**keys, "tree": [pack_arrays(*tree)], **members})


def _flatten_column(table: pa.Table, column: str) -> pa.Array:
    return table[column].combine_chunks().flatten()


def _count_links(
    subtrees: pa.Table, left: CoverTree, right: CoverTree, threshold: float
) -> pa.Table:
    """Return each point's local ``linked`` weight (including itself) and a reachable ``target``."""
    points = _flatten_column(subtrees, "point")
    weights = _flatten_column(subtrees, "weight").to_numpy()
    right_offset = len(points) - len(right.order)
    index = np.arange(len(points))
    cumsum = np.concatenate([[0], np.cumsum(weights)])
    left_nodes, right_nodes = _all_linked_nodes(left, right, threshold)
    sides = [(left, left_nodes, 0), (right, right_nodes, right_offset)]
    link_counts = np.zeros(len(points), np.int64)
    links_previous = np.zeros(len(points), bool)
    for (tree, nodes, base), (other, peers, other_base) in zip(
        sides[: len(subtrees)], sides[::-1]
    ):
        totals = (
            cumsum[other_base + other.stop[peers]]
            - cumsum[other_base + other.start[peers]]
        )
        link_counts[base : base + len(tree.order)] = tree.spread(nodes, totals)
        links_previous[base : base + len(tree.order)] = (
            tree.spread(nodes, None, skip=1) > 0
        )
    roots = find_min_reachable_nodes(
        np.concatenate([left.start[left_nodes], index[links_previous]]),
        np.concatenate(
            [right_offset + right.start[right_nodes], index[links_previous] - 1]
        ),
        len(points),
    )
    result = pa.table(
        {"point": points, "linked": link_counts, "target": points.take(roots)}
    )
    return result.filter(link_counts > 0)


def _list_pairs(
    subtrees: pa.Table, left: CoverTree, right: CoverTree, threshold: float
) -> pa.Table:
    ids = _flatten_column(subtrees, "vec_id")
    nodes, peers = _all_linked_nodes(left, right, threshold)
    n_rows = left.stop[nodes] - left.start[nodes]
    n_cols = right.stop[peers] - right.start[peers]
    i = np.repeat(concat_ranges(left.start[nodes], n_rows), np.repeat(n_cols, n_rows))
    j = concat_ranges(np.repeat(right.start[peers], n_rows), np.repeat(n_cols, n_rows))
    if left is right:
        i, j = i[i < j], j[i < j]
    cosines = (left.vectors @ right.vectors.T)[i, j] / (left.norms[i] * right.norms[j])
    other_ids = ids.take(j + len(ids) - len(right.order))
    return pa.table({"vec_id": ids.take(i), "other_id": other_ids, "cosine": cosines})


def _all_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> np.ndarray:
    batches = (
        np.array(pair, np.int32) for pair in find_linked_nodes(left, right, threshold)
    )
    return np.concatenate([np.empty((2, 0), np.int32), *batches], axis=1)
