"""A cover tree over a bounded set of vectors, and dual-tree traversal for similarity search.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). The metric is
chord distance on the unit sphere, which ranks pairs the same way as cosine distance and satisfies
the triangle inequality.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Margin added to bounds, well above the rounding error of a chord distance near zero.
TOLERANCE = 1e-6
DIAMETER = 2.0

_PAIRS_PER_BATCH = 1 << 18
_MIN_COVERAGE = 0.75


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def greedy_cover(unit_vectors: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Greedily partition unit vectors into balls, yielding each ball's indices, centre first.

    If ``radius`` is below the rounding tolerance, every vector gets its own ball.
    """
    is_unassigned = np.ones(len(unit_vectors), bool)
    min_cosine = 1 - radius**2 / 2 if radius >= TOLERANCE else np.inf
    while is_unassigned[centre := is_unassigned.argmax()]:
        is_covered = is_unassigned & (unit_vectors @ unit_vectors[centre] >= min_cosine)
        is_covered[centre] = True
        is_unassigned &= ~is_covered
        yield np.flatnonzero(is_covered)


def finest_cover(
    unit_vectors: np.ndarray, max_balls: int
) -> tuple[list[int], float] | None:
    """Halve the radius while ``max_balls`` balls still cover most of the unit vectors.

    Returns the centres and the maximum distance for assigning a new vector to one, capped at half
    the radius of the whole set. Returns None if even the first halving has no such cover.
    """
    half_radius = radius = (
        float(chord_distance((unit_vectors @ unit_vectors[0]).min())) / 2
    )
    best_cover = None
    while radius >= TOLERANCE:
        balls = [ball for ball in greedy_cover(unit_vectors, radius) if len(ball) > 1]
        largest = sorted(balls, key=len, reverse=True)[:max_balls]
        if sum(map(len, largest)) < _MIN_COVERAGE * len(unit_vectors):
            break
        best_cover = [ball[0] for ball in largest], min(2 * radius, half_radius)
        radius /= 2
    return best_cover


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0. Each node covers a point range, centre first.

    Attributes:
        order: The index of each point in the input vectors.
        vectors: The points, in tree order.
        norms: The L2 norm of each point.
        start: The index of each node's first point.
        stop: The exclusive end index of each node's points.
        radius: The distance from each node's centre to its farthest point.
        children: The index of each node's first child, plus an end offset; children are contiguous.
    """

    order: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "CoverTree":
        """Build the tree by greedily covering each node with balls of half the radius.

        The first child shares its parent's centre.
        """
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        order = np.arange(len(vectors))
        nodes = [(0, len(vectors), DIAMETER)]
        radii = []
        children = []
        for start, stop, scale in nodes:
            children.append(len(nodes))
            if stop - start == 1:
                radii.append(0.0)
                continue
            members = order[start:stop].copy()
            member_vectors = unit_vectors[members]
            radii.append(chord_distance((member_vectors @ member_vectors[0]).min()))
            scale /= 2
            while scale >= max(radii[-1], TOLERANCE):
                scale /= 2
            for ball in greedy_cover(member_vectors, scale):
                covered = members[ball]
                order[start : start + len(covered)] = covered
                nodes.append((start, start + len(covered), scale))
                start += len(covered)
        starts, stops, _ = map(np.array, zip(*nodes))
        child_offsets = np.array([*children, len(nodes)])
        return cls(
            order,
            vectors[order],
            norms[order],
            starts,
            stops,
            np.array(radii),
            child_offsets,
        )

    def below(self, node: int) -> np.ndarray:
        """Return the indices of a node's children."""
        return np.arange(self.children[node], self.children[node + 1])

    def width(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's radius, or -1 for leaves so they rank below any internal node."""
        return np.where(
            self.stop[nodes] - self.start[nodes] > 1, self.radius[nodes], -1
        )

    def spread(
        self, nodes: np.ndarray, weights: np.ndarray | None, skip: int = 0
    ) -> np.ndarray:
        """Sum node weights for each covered point, excluding each node's first ``skip`` points."""
        size = len(self.order) + 1
        start_weights = np.bincount(self.start[nodes] + skip, weights, size)
        return np.cumsum(start_weights - np.bincount(self.stop[nodes], weights, size))[
            :-1
        ]


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that cover each point pair with cosine >= ``threshold`` exactly once.

    Node pairs that are too far apart are pruned, and pairs entirely within the distance limit are
    emitted without descending. Otherwise the node with the larger radius is expanded. Two leaves
    are compared directly by cosine similarity.
    """
    max_distance = chord_distance(threshold)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        if (
            len(left_nodes) > 1
            and len(left_nodes) * len(right_nodes) > _PAIRS_PER_BATCH
        ):
            stack += [(half, right_nodes) for half in np.array_split(left_nodes, 2)]
            continue
        left_centres = left.start[left_nodes]
        right_centres = right.start[right_nodes]
        cosines = left.vectors[left_centres] @ right.vectors[right_centres].T
        cosines /= np.outer(left.norms[left_centres], right.norms[right_centres])
        slack = (
            np.add.outer(left.radius[left_nodes], right.radius[right_nodes]) + TOLERANCE
        )
        near = np.nonzero(chord_distance(cosines) - slack <= max_distance)
        left_nodes, right_nodes, cosines = (
            left_nodes[near[0]],
            right_nodes[near[1]],
            cosines[near],
        )
        left_width = left.width(left_nodes)
        right_width = right.width(right_nodes)
        are_leaves = np.maximum(left_width, right_width) < 0
        is_linked = np.where(
            are_leaves,
            cosines >= threshold,
            chord_distance(cosines) + slack[near] <= max_distance,
        )
        if is_linked.any():
            yield left_nodes[is_linked], right_nodes[is_linked]
        should_expand = ~is_linked & ~are_leaves
        expand_left = left_width >= right_width
        for node, candidates in _group_by_key(
            left_nodes, right_nodes, should_expand & expand_left
        ):
            stack.append((left.below(node), candidates))
        for node, candidates in _group_by_key(
            right_nodes, left_nodes, should_expand & ~expand_left
        ):
            stack.append((candidates, right.below(node)))


def _group_by_key(keys: np.ndarray, values: np.ndarray, mask: np.ndarray) -> Iterator:
    if mask.any():
        order = np.argsort(keys[mask])
        distinct_keys, starts = np.unique(keys[mask][order], return_index=True)
        yield from zip(distinct_keys, np.split(values[mask][order], starts[1:]))
