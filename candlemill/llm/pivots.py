"""Link 64-bit fingerprints within a Hamming distance threshold using pivot-based filtering.

By the triangle inequality, if two fingerprints are within ``k`` bits, their distances to any
reference fingerprint (pivot) differ by at most ``k``. Pairs that exceed this bound for any pivot
are pruned, and the exact Hamming distance is computed only for the remaining candidates.

Pivot distances also partition the fingerprints across tasks. Take zero and 32 pivots with disjoint
pairs of set bits. Flipping one bit changes "distance to the pivot minus distance to zero" for
exactly one pivot. If the pivots are split into ``k + 1`` bands, two linked fingerprints therefore
agree on at least one full band, whose values form the key of a cell containing both. Oversized
cells are split recursively with new pivots, which bounds the cell size without losing any links.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import list_offsets, concat_ranges, slice_by_budget
from candlemill.operators.graphs import find_min_reachable_nodes
from candlemill.session import materialize

# Larger distances need more bands, making each band too short to be selective.
MAX_HAMMING_DISTANCE = 7

_PIVOTS = np.random.default_rng(0).integers(2**64, size=(32, 1), dtype=np.uint64)
_FINGERPRINTS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 19


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (``source``, ``target``) edges spanning the graph of pairs within ``max_distance``.

    The ``fingerprint`` column must contain distinct values. Each task emits a spanning forest of
    its pairs, so the edge count for a dense cluster of near duplicates is linear in its size.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(list_offsets(batch["members"]))
            for chunk in slice_by_budget(sizes, _FINGERPRINTS_PER_BATCH):
                members = batch["members"][chunk].flatten().to_numpy()
                yield _build_spanning_forest(members, sizes[chunk], max_distance)

    cells = (
        partition_into_cells(fingerprints, max_distance, cell_size)
        .groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return cells.select("members").mapInArrow(
        generate_edges, "source bigint, target bigint"
    )


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (``cell``, ``fingerprint``) rows where each near pair shares a bounded-size cell."""
    pending = fingerprints.select(F.lit(0).alias("cell"), "fingerprint")
    completed = []
    for level in count():
        subcells = F.explode(_subcells(level, max_distance + 1))
        assigned = pending.select(subcells.alias("cell"), "fingerprint")
        oversized = materialize(
            assigned.groupBy("cell").count().where(F.col("count") > cell_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, completed, assigned)
        completed.append(assigned.join(oversized, "cell", "left_anti"))
        pending = materialize(assigned.join(oversized, "cell", "left_semi"))


def _subcells(level: int, n_bands: int) -> Column:
    bits = np.random.default_rng(level).permutation(64).astype(np.uint64).reshape(32, 2)
    pivots = (np.uint64(1) << bits).sum(axis=1).view(np.int64)

    def build_cell_expr(band_index: int, band: np.ndarray) -> str:
        columns = (
            f"bit_count(fingerprint ^ {pivot}L) - bit_count(fingerprint)"
            for pivot in band
        )
        return f"xxhash64(cell, {band_index}, {', '.join(columns)})"

    bands = enumerate(np.array_split(pivots, n_bands))
    return F.expr(f"array({', '.join(build_cell_expr(*band) for band in bands)})")


def _build_spanning_forest(
    members: np.ndarray, sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    distinct, node = np.unique(members, return_inverse=True)
    root = np.arange(len(distinct))
    for left, right in find_near_pairs(members.view(np.uint64), sizes, max_distance):
        root = find_min_reachable_nodes(root[node[left]], root[node[right]], len(root))[
            root
        ]
    has_parent = root != np.arange(len(root))
    return pa.record_batch(
        [distinct[has_parent], distinct[root[has_parent]]], ["source", "target"]
    )


def find_near_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of near pairs within each cell, given consecutive cells of ``sizes``."""
    distances = np.array(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in _PIVOTS], np.int8
    )
    # Sort by cell and distance to the first pivot, so candidates directly follow each fingerprint.
    sort_key = np.repeat(np.arange(len(sizes)), sizes) * 128 + distances[0]
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    distances = distances[:, order]
    index = np.arange(len(order))
    n_candidates = (
        np.searchsorted(sort_key, sort_key + max_distance, "right") - index - 1
    )
    for chunk in slice_by_budget(n_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(index[chunk], n_candidates[chunk])
        right = concat_ranges(index[chunk] + 1, n_candidates[chunk])
        for pivot_dist in distances[1:]:
            in_range = np.flatnonzero(
                np.abs(pivot_dist[left] - pivot_dist[right]) <= max_distance
            )
            left, right = left[in_range], right[in_range]
        left, right = order[left], order[right]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
