"""An impact-ordered inverted index over integer vectors, searched score-at-a-time.

Based on Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006). Each dimension
is a term whose postings are grouped into segments by quantised impact, including negative impacts.
"""

from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import concat_ranges

# Impacts are quantised to this many levels on each side of zero.
_LEVELS = 32
# Fractions of a query's postings after which the search checks for early termination.
_ATTEMPTS = np.array([0.1, 0.3, 0.5, 0.65, 0.8])
# Stop once the candidates are down to this fraction of the vectors, or to a few per result.
_RESCORE_FRACTION = 1 / 16
_CANDIDATES_PER_RESULT = 8
# Bounds are floating-point sums, so they are widened by this fraction of their range.
_ROUNDING_TOLERANCE = 1e-9
# Slightly below the maximum signed 64-bit integer.
_MAX_SAFE_LONG = 9e18


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the narrowest integer dtype that holds them, if there is one."""
    max_abs = np.abs(values).max(initial=0)
    return (
        values.astype(np.min_scalar_type(~int(max_abs)))
        if max_abs < _MAX_SAFE_LONG
        else values
    )


class Hits(NamedTuple):
    """A query's top ids and scores in rank order, and the fraction of its postings scanned."""

    ids: np.ndarray
    scores: np.ndarray
    share_read: float


class ImpactIndex(NamedTuple):
    """An impact-ordered inverted index. Create one with :meth:`build`.

    Attributes:
        ids: Id of each vector.
        vectors: The vectors, stored for exact rescoring.
        postings: Vector row indices, ordered by segment. Zero components are not indexed.
        start: Offset of each segment's first posting.
        size: Number of postings in each segment.
        dimension: Dimension each segment belongs to.
        low: Minimum component value in each segment.
        high: Maximum component value in each segment.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    start: np.ndarray
    size: np.ndarray
    dimension: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ImpactIndex":
        """Build an index from a matrix with one row per id."""
        rows, dimensions = np.nonzero(vectors)
        impacts = vectors[rows, dimensions]
        max_impact = float(np.abs(impacts).max(initial=1))
        level = (
            np.sign(impacts) * np.ceil(np.abs(impacts) / max_impact * _LEVELS)
        ).astype(int)
        segment = dimensions * (2 * _LEVELS + 1) + level
        order = np.lexsort([impacts, segment])
        _, start, size = np.unique(
            segment[order], return_index=True, return_counts=True
        )
        first = order[start]
        last = order[start + size - 1]
        postings = rows[order].astype(np.min_scalar_type(len(ids)))
        segments = start, size, dimensions[first], impacts[first], impacts[last]
        return cls(ids, downcast_integers(vectors), postings, *segments)

    def search(self, query: np.ndarray, k: int, excluded_id: int) -> Hits:
        """Return the top ``k`` hits by inner product with the query, breaking ties by smaller id.

        Segments are scanned in descending order of absolute score contribution. A vector's
        accumulated score plus the maximum contribution of its unseen dimensions is an upper
        bound on its score. A vector is pruned only when ``k`` exact scores exceed that bound.
        """
        query = np.pad(query, (0, self.vectors.shape[1]))[: self.vectors.shape[1]]
        weight = query[self.dimension].astype(float)
        max_scores = np.maximum(weight * self.low, weight * self.high)
        order = np.argsort(-np.abs(max_scores))[: np.count_nonzero(max_scores)]
        progress = np.concatenate([[0], np.cumsum(self.size[order])]) / max(
            self.size[order].sum(), 1
        )
        n_vectors = len(self.ids)
        n_terms = np.count_nonzero(query)
        accumulators = np.zeros(n_vectors)
        terms_seen = np.zeros(n_vectors, int)
        candidates = np.flatnonzero(self.ids != excluded_id)
        cursor = 0
        rescore_limit = max(k * _CANDIDATES_PER_RESULT, n_vectors * _RESCORE_FRACTION)
        tolerance = (
            _ROUNDING_TOLERANCE
            * (np.abs(weight) * np.maximum(self.high, -self.low)).sum()
        )
        for stop in [
            *np.searchsorted(progress, _ATTEMPTS).clip(max=len(order)),
            len(order),
        ]:
            if len(candidates) <= rescore_limit or not np.isfinite(tolerance):
                break
            segments = order[cursor:stop]
            remaining = order[stop:]
            cursor = stop
            sizes = self.size[segments]
            rows = self.postings[concat_ranges(self.start[segments], sizes)].astype(
                np.intp
            )
            accumulators += np.bincount(
                rows, np.repeat(max_scores[segments], sizes), n_vectors
            )
            terms_seen += np.bincount(rows, minlength=n_vectors)

            term_bounds = np.zeros(len(query))
            np.maximum.at(term_bounds, self.dimension[remaining], max_scores[remaining])
            max_remaining = np.concatenate([[0], np.cumsum(np.sort(term_bounds)[::-1])])
            upper_bound = (
                accumulators[candidates]
                + max_remaining[n_terms - terms_seen[candidates]]
            )
            n_top = k * _CANDIDATES_PER_RESULT
            top_candidates = candidates[
                np.argpartition(-accumulators[candidates], n_top)[:n_top]
            ]
            threshold = np.sort(_exact_scores(self.vectors[top_candidates], query))[-k]
            candidates = candidates[upper_bound >= threshold - tolerance]
        candidates = candidates[np.argsort(self.ids[candidates])]
        scores = _exact_scores(self.vectors[candidates], query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return Hits(self.ids[candidates[top_k]], scores[top_k], progress[cursor])


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products in int64, falling back to Python integers if they could overflow."""
    if (
        np.abs(vectors).max(initial=1) * np.abs(query).sum(dtype=float, initial=1)
        < _MAX_SAFE_LONG
    ):
        return vectors.astype(np.int64) @ query.astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return to_python_int(vectors) @ to_python_int(query)
