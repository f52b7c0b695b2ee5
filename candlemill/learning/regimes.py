"""Market regimes: k-means over each daily bar's trend, volatility and relative volume.

Standard random initialisation samples per partition, so its clusters change with the file layout.
Here the initial centroids come from a coarse histogram of all points. They depend only on the
data and are close enough to the solution that few full passes are needed to converge.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.compute import compute_wide_factors
from candlemill.factors.indicators import Bollinger, RelativeVolume, Volatility
from candlemill.functions.numbers import clamp
from candlemill.research.performance import IS_DAILY
from candlemill.session import materialize

# A bar's feature expressions, before standardisation.
_FEATURES = {
    "trend": "zscore_20",
    "turbulence": "ln(volatility_20)",
    "activity": "ln(volume_ratio_20)",
}
_MIN_VOLATILITY = 1e-6
# Histogram cells per standard deviation, and range in standard deviations: at most 25**3 cells.
_CELLS_PER_UNIT, _HISTOGRAM_REACH = 3, 4
_SEEDINGS, _MOST_PASSES, _SETTLED = 6, 30, 0.02


def market_regimes(bars: DataFrame, num_regimes: int = 4) -> DataFrame:
    """Return each daily bar's ``regime``, numbered by ascending trend, and centroid ``distance``."""
    points = _build_standardised_features(bars)
    cell_coords = [
        F.round(
            _CELLS_PER_UNIT * clamp(F.col(feature), -_HISTOGRAM_REACH, _HISTOGRAM_REACH)
        )
        for feature in _FEATURES
    ]
    _, weights, cell_means = _group_means(points, F.array(*cell_coords))
    centroids = _init_centroids(cell_means, weights, num_regimes)
    for _ in range(_MOST_PASSES):
        previous_centroids = centroids.copy()
        cluster_ids, _, cluster_means = _group_means(
            points, _nearest_centroid(previous_centroids)
        )
        centroids[cluster_ids] = cluster_means
        if np.abs(centroids - previous_centroids).max() < _SETTLED:
            break
    return points.withColumn("regime", _nearest_centroid(previous_centroids)).select(
        "ticker",
        "ts",
        "regime",
        F.sqrt(F.get(_squared_distances(centroids), "regime")).alias("distance"),
    )


def _build_standardised_features(bars: DataFrame) -> DataFrame:
    factors = compute_wide_factors(
        bars.where(IS_DAILY), [Bollinger(), Volatility((20,)), RelativeVolume()]
    )
    conditions = [f"abs({expr}) < double('inf')" for expr in _FEATURES.values()]
    conditions.append(f"volatility_20 > {_MIN_VOLATILITY}")
    raw_features = materialize(
        factors.where(" AND ".join(conditions)).selectExpr(
            "ticker",
            "ts",
            *(f"{expr} AS {feature}" for feature, expr in _FEATURES.items()),
        )
    )
    moments = raw_features.select(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in _FEATURES)
    ).first()
    return raw_features.withColumns(
        {
            feature: _standardise(feature, mean, stddev)
            for feature, (mean, stddev) in zip(_FEATURES, moments, strict=True)
        }
    )


def _standardise(feature: str, mean: float | None, stddev: float | None) -> Column:
    stddev = round(stddev or 0.0, 12)
    return (F.col(feature) - round(mean, 12)) / stddev if stddev else F.lit(0.0)


def _group_means(
    points: DataFrame, group_key: Column
) -> tuple[list, np.ndarray, np.ndarray]:
    """Collect sorted group keys, counts and means to the driver. Requires a low-cardinality key."""
    mean_vector = F.array(*map(F.avg, _FEATURES))
    rows = sorted(
        points.groupBy(group_key.alias("group"))
        .agg(F.count("*"), mean_vector)
        .collect()
    )
    means = np.array([row[2] for row in rows]).reshape(-1, len(_FEATURES)).round(12)
    return [row[0] for row in rows], np.array([row[1] for row in rows], float), means


def _init_centroids(cell_means: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of the best of several k-means++ runs on the weighted histogram cells."""
    if len(cell_means) <= k:
        return np.resize(cell_means, (k, len(_FEATURES)))
    rng = np.random.default_rng(0)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = cell_means[:0]
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * compute_sq_distances(centroids).min(axis=1)
        for _ in range(_MOST_PASSES):
            member_weights = (
                np.eye(k)[compute_sq_distances(centroids).argmin(axis=1)].T * weights
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            centroids = np.divide(
                member_weights @ cell_means, sizes, out=centroids, where=sizes > 0
            )
        return centroids

    candidates = [run_kmeans() for _ in range(_SEEDINGS)]
    best = min(
        candidates,
        key=lambda centroids: weights @ compute_sq_distances(centroids).min(axis=1),
    )
    return best[best[:, 0].argsort()].round(6)


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: list[float]) -> Column:
        diffs = (
            f"({feature} - {value!r}D)"
            for feature, value in zip(_FEATURES, centroid, strict=True)
        )
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return F.array(*map(squared_distance_to, centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
