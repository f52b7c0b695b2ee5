"""Pairwise correlations between all stored factors.

To avoid creating a row per pair of values, each task converts batches of observations into
matrices and emits only partial co-moments per factor pair, which Spark then merges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.compute import clean_factor_values
from candlemill.functions.numbers import has_multiple_values
from candlemill.operators.skew import lookup_join
from candlemill.schemas import BAR_KEY
from candlemill.session import materialize

_PAIR_KEY = ["factor_a", "factor_b"]
_MOMENT_COLUMNS = ["n", "mean_a", "mean_b", "square_a", "square_b", "product"]
# Maximum number of cells in one observations-by-factors matrix.
_MAX_MATRIX_CELLS = 4_000_000


def compute_factor_correlations(
    factor_values: DataFrame, min_overlap: int = 20
) -> DataFrame:
    """Compute the Pearson correlation of each factor pair over the bars where both have a value."""
    counts = factor_values.groupBy("factor_name").count()
    eligible_factors = counts.where(F.col("count") >= min_overlap).drop("count")
    values = clean_factor_values(
        lookup_join(factor_values, eligible_factors, ["factor_name"], "left_semi")
    )
    # Each observation has at most one value per eligible factor, even if the input has duplicates.
    observations = (
        values.groupBy(*BAR_KEY)
        .agg(F.collect_list(F.struct("factor_name", "factor_value")).alias("values"))
        .where("size(values) > 1")
        .select("values")
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in _PAIR_KEY),
            *(f"{m} double" for m in _MOMENT_COLUMNS),
        ]
    )
    partial_moments = materialize(observations.mapInArrow(_compute_co_moments, schema))

    pooled_means = partial_moments.groupBy(*_PAIR_KEY).agg(
        *(F.expr(f"sum(n * mean_{side}) / sum(n) AS centre_{side}") for side in "ab")
    )

    def merge_moment(moment: str, left: str, right: str) -> Column:
        correction = (
            f"n * (mean_{left} - centre_{left}) * (mean_{right} - centre_{right})"
        )
        return F.expr(f"sum({moment} + {correction})")

    def has_variance(side: str) -> Column:
        return (F.max(f"square_{side}") > 0) | has_multiple_values(f"mean_{side}")

    denominator = F.sqrt(merge_moment("square_a", "a", "a")) * F.sqrt(
        merge_moment("square_b", "b", "b")
    )
    pearson = F.when(
        has_variance("a") & has_variance("b"),
        F.try_divide(merge_moment("product", "a", "b"), denominator),
    )
    return (
        lookup_join(partial_moments, pooled_means, _PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("n").cast("bigint").alias("n_shared"), pearson.alias("correlation"))
        .where(F.col("n_shared") >= min_overlap)
    )


def _compute_co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for names, matrix in _iter_factor_matrices(batch["values"]):
            for left_idx, name in enumerate(names[:-1]):
                rows = matrix[~np.isnan(matrix[:, left_idx]), left_idx:]
                right_offsets = 1 + np.flatnonzero(~np.isnan(rows[:, 1:]).all(axis=0))
                if len(right_offsets):
                    right = rows[:, right_offsets]
                    moments = _compute_moments(
                        np.where(np.isnan(right), np.nan, rows[:, :1]), right
                    )
                    pairs = [
                        pa.repeat(name, len(right_offsets)),
                        names.take(left_idx + right_offsets),
                    ]
                    yield pa.record_batch(
                        [*pairs, *moments], names=[*_PAIR_KEY, *_MOMENT_COLUMNS]
                    )


def _iter_factor_matrices(
    observations: pa.ListArray,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield sorted factor names and a matrix with one column per factor, NaN where missing."""
    entries = observations.flatten()
    names = entries.field("factor_name").unique().sort()
    if len(observations) > 1 and len(observations) * len(names) > _MAX_MATRIX_CELLS:
        yield from _iter_factor_matrices(observations[: len(observations) // 2])
        yield from _iter_factor_matrices(observations[len(observations) // 2 :])
        return
    matrix = np.full((len(observations), len(names)), np.nan)
    row_idx = np.repeat(np.arange(len(observations)), observations.value_lengths())
    matrix[row_idx, pc.index_in(entries.field("factor_name"), names)] = entries.field(
        "factor_value"
    )
    yield names, matrix


def _compute_moments(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Compute the column-wise count, means, and centred sums of squares and cross-products."""

    def centre_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Shift by the minimum so that a constant column has an exact mean and zero variance.
        minimum = np.nanmin(values, axis=0)
        shifted_mean = np.nanmean(values - minimum, axis=0)
        return minimum + shifted_mean, np.nan_to_num(values - minimum - shifted_mean)

    (mean_a, a), (mean_b, b) = centre_columns(left), centre_columns(right)
    count = np.count_nonzero(~np.isnan(right), axis=0).astype(float)
    return [
        count,
        mean_a,
        mean_b,
        (a * a).sum(axis=0),
        (b * b).sum(axis=0),
        (a * b).sum(axis=0),
    ]
