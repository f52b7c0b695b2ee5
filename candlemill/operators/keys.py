"""Key sets with precomputed statistics, so that later joins and reads need not count them.

The statistics also support partition pruning. A partition is identified by an interval and a hash
bucket. Bucket counts are powers of two, so a key's bucket at the maximum count determines its
bucket at any smaller count, and the same statistics apply to all tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.intervals import INTERVALS
from candlemill.operators.bloom import apply_bloom_filter
from candlemill.operators.skew import MOST_FILTER_VALUES, broadcast_rows, lookup_join
from candlemill.session import materialize_with_count, materialize_with_metrics

# The number of bits in a Spark bitmap.
MAX_BUCKETS = 32_768
# Catch-all partition for unknown intervals, whose arbitrary values are unsafe as directory names.
OTHER_INTERVALS = "other"


def partition_sql(hashed_by: Sequence[str], n_buckets: int) -> tuple[str, str]:
    """Return SQL for a row's interval and bucket. The interval is used only if it is hashed."""
    interval_sql = f"'{OTHER_INTERVALS}'"
    if "bar_interval" in hashed_by:
        interval_sql = (
            f"IF(bar_interval IN {tuple(INTERVALS)}, bar_interval, {interval_sql})"
        )
    if not hashed_by or n_buckets == 1:
        return interval_sql, "0"
    # Use the same hash as Spark's shuffle, so a task that computed whole series writes few files.
    return interval_sql, f"pmod(hash({', '.join(hashed_by)}), {n_buckets})"


@dataclass(frozen=True)
class KeySet:
    """Rows with distinct keys and their statistics, computed in one job. Build it with :meth:`of`.

    Attributes:
        rows: The materialized rows.
        on: The join key columns.
        hashed_by: The key columns that determine a row's partition.
        count: An upper bound on the row count.
        totals: The results of any additional aggregates requested.
        buckets: Per interval, a bitmap of which of the ``MAX_BUCKETS`` buckets contain a key.
        n_leading_values: The approximate distinct count of the first key column.
        leading_span: That column's minimum and maximum, if it contains any strings.
    """

    rows: DataFrame
    on: list[str]
    hashed_by: tuple[str, ...]
    count: int
    totals: dict[str, Any]
    buckets: dict[str, np.ndarray]
    n_leading_values: int
    leading_span: tuple[str, str] | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        on: Sequence[str],
        hashed_by: Sequence[str] | None = None,
        **aggregates: str,
    ) -> "KeySet":
        """Build a key set with extra SQL ``aggregates``. By default, all key columns are hashed."""
        hashed_by = tuple(on if hashed_by is None else hashed_by)
        interval_sql, bucket_sql = partition_sql(hashed_by, MAX_BUCKETS)
        intervals = [
            *(INTERVALS if "bar_interval" in hashed_by else []),
            OTHER_INTERVALS,
        ]
        bitmaps = {
            name: f"bitmap_construct_agg(IF({interval_sql} = '{name}', {bucket_sql}, NULL))"
            for name in intervals
        }
        string_key = (
            on[0] if dict(rows.dtypes).get(on[0]) == "string" else "string(NULL)"
        )
        leading_stats = {
            "_leading": f"approx_count_distinct({on[0]}, 0.1)",
            "_least": f"min({string_key})",
            "_greatest": f"max({string_key})",
        }
        materialized, metrics = materialize_with_metrics(
            rows, _count="count(*)", **leading_stats, **bitmaps, **aggregates
        )
        buckets = {
            name: np.unpackbits(
                np.frombuffer(metrics.pop(name), np.uint8), bitorder="little"
            )
            for name in intervals
        }
        count = metrics.pop("_count")
        n_leading_values = metrics.pop("_leading")
        bounds = metrics.pop("_least"), metrics.pop("_greatest")
        span = None if None in bounds else bounds
        return cls(
            materialized,
            list(on),
            hashed_by,
            count,
            metrics,
            buckets,
            n_leading_values,
            span,
        )

    def where(self, condition: str) -> "KeySet":
        """Filter the keys, reusing the original statistics as conservative bounds."""
        return replace(self, rows=self.rows.where(condition))

    def touches(self, interval: str, bucket: int, n_buckets: int) -> bool:
        """Return whether a partition may contain rows with these keys."""
        return bool(self.buckets[interval][bucket::n_buckets].any())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the key set is small enough to broadcast."""
        return self.count <= broadcast_rows(self.rows.sparkSession)

    @cached_property
    def prefilter(self) -> Column:
        """A predicate on the first key column and the interval that all matching rows satisfy.

        Unlike a join, it is pushed down to the scan, which skips files and row groups that cannot
        match. This also works for unpartitioned files.
        """
        return self._leading_filter() & self._interval_filter()

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Filter to matching rows without shuffling them. Large key sets allow false positives."""
        candidates = rows.where(self.prefilter)
        keys = self.rows.select(self.on)
        if self.fits_broadcast:
            return candidates.join(F.broadcast(keys), self.on, "left_semi").select(
                rows.columns
            )
        return apply_bloom_filter(candidates, keys, self.count)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Apply an ``inner`` or ``left_semi`` join, shuffling at most the rows likely to match."""
        candidates = (
            rows.where(self.prefilter) if self.fits_broadcast else self.narrow(rows)
        )
        return lookup_join(candidates, self.rows, self.on, how, self.count)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Filter to exactly the rows with these keys, for inputs with many rows per key.

        If the key set is too large to broadcast, the false positives from :meth:`narrow` are
        broadcast and anti-joined instead. Finding them shuffles only distinct keys, not rows.
        """
        if self.fits_broadcast:
            return self.narrow(rows)
        candidates = self.narrow(rows).dropna(subset=self.on)
        candidate_keys = candidates.select(self.on).distinct()
        unmatched, n_unmatched = materialize_with_count(
            candidate_keys.join(self.rows, self.on, "left_anti")
        )
        return lookup_join(
            candidates, unmatched, self.on, "left_anti", n_unmatched
        ).select(rows.columns)

    def _leading_filter(self) -> Column:
        """Build an IN predicate for a low-cardinality string key, or else a min/max range."""
        if not self.leading_span:
            return F.lit(bool(self.count))
        column, (min_value, max_value) = F.col(self.on[0]), self.leading_span
        if min_value == max_value or self.n_leading_values > 2 * MOST_FILTER_VALUES:
            return column.between(min_value, max_value)
        values = self.rows.select(column).dropna()
        distinct_values = (
            values.coalesce(1) if self.fits_broadcast else values
        ).distinct()
        in_list = [value for (value,) in distinct_values.take(MOST_FILTER_VALUES + 1)]
        is_within_limit = len(in_list) <= MOST_FILTER_VALUES
        return (
            column.isin(in_list)
            if is_within_limit
            else column.between(min_value, max_value)
        )

    def _interval_filter(self) -> Column:
        """Exclude known intervals that have no keys. Unknown intervals cannot be enumerated."""
        if "bar_interval" not in self.hashed_by or "bar_interval" not in self.on:
            return F.lit(True)
        included = [name for name in INTERVALS if self.buckets[name].any()]
        if self.buckets[OTHER_INTERVALS].any():
            excluded = [name for name in INTERVALS if name not in included]
            return ~F.col("bar_interval").isin(excluded) if excluded else F.lit(True)
        return F.col("bar_interval").isin(included)
