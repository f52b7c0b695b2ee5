"""As-of and range joins on ``ts``.

An equi-join followed by a time filter produces a cross product per key, which is quadratic for
hot keys. These operators instead union both sides and scan each key's events once in time order,
so the cost is that of sorting the two inputs.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.columns import with_binary_search
from candlemill.operators.blocks import Blocks, remaining_min, running_max, running_sum
from candlemill.operators.keys import KeySet
from candlemill.operators.skew import get_block_rows, broadcast_rows

# Sort order for events with the same timestamp.
_BEFORE, _ROW, _AFTER = -1, 0, 1


def asof_join(
    left: DataFrame, right: DataFrame, keys: list[str], before: Column, output_col: str
) -> DataFrame:
    """Join each left row to the latest right row for its key where ``ts < before``.

    The match is returned in the struct column ``output_col``, which is null for unmatched rows.
    ``right`` must be unique by key and ``ts``.
    """
    match_cols = [
        "ts",
        *(column for column in right.columns if column not in [*keys, "ts"]),
    ]
    left_events_df = left.withColumns(
        {"_at": before, "_side": F.lit(_BEFORE), "_tie": F.xxhash64(*left.columns)}
    )
    right_events_df = right.select(
        *keys,
        F.col("ts").alias("_at"),
        F.lit(_ROW).alias("_side"),
        F.struct(*match_cols).alias("_offer"),
    )
    events_df = left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    blocks = Blocks.plan(events_df, keys, ["_at", "_side", "_tie"])
    matched_df = blocks.accumulate(
        blocks.assign(events_df), **{output_col: running_max(F.col("_offer"))}
    )
    return matched_df.where(f"_side = {_BEFORE}").select(*left.columns, output_col)


def is_between(earliest: str | None, latest: str | None) -> Column:
    """Build a pushdown predicate for ``ts`` between two timestamp strings, inclusive."""
    return F.col("ts").between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in (earliest, latest))
    )


class RangeSet(NamedTuple):
    """Statistics for (``start_ts``, ``end_ts``) ranges, also valid as bounds for any subset.

    Attributes:
        spans: Minimum start (``_from``) and maximum end (``_to``) per key.
        n_ranges: Total number of ranges.
        most_per_key: Maximum number of ranges for any one key.
        earliest: Overall minimum start timestamp, as a string.
        latest: Overall maximum end timestamp, as a string.
    """

    spans: KeySet
    n_ranges: int
    most_per_key: int
    earliest: str | None
    latest: str | None

    @classmethod
    def of(cls, ranges: DataFrame, keys: list[str]) -> "RangeSet":
        """Compute per-key and overall statistics for the ranges."""
        agg_exprs = (
            "count(*) AS _ranges",
            "min(start_ts) AS _from",
            "max(end_ts) AS _to",
        )
        spans = KeySet.of(
            ranges.groupBy(*keys).agg(*map(F.expr, agg_exprs)),
            keys,
            n_ranges="coalesce(sum(_ranges), 0)",
            most_per_key="coalesce(max(_ranges), 0)",
            earliest="string(min(_from))",
            latest="string(max(_to))",
        )
        return cls(spans, **spans.totals)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter rows by the range bounds without a shuffle. False positives may remain.

        The overall bounds are pushed down to the scan. Per-key bounds are also applied if there
        are few enough keys to broadcast.
        """
        prefiltered_df = self.filter_at_scan(df)
        if not self.spans.fits_broadcast:
            return self.spans.narrow(prefiltered_df)
        return (
            self.spans.join(prefiltered_df)
            .where("ts BETWEEN _from AND _to")
            .select(df.columns)
        )

    def filter_at_scan(self, df: DataFrame) -> DataFrame:
        """Apply only the pushdown filters of :meth:`narrow`, which need no join."""
        scan_filter = self.spans.prefilter & is_between(self.earliest, self.latest)
        return df.where(scan_filter).dropna(subset=self.spans.on)


def range_stats(
    ranges: DataFrame, df: DataFrame, keys: list[str], superset: RangeSet | None = None
) -> DataFrame:
    """Add ``n_rows``, ``first_ts`` and ``last_ts`` for the rows within each inclusive range.

    ``ranges`` must contain distinct rows with the keys, ``start_ts`` and ``end_ts``. Each count is
    the cumulative row count at the range's end minus the count before its start. If the ranges
    are few enough to broadcast, both overall and per key, rows between adjacent bounds are
    pre-aggregated before the shuffle. Range statistics are computed for this check unless those
    of a ``superset`` are provided.
    """
    range_struct = F.struct(*ranges.columns)
    bounds_df = ranges.select(
        *keys,
        range_struct.alias("_range"),
        F.xxhash64(range_struct).alias("_tie"),
        _range_bounds(),
    )
    timestamps_df = df.select(*keys, "ts")
    range_set = superset or RangeSet.of(ranges, keys)
    spark = df.sparkSession
    can_preaggregate = range_set.n_ranges <= broadcast_rows(
        spark
    ) and range_set.most_per_key <= get_block_rows(spark)
    if can_preaggregate:
        segments_df = _count_rows_by_segment(timestamps_df, ranges, range_set)
    else:
        segments_df = range_set.narrow(timestamps_df).selectExpr(
            "*", "ts AS _until", "1L AS _rows"
        )
    segments_df = segments_df.withColumn("_side", F.lit(_ROW))
    events_df = bounds_df.unionByName(segments_df, allowMissingColumns=True)

    # Pre-aggregated segments alternate with each key's few bounds, so no skew handling is needed.
    order_by = ["ts", "_side", "_tie"]
    blocks = (
        Blocks(keys, order_by)
        if can_preaggregate
        else Blocks.plan(events_df, keys, order_by)
    )
    cumulative_df = blocks.accumulate(
        blocks.assign(events_df),
        _seen=running_sum(F.expr("coalesce(_rows, 0)")),
        _previous=running_max(F.col("_until")),
        _next=remaining_min(F.expr(f"IF(_side = {_ROW}, ts, NULL)")),
    )
    n_rows = F.expr("greatest(sum(_side * _seen), 0)")
    return (
        cumulative_df.where(f"_side != {_ROW}")
        .groupBy(*keys, "_range")
        .agg(
            n_rows.alias("n_rows"),
            F.when(n_rows > 0, F.min("_next")).alias("first_ts"),
            F.when(n_rows > 0, F.max("_previous")).alias("last_ts"),
        )
        .select("_range.*", "n_rows", "first_ts", "last_ts")
    )


def rows_in_ranges(
    df: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    row_number_col: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Filter to rows within at least one inclusive range for their key, without duplicating them.

    A row matches when more ranges have started than ended. If ``row_number_col`` is set, that
    column holds a 1-based row number per key in time order. Passing ``count``, the combined row
    count of ``df`` and ``ranges``, lets small inputs skip hot key detection.
    """
    deltas_df = (
        ranges.where("start_ts <= end_ts")
        .select(*keys, _range_bounds())
        .groupBy(*keys, "ts", "_side")
        .agg((-F.sum("_side")).alias("_change"))
    )
    events_df = df.withColumns({"_side": F.lit(_ROW), "_change": F.lit(0)}).unionByName(
        deltas_df, allowMissingColumns=True
    )
    order_by = ["ts", "_side"]
    fits_one_block = count is not None and count <= get_block_rows(df.sparkSession)
    blocks = (
        Blocks(keys, order_by)
        if fits_one_block
        else Blocks.plan(events_df, keys, order_by)
    )
    matched_df = blocks.accumulate(
        blocks.assign(events_df), _open=running_sum(F.col("_change"))
    ).where(f"_side = {_ROW} AND _open > 0")
    if row_number_col is None:
        return matched_df.select(df.columns)
    numbered_df = blocks.accumulate(
        matched_df, **{row_number_col: running_sum(F.lit(1))}
    )
    return numbered_df.select(*df.columns, row_number_col)


def _range_bounds() -> Column:
    """Unpivot a range into start and end events that sort around rows with the same ``ts``."""
    return F.expr(f"stack(2, start_ts, {_BEFORE}, end_ts, {_AFTER}) AS (ts, _side)")


def _count_rows_by_segment(
    df: DataFrame, ranges: DataFrame, range_set: RangeSet
) -> DataFrame:
    """Aggregate rows between adjacent bounds into ``ts`` (min), ``_until`` (max) and ``_rows``."""
    keys = range_set.spans.on
    bounds_expr = "explode(array(start_ts, end_ts + INTERVAL 1 MICROSECOND)) AS _edge"
    bounds_df = (
        ranges.selectExpr(*keys, bounds_expr)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("_edge")).alias("_edges"))
    )
    binned_df = with_binary_search(
        range_set.filter_at_scan(df).join(F.broadcast(bounds_df), keys),
        "_stretch",
        lambda index: F.get("_edges", index) <= F.col("ts"),
        2 * range_set.most_per_key,
    )
    segments_df = binned_df.groupBy(*keys, "_stretch").agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("_until"),
        F.count("*").alias("_rows"),
    )
    return segments_df.drop("_stretch")
