"""Skew-tolerant window calculations over ordered groups of any size.

A standard window processes each group in a single task, so one long series stalls the job. This
module splits hot groups into consecutive blocks that are processed in parallel:

* fixed-length lookbacks and lookaheads use overlap rows replicated across block boundaries;
* running aggregates are computed per block, then merged with the carry-over from other blocks.

Results match those of a standard window, which is used directly when there are no hot groups::

    blocks = Blocks.plan(bars, ["ticker"], ["ts"], before=1)
    rows = blocks.assign(bars).withColumn("previous", F.lag("close").over(blocks.window))
    rows = blocks.accumulate(blocks.trim(rows), peak=running_max(F.col("close")))
    result = blocks.release(rows)
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.columns import with_binary_search
from candlemill.operators.skew import (
    HotGroups,
    broadcast_join,
    find_hot_groups,
    get_shuffle_partitions,
)

# Zero-based index of a row's block within its group; null if the group is not split.
BLOCK = "_block"
# False for overlap rows, which are replicated into a block only to provide window context.
IS_OWN_ROW = "_own"

# Samples per block: enough to balance block sizes and keep the overlap overhead near 1/16.
_MIN_SAMPLES = 32
_SAMPLES_PER_COPY = 16
_FEW_WAVES = 2


@dataclass(frozen=True)
class Running:
    """A cumulative aggregate from a group's first row (last if ``backward``) to the current row."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[str, str], Column]
    backward: bool = False
    inclusive: bool = True


def running_sum(value: Column) -> Running:
    """Define a cumulative sum that includes the current row; ``value`` must not be null."""
    return Running(
        value, F.sum, lambda own, carried: F.col(own) + F.coalesce(carried, F.lit(0))
    )


def running_max(value: Column, *, inclusive: bool = True) -> Running:
    """Define a cumulative maximum of non-null values, optionally excluding the current row."""
    return Running(value, F.max, F.greatest, inclusive=inclusive)


def remaining_min(value: Column) -> Running:
    """Define a minimum of the non-null values from the current row to the end of the group."""
    return Running(value, F.min, F.least, backward=True)


def running_product(value: Column) -> Running:
    """Define a cumulative product that includes the current row."""
    return Running(value, F.product, _combine_products)


def later_product(value: Column) -> Running:
    """Define a product of the values after the current row; null if there are none."""
    return Running(value, F.product, _combine_products, backward=True, inclusive=False)


def _combine_products(own: str, carried: str) -> Column:
    return F.coalesce(F.col(own) * F.col(carried), own, carried)


@dataclass(frozen=True)
class Blocks:
    """A plan for range-partitioning ordered groups into blocks. Build it with :meth:`plan`.

    Attributes:
        keys: Grouping columns.
        order: Ascending sort columns, which must order a group's rows without ties.
        hot: The hot groups to split, if any.
        cuts: The sorted block boundaries of each split group.
        most_cuts: The maximum number of boundaries in any group.
        tasks: The number of shuffle partitions, or None to use the session default.
    """

    keys: list[str]
    order: list[str]
    hot: HotGroups | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0
    tasks: int | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: list[str],
        order: list[str],
        before: int = 0,
        after: int = 0,
    ) -> "Blocks":
        """Plan blocks for a window frame of ``before`` preceding and ``after`` following rows."""
        return cls.cut(rows, keys, order, find_hot_groups(rows, keys), before, after)

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        keys: list[str],
        order: list[str],
        hot_groups: HotGroups | None,
        before: int = 0,
        after: int = 0,
    ) -> "Blocks":
        """Like :meth:`plan`, but with precomputed hot groups.

        Every n-th row of a hash sample becomes a boundary, so blocks follow the data
        distribution. The sample is a subset of the data, so ``before`` sampled rows span at least
        that many input rows. A large overlap needs a dense sample, which is then sorted per
        block. The boundaries are collected eagerly so they stay the same across task retries.
        """
        if hot_groups is None:
            return cls(keys, order)
        overlap = max(before, after)
        hot_groups = replace(
            hot_groups, piece_rows=max(hot_groups.piece_rows, 2 * overlap)
        )
        samples_per_block = min(
            hot_groups.piece_rows, max(_MIN_SAMPLES, _SAMPLES_PER_COPY * overlap)
        )
        is_sampled = (
            F.pmod(F.xxhash64(*keys, *order), F.lit(hot_groups.piece_rows))
            < samples_per_block
        )
        sample = broadcast_join(
            rows.where(hot_groups.prefilter & is_sampled),
            hot_groups.table,
            keys,
            "left_semi",
        )
        if samples_per_block > _MIN_SAMPLES:
            base_blocks = cls.cut(rows, keys, order, hot_groups)
            if not base_blocks.is_split:
                return base_blocks
            boundary_rows = base_blocks._with_context(sample, before, after)
        else:
            window = Window.partitionBy(*keys).orderBy(*order)
            sort_key = F.struct(*order)
            boundary_rows = sample.select(
                *keys,
                (F.row_number().over(window) - 1).alias("_index"),
                sort_key.alias("start"),
                F.lag(sort_key, before).over(window).alias("context_start"),
                F.lead(sort_key, after).over(window).alias("context_end"),
            ).where(f"_index > 0 AND _index % {samples_per_block} = 0")
        boundary = F.struct("start", "context_start", "context_end")
        boundaries = boundary_rows.groupBy(*keys).agg(
            F.sort_array(F.collect_list(boundary)).alias("_cuts")
        )
        collected = boundaries.toArrow()
        if not collected.num_rows:
            return cls(keys, order)
        return cls(
            keys,
            order,
            hot_groups,
            cuts=rows.sparkSession.createDataFrame(collected, boundaries.schema),
            most_cuts=pc.max(pc.list_value_length(collected["_cuts"])).as_py(),
        )

    def _with_context(self, sample: DataFrame, before: int, after: int) -> DataFrame:
        """Return boundaries with overlap ranges, dropping any whose adjacent blocks are too small."""
        sort_key = F.struct(*self.order)
        row_number = F.row_number().over(self.window)
        rows_to_end = (
            F.count("*").over(Window.partitionBy(*self.block_keys)) - row_number
        )
        block_bounds = (
            self.assign(sample)
            .withColumns({"_from_start": row_number - 1, "_to_end": rows_to_end})
            .groupBy(*self.block_keys)
            .agg(
                F.min(sort_key).alias("start"),
                F.min(F.when(F.col("_from_start") == after, sort_key)).alias(
                    "context_end"
                ),
                F.min(F.when(F.col("_to_end") == max(before - 1, 0), sort_key)).alias(
                    "_tail"
                ),
            )
        )
        previous_tail = F.lag("_tail").over(
            Window.partitionBy(*self.keys).orderBy(BLOCK)
        )
        return block_bounds.withColumn("context_start", previous_tail).where(
            "context_start IS NOT NULL AND context_end IS NOT NULL"
        )

    @property
    def is_split(self) -> bool:
        """Whether any group has more than one block."""
        return self.cuts is not None

    @property
    def block_keys(self) -> list[str]:
        """Columns that identify a block."""
        return [*self.keys, BLOCK] if self.is_split else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one block."""
        return Window.partitionBy(*self.block_keys).orderBy(*self.order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its block and replicate overlap rows into adjacent blocks."""
        if not self.is_split:
            return rows
        sort_key = F.struct(*self.order)
        block = F.col(BLOCK)
        assigned = with_binary_search(
            broadcast_join(rows, self.cuts, self.keys),
            BLOCK,
            lambda index: F.get("_cuts", index)["start"] <= sort_key,
            self.most_cuts,
        )
        context_end = F.get("_cuts", block - 1)["context_end"]
        overlaps_previous = (block > 0) & (
            context_end.isNull() | (sort_key < context_end)
        )
        overlaps_next = sort_key >= F.get("_cuts", block)["context_start"]
        target_blocks = F.sequence(
            F.when(overlaps_previous, block - 1).otherwise(block),
            F.when(overlaps_next, block + 1).otherwise(block),
        )
        is_unsplit = F.isnull("_cuts")
        replicated = assigned.select(
            *rows.columns,
            BLOCK,
            F.explode_outer(F.when(~is_unsplit, target_blocks)).alias("_home"),
        )
        return replicated.selectExpr(
            *(f"`{name}`" for name in rows.columns),
            f"_home AS {BLOCK}",
            f"(_home = {BLOCK}) IS NOT FALSE AS {IS_OWN_ROW}",
        )

    def in_tasks(self, n_tasks: int | None) -> "Blocks":
        """Return a copy of this plan that shuffles to ``n_tasks`` partitions."""
        return replace(self, tasks=n_tasks)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition assigned rows so that each block is in a single partition."""
        if self.tasks:
            return rows.repartition(self.tasks, *self.block_keys)
        return rows.repartition(*self.block_keys)

    def on_all_cores(self, rows: DataFrame) -> DataFrame:
        """Repartition assigned rows for windows that are compute-heavy relative to data size.

        Adaptive query execution coalesces partitions by size, which would leave cores idle.
        Coalescing is still allowed if the session has many more shuffle partitions than cores.
        """
        if self.tasks:
            return self.gather(rows)
        spark = rows.sparkSession
        n_partitions = get_shuffle_partitions(spark)
        if n_partitions > _FEW_WAVES * spark.sparkContext.defaultParallelism:
            return rows
        return rows.repartition(n_partitions, *self.block_keys)

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Make each block of assigned rows contiguous and sorted, for per-partition processing.

        :attr:`window` produces the same layout, so this adds no shuffle or sort after one.
        """
        return self.gather(rows).sortWithinPartitions(*self.block_keys, *self.order)

    def trim(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows once the lookbacks and lookaheads are computed."""
        return rows.where(IS_OWN_ROW) if self.is_split else rows

    def release(self, rows: DataFrame) -> DataFrame:
        """Drop the overlap rows and the internal block columns."""
        return self.trim(rows).drop(BLOCK, IS_OWN_ROW) if self.is_split else rows

    def split_rows(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows of split groups, the only ones needed to merge across blocks."""
        return rows.where(self.hot.prefilter & F.isnotnull(BLOCK))

    def accumulate(self, rows: DataFrame, **columns: Running) -> DataFrame:
        """Add group-level running aggregates to assigned, trimmed rows."""

        def build_window(
            keys: list[str], order: list[str], backward: bool, end: int
        ) -> WindowSpec:
            direction = F.desc if backward else F.asc
            window = Window.partitionBy(*keys).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, end)

        block_results = rows.withColumns(
            {
                name: spec.aggregate(spec.value).over(
                    build_window(
                        self.block_keys,
                        self.order,
                        spec.backward,
                        0 if spec.inclusive else -1,
                    )
                )
                for name, spec in columns.items()
            }
        )
        if not self.is_split:
            return block_results
        carry_columns = {name: f"_carried_{name}" for name in columns}
        block_totals = (
            self.split_rows(rows)
            .groupBy(*self.block_keys)
            .agg(
                *(
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in columns.items()
                )
            )
        )
        carry_overs = block_totals.select(
            *self.block_keys,
            *(
                spec.aggregate(name)
                .over(build_window(self.keys, [BLOCK], spec.backward, -1))
                .alias(carry_columns[name])
                for name, spec in columns.items()
            ),
        )
        return (
            broadcast_join(block_results, carry_overs, self.block_keys)
            .withColumns(
                {
                    name: spec.merge(name, carry_columns[name])
                    for name, spec in columns.items()
                }
            )
            .drop(*carry_columns.values())
        )

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to assigned, trimmed rows."""
        window = Window.partitionBy(*self.block_keys)
        block_results = rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )
        if not self.is_split:
            return block_results
        totals_struct = F.struct(*(agg.alias(name) for name, agg in aggregates.items()))
        totals = (
            self.split_rows(rows).groupBy(*self.keys).agg(totals_struct.alias("_total"))
        )
        resolved = {
            name: F.expr(f"nvl2(_total, _total.{name}, {name})") for name in aggregates
        }
        return (
            broadcast_join(block_results, totals, self.keys)
            .withColumns(resolved)
            .drop("_total")
        )


def with_neighbours(
    rows: DataFrame, keys: list[str], order: list[str], **columns: tuple[str, int]
) -> DataFrame:
    """Add lag and lead columns within each ordered group.

    Each new column is given as (source column, offset): -1 is the previous row, 1 the next.
    """
    offsets = [0, *(offset for _, offset in columns.values())]
    blocks = Blocks.plan(rows, keys, order, before=-min(offsets), after=max(offsets))
    window = blocks.window
    shifted = {
        name: F.lead(source, offset).over(window)
        for name, (source, offset) in columns.items()
    }
    return blocks.release(blocks.assign(rows).withColumns(shifted))


def with_group_totals(
    rows: DataFrame, keys: list[str], split_by: list[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row; ``split_by`` identifies rows within a group."""
    blocks = Blocks.plan(rows, keys, split_by)
    return blocks.release(blocks.with_totals(blocks.assign(rows), **aggregates))
