"""Metrics for how well factors predict the next bar's return."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.compute import explode_values, to_wide, clean_factor_values
from candlemill.functions.numbers import correlation, price_return, has_multiple_values
from candlemill.intervals import DAILY
from candlemill.operators.batches import group_opens, rank_spans, to_columns
from candlemill.operators.blocks import with_neighbours
from candlemill.operators.ranking import mean_rank
from candlemill.operators.skew import GroupSizes, HotGroups, find_hot_groups
from candlemill.research.sections import SECTION, TIME, across_tickers, rank_in_sections
from candlemill.schemas import BAR_KEY, SERIES_KEY

TRADING_DAYS = 252
# Cross-sections with fewer tickers are too small to evaluate a factor.
MIN_TICKERS = 5

IS_DAILY = f"bar_interval = '{DAILY}'"


def compute_next_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's ``next_ts`` and, if both closes are valid prices, its ``next_return``."""
    closes = bars.select(*BAR_KEY, "close")
    paired = with_neighbours(
        closes, SERIES_KEY, ["ts"], next_ts=("ts", 1), next_close=("close", 1)
    )
    next_return = price_return(F.col("close"), F.col("next_close"))
    return paired.select(*BAR_KEY, "next_ts", next_return.alias("next_return"))


def get_known_next_returns(bars: DataFrame) -> DataFrame:
    """Return the key and ``next_return`` of each bar whose next return is not null."""
    return compute_next_returns(bars).where("next_return IS NOT NULL").drop("next_ts")


def build_factor_matrix(
    factor_values: DataFrame, bars: DataFrame, factor_names: Sequence[str]
) -> DataFrame:
    """Pivot the given factors to columns and join next returns, for daily bars with any value."""
    wide_values = to_wide(factor_values.where(IS_DAILY), factor_names)
    return wide_values.join(compute_next_returns(bars.where(IS_DAILY)), BAR_KEY)


def compute_information_coefficients(
    factor_values: DataFrame, bars: DataFrame
) -> DataFrame:
    """Compute the mean and standard deviation of the next-bar rank IC per factor and interval."""
    hot_groups = find_hot_groups(factor_values, SECTION)
    pairs = _join_next_returns(factor_values, bars)
    for value_col, rank_col in (
        ("factor_value", "value_rank"),
        ("next_return", "return_rank"),
    ):
        pairs = rank_in_sections(pairs, value_col, hot_groups).select(
            *pairs.columns, mean_rank().alias(rank_col)
        )
    period_ics = pairs.groupBy(*SECTION).agg(
        F.count("*").alias("n_tickers"),
        correlation("value_rank", "return_rank").alias("ic"),
    )
    return (
        period_ics.where(f"n_tickers >= {MIN_TICKERS} AND ic IS NOT NULL")
        .groupBy("factor_name", "bar_interval")
        .agg(
            F.count("*").alias("n_periods"),
            F.avg("ic").alias("mean_ic"),
            F.stddev_samp("ic").alias("std_ic"),
        )
    )


def compute_long_short_spreads(
    pairs: DataFrame, hot_groups: HotGroups | None
) -> DataFrame:
    """Compute the above-median minus below-median mean ``next_return`` per cross-section.

    Factor values are split at the median by rank, so no cross-section has to be collected.
    """
    ranked = rank_in_sections(pairs, "factor_value", hot_groups).where(
        f"n_tickers >= {MIN_TICKERS}"
    )
    spread = F.expr(
        "avg(next_return) FILTER (WHERE first_rank > (n_tickers + 1) DIV 2)"
        " - avg(next_return) FILTER (WHERE last_rank <= n_tickers DIV 2) AS spread"
    )
    return ranked.groupBy(*SECTION).agg(spread).where("spread IS NOT NULL")


def compute_spreads_from_arrays(
    factor_arrays: DataFrame,
    factor_names: list[str],
    next_returns: DataFrame,
    group_sizes: GroupSizes,
) -> DataFrame:
    """Like :func:`compute_long_short_spreads`, for factors stored in a per-bar ``values`` array.

    The arrays are matched with the output of :func:`get_known_next_returns` in a single shuffle,
    without exploding to one row per value. ``group_sizes`` is the bar count per timestamp.
    """

    def compute_skewed_spreads(df: DataFrame) -> DataFrame:
        values = explode_values(df.drop("next_return"), factor_names)
        returns = df.where("next_return IS NOT NULL").drop("values")
        pairs = clean_factor_values(values).join(returns, BAR_KEY)
        return compute_long_short_spreads(pairs, find_hot_groups(values, SECTION))

    padded_returns = next_returns.withColumn("values", F.array().cast("array<double>"))
    combined = factor_arrays.unionByName(
        padded_returns, allowMissingColumns=True
    ).dropna(subset=BAR_KEY)
    schema = combined.selectExpr(*TIME, "'' AS factor_name", "0D AS spread").schema
    return across_tickers(
        combined,
        len(factor_names),
        group_sizes,
        schema,
        lambda batch: _compute_batch_spreads(batch, factor_names),
        compute_skewed_spreads,
    )


def _compute_batch_spreads(
    batch: pa.RecordBatch, factor_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute spreads from rows that each hold either a bar's factor values or its next return.

    Duplicate factor values for a bar are resolved by taking the maximum.
    """
    has_return = batch["next_return"].is_valid().to_numpy(zero_copy_only=False)
    if not has_return.any():
        return
    bar_ids = group_opens(batch, BAR_KEY).cumsum() - 1
    value_bar_ids = bar_ids[~has_return]
    return_bar_ids = bar_ids[has_return]
    return_rows = batch.select([*TIME, "next_return"]).filter(has_return)
    is_group_start = group_opens(return_rows, TIME)
    returns = return_rows["next_return"].to_numpy()
    group_starts = np.flatnonzero(is_group_start)
    times = return_rows.select(TIME).filter(is_group_start)
    for name, column in zip(
        factor_names, to_columns(batch["values"], len(factor_names)), strict=True
    ):
        values = np.full(bar_ids[-1] + 1, np.nan)
        np.fmax.at(values, value_bar_ids, column)
        first_rank, last_rank, size = rank_spans(is_group_start, values[return_bar_ids])
        leg_masks = np.array([first_rank > (size + 1) // 2, last_rank <= size // 2]) & (
            size >= MIN_TICKERS
        )
        counts = np.add.reduceat(leg_masks, group_starts, axis=1)
        with np.errstate(all="ignore"):
            long_mean, short_mean = (
                np.add.reduceat(np.where(leg_masks, returns, 0), group_starts, axis=1)
                / counts
            )
            spread = long_mean - short_mean
        section_keys = times.append_column("factor_name", pa.repeat(name, len(times)))
        yield section_keys.append_column("spread", pa.array(spread)).filter(
            counts.all(axis=0)
        )


def sharpe_ratio(spread: Column) -> Column:
    """Aggregate daily spreads into an annualised Sharpe ratio, or null if they do not vary."""
    ratio = F.try_divide(F.avg(spread), F.stddev_samp(spread))
    return F.when(has_multiple_values(spread), ratio * math.sqrt(TRADING_DAYS))


def compute_daily_spreads(factor_values: DataFrame, bars: DataFrame) -> DataFrame:
    """Run :func:`compute_long_short_spreads` for all stored factors on daily bars."""
    daily_values = factor_values.where(IS_DAILY)
    pairs = _join_next_returns(daily_values, bars.where(IS_DAILY))
    return compute_long_short_spreads(pairs, find_hot_groups(daily_values, SECTION))


def compute_long_short_sharpe(factor_values: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute ``n_periods`` and ``sharpe`` for each stored factor that has daily spreads."""
    return compute_sharpe_by_factor(compute_daily_spreads(factor_values, bars))


def compute_sharpe_by_factor(spreads: DataFrame) -> DataFrame:
    """Aggregate each factor's daily spreads into a count (``n_periods``) and a ``sharpe`` ratio."""
    return spreads.groupBy("factor_name").agg(
        F.count("*").alias("n_periods"), sharpe_ratio(F.col("spread")).alias("sharpe")
    )


def _join_next_returns(factor_values: DataFrame, bars: DataFrame) -> DataFrame:
    return clean_factor_values(factor_values).join(
        get_known_next_returns(bars), BAR_KEY
    )
