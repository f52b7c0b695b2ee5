"""Screens and signals derived from the built-in factors."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.factors.builtin import BUILTIN_NAMES, IS_BUILTIN
from candlemill.factors.compute import (
    compute_indicators_in_blocks,
    clean_factor_values,
    compute_wide_factors,
)
from candlemill.factors.indicators import (
    Macd,
    MovingAverages,
    RelativeStrength,
    RelativeVolume,
)
from candlemill.functions.numbers import finite_or_null
from candlemill.functions.times import day_start
from candlemill.intervals import DAILY, INTRADAY
from candlemill.operators.blocks import running_max
from candlemill.operators.timeline import asof_join, range_stats
from candlemill.schemas import BAR_KEY, FACTOR_COLUMNS, SERIES_KEY
from candlemill.session import materialize


def find_macd_crossovers(bars: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Return the bars where MACD crosses its signal line, with their RSI and relative volume.

    Histogram values within ``tolerance`` of zero are ignored, so flat periods trigger no signal.
    """
    factors, blocks = compute_indicators_in_blocks(
        bars, [RelativeStrength(), RelativeVolume(), Macd()]
    )
    context_columns = ["rsi_14", "volume_ratio_20"]
    directions = factors.where(F.abs("macd_hist") > tolerance).select(
        *blocks.block_keys,
        "ts",
        F.expr("IF(macd_hist > 0, 'bullish', 'bearish') AS direction"),
        *context_columns,
    )
    if blocks.is_split:
        directions = materialize(directions)
    previous = running_max(F.struct("ts", "direction"), inclusive=False)
    return (
        blocks.accumulate(directions, previous=previous)
        .where("direction != previous.direction")
        .select(*BAR_KEY, "direction", *context_columns)
    )


def with_daily_trend(bars: DataFrame, period: int = 20) -> DataFrame:
    """As-of join each intraday bar to the latest daily moving average before its day began."""
    interval = F.col("bar_interval")
    trend = compute_wide_factors(
        bars.where(interval == DAILY), [MovingAverages((period,))]
    )
    intraday = bars.where(interval.isin(INTRADAY)).select(*BAR_KEY, "close")
    aligned = asof_join(
        intraday, trend.drop("bar_interval"), ["ticker"], day_start("ts"), "daily"
    )
    daily_sma = F.col(f"daily.sma_{period}")
    return aligned.select(
        *BAR_KEY,
        F.col("daily.ts").alias("daily_ts"),
        daily_sma.alias(f"daily_sma_{period}"),
        F.try_divide(finite_or_null("close"), finite_or_null(daily_sma)).alias(
            "close_to_trend"
        ),
    )


def get_latest_factor_values(bars: DataFrame, factor_values: DataFrame) -> DataFrame:
    """Return the latest value per series and factor, with the number of bars since that value.

    Built-in factors are recomputed, so stale stored rows with the same names are never returned.
    """
    latest_exprs = []
    for name in BUILTIN_NAMES:
        ts_if_finite = f"IF(abs({name}) < double('inf'), ts, NULL)"
        latest_exprs.append(
            f"named_struct('factor_name', '{name}', 'ts', max({ts_if_finite}),"
            f" 'factor_value', max_by({name}, {ts_if_finite}))"
        )
    builtin = (
        compute_wide_factors(bars)
        .groupBy(*SERIES_KEY)
        .agg(F.expr(f"array({', '.join(latest_exprs)}) AS newest"))
        .select(*SERIES_KEY, F.inline("newest"))
        .where("ts IS NOT NULL")
    )
    custom = (
        clean_factor_values(factor_values.where(f"NOT {IS_BUILTIN}"))
        .groupBy(*SERIES_KEY, "factor_name")
        .agg(
            F.max("ts").alias("ts"),
            F.max_by("factor_value", "ts").alias("factor_value"),
        )
    )
    latest = materialize(builtin.unionByName(custom).select(FACTOR_COLUMNS))
    staleness_ranges = latest.selectExpr(
        "*",
        "ts + INTERVAL 1 MICROSECOND AS start_ts",
        f"TIMESTAMP_NTZ '{datetime.max}' AS end_ts",
    )
    return range_stats(staleness_ranges, bars, SERIES_KEY).selectExpr(
        *FACTOR_COLUMNS, "n_rows AS bars_behind"
    )
