"""Equity curves and cumulative performance metrics for each factor's long-short portfolio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.blocks import (
    Blocks,
    running_max,
    running_product,
    running_sum,
)
from candlemill.operators.skew import lookup_join
from candlemill.research.performance import (
    IS_DAILY,
    compute_daily_spreads,
    compute_next_returns,
)
from candlemill.session import materialize

# Spreads within this tolerance of zero are rounding error and count as neither a win nor a loss.
FLAT = 1e-12


def compute_track_records(
    factor_values: DataFrame, bars: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute :func:`equity_curves` for the catalog's factors from their stored daily values.

    The market return at each timestamp is the mean next return of all daily bars at that timestamp.
    """
    catalog_values = lookup_join(
        factor_values, catalog.select("factor_name"), ["factor_name"], "left_semi"
    )
    next_returns = compute_next_returns(bars.where(IS_DAILY))
    market_returns = next_returns.groupBy("ts").agg(
        F.avg("next_return").alias("market_return")
    )
    joined = compute_daily_spreads(catalog_values, bars).join(market_returns, "ts")
    return equity_curves(
        materialize(joined.select("factor_name", "ts", "spread", "market_return"))
    )


def equity_curves(period_returns: DataFrame) -> DataFrame:
    """Add cumulative metrics to each factor's ``spread`` and ``market_return`` rows per ``ts``.

    ``equity`` and ``market_equity`` compound from 1, excluding transaction costs; a loss of 100% or
    more sets ``equity`` to 0 permanently. ``drawdown`` is the fractional decline from the running
    peak, which is at least 1. ``win_rate`` includes flat periods in its denominator.
    ``profit_loss_ratio`` is the mean gain divided by the mean absolute loss, and is null until
    there is at least one win and one loss.
    """
    spread = F.col("spread")
    is_win, is_loss = spread > FLAT, spread < -FLAT
    blocks = Blocks.plan(period_returns, ["factor_name"], ["ts"])
    curves = blocks.accumulate(
        blocks.assign(period_returns),
        equity=running_product(F.greatest(1 + spread, F.lit(0.0))),
        market_equity=running_product(1 + F.col("market_return")),
        n_periods=running_sum(F.lit(1)),
        n_wins=running_sum(is_win.cast("int")),
        n_losses=running_sum(is_loss.cast("int")),
        won=running_sum(F.when(is_win, spread).otherwise(0.0)),
        lost=running_sum(F.when(is_loss, -spread).otherwise(0.0)),
    )
    curves = blocks.accumulate(
        curves, peak=running_max(F.greatest("equity", F.lit(1.0)))
    )
    curves = curves.withColumn("drawdown", F.expr("1 - equity / peak"))
    curves = blocks.accumulate(curves, max_drawdown=running_max(F.col("drawdown")))
    return curves.selectExpr(
        *period_returns.columns,
        "equity",
        "market_equity",
        "drawdown",
        "max_drawdown",
        "n_wins / n_periods AS win_rate",
        "try_divide(won * n_losses, lost * n_wins) AS profit_loss_ratio",
    )
