"""Technical indicators with configurable periods.

Lookback windows are row-based, not time-based. A bar with a null price still counts toward the
window, and an n-bar aggregate requires all n values.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.factors.macd import MacdMeans, macd_lines
from candlemill.operators.recurrence import Recurrence, RunningTotal

Steps = list[dict[str, Column]]

_CHUNK_BARS = 5
_TRUE_RANGE = "greatest(high - low, abs(high - _close_1), abs(low - _close_1))"
_TYPICAL_PRICE = "(high + low + close) / 3"


class Lookback:
    """Builder for window expressions over the current and preceding bars of a series.

    Attributes:
        looked_back: Sum of all requested lookbacks, an upper bound however they are nested.
    """

    def __init__(self, window: WindowSpec):
        self._window = window
        self.looked_back = 0

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value from ``offset`` bars earlier."""
        return F.lag(value, self._back(offset)).over(self._window)

    def trailing(self, aggregate: Column, period: int) -> Column:
        """Aggregate over a trailing window of up to ``period`` bars, including the current bar."""
        return aggregate.over(self._window.rowsBetween(-self._back(period - 1), 0))

    def _back(self, offset: int) -> int:
        if offset < 0:
            raise ValueError("A factor can't look ahead.")
        self.looked_back += offset
        return offset

    def rolling(self, agg_func: Callable, value: Column | str, period: int) -> Column:
        """Aggregate the last ``period`` values, returning null if any is missing."""
        is_complete = self.trailing(F.count(value), period) == period
        return F.when(is_complete, self.trailing(agg_func(value), period))

    def means(self, column: str, *periods: int) -> Steps:
        """Return steps that add ``_<column>_mean_<n>``, equal to an n-bar :meth:`rolling` mean.

        Spark recomputes a sliding window frame for every row. Computing partial sums over short
        chunks and then combining them reads far fewer values.
        """
        chunk_column = f"_{column}_chunk"

        def rolling_mean(period: int) -> Column:
            chunked_bars = period - period % _CHUNK_BARS
            chunks = (
                self.lag(chunk_column, offset)
                for offset in range(0, chunked_bars, _CHUNK_BARS)
            )
            remainder = (
                self.lag(column, offset) for offset in range(chunked_bars, period)
            )
            return reduce(add, [*chunks, *remainder], F.lit(0.0)) / period

        chunk_sum = reduce(
            add, (self.lag(column, offset) for offset in range(_CHUNK_BARS)), F.lit(0.0)
        )
        return [
            {chunk_column: chunk_sum},
            {f"_{column}_mean_{n}": rolling_mean(n) for n in periods},
        ]


def merge_steps(*step_lists: Steps) -> Steps:
    """Merge step lists by position, so a column shared within a step is computed once."""
    return [
        {name: value for step in steps for name, value in step.items()}
        for steps in zip_longest(*step_lists, fillvalue={})
    ]


class Indicator(ABC):
    """Base class for one or more factors that are computed together.

    Attributes:
        reach: Maximum lookback of the steps, in bars. Long series are processed in
            blocks that overlap by this many bars.
        recurrence: Optional stateful computation over a series' full history. All indicators'
            recurrences run together, after the steps.
    """

    reach: int
    recurrence: Recurrence | None = None

    @abstractmethod
    def steps(self, lookback: Lookback) -> Steps:
        """Return the columns to add per step; each step can use bar columns and earlier steps.

        Columns prefixed with an underscore are temporary. The n-th steps of all
        indicators share one pass over the series.
        """

    def finish(self) -> dict[str, Column]:
        """Return the columns derived from the recurrence state."""
        return {}


def _simple_return(lagged_close: Column | str) -> Column:
    return F.try_divide("close", lagged_close) - 1


@dataclass(frozen=True)
class Returns(Indicator):
    """Simple and logarithmic one-bar returns, multi-bar returns, momentum and rate of change."""

    periods: tuple[int, ...] = (5, 10, 20)
    momentum: int = 10

    @property
    def reach(self) -> int:
        return max(1, self.momentum, *self.periods)

    def steps(self, lookback: Lookback) -> Steps:
        lagged_close = F.col(f"_close_{self.momentum}")
        return [
            {
                f"_close_{n}": lookback.lag("close", n)
                for n in (1, self.momentum, *self.periods)
            },
            {
                "return_1": _simple_return("_close_1"),
                "log_return_1": F.ln(F.try_divide("close", "_close_1")),
                **{
                    f"rolling_return_{n}": _simple_return(f"_close_{n}")
                    for n in self.periods
                },
                f"momentum_{self.momentum}": F.col("close") - lagged_close,
                f"roc_{self.momentum}": 100 * _simple_return(lagged_close),
            },
        ]


@dataclass(frozen=True)
class Volatility(Indicator):
    """Rolling sample standard deviation of one-bar returns, not annualised."""

    periods: tuple[int, ...] = (5, 10, 20)

    @property
    def reach(self) -> int:
        return max(self.periods)

    def steps(self, lookback: Lookback) -> Steps:
        return [
            {"_return": _simple_return(lookback.lag("close"))},
            {
                f"volatility_{n}": lookback.rolling(F.stddev_samp, "_return", n)
                for n in self.periods
            },
        ]


@dataclass(frozen=True)
class MovingAverages(Indicator):
    """Simple moving averages (SMA) of the close."""

    periods: tuple[int, ...] = (5, 10, 20, 50)

    @property
    def reach(self) -> int:
        return max(self.periods) - 1

    def steps(self, lookback: Lookback) -> Steps:
        output_columns = {f"sma_{n}": F.col(f"_close_mean_{n}") for n in self.periods}
        return [*lookback.means("close", *self.periods), output_columns]


@dataclass(frozen=True)
class Macd(Indicator):
    """Fast and slow exponential moving averages (EMA), MACD line, signal line and histogram."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    reach = 0

    def steps(self, lookback: Lookback) -> Steps:
        return []

    @property
    def recurrence(self) -> MacdMeans:
        return MacdMeans(self.fast, self.slow, self.signal)

    def finish(self) -> dict[str, Column]:
        return macd_lines(self.recurrence)


@dataclass(frozen=True)
class RelativeStrength(Indicator):
    """Relative strength index (RSI) from unsmoothed sums. Null, not 100, if there are no losses."""

    period: int = 14

    @property
    def reach(self) -> int:
        return self.period

    def steps(self, lookback: Lookback) -> Steps:
        change = F.col("_change")
        gains = lookback.rolling(
            F.sum, F.when(change < 0, 0.0).otherwise(change), self.period
        )
        losses = lookback.trailing(F.sum(F.when(change < 0, -change)), self.period)
        return [
            {"_change": F.col("close") - lookback.lag("close")},
            {f"rsi_{self.period}": 100 - 100 / (1 + F.try_divide(gains, losses))},
        ]


@dataclass(frozen=True)
class Stochastic(Indicator):
    """Stochastic oscillator (KDJ) and Williams %R: the close's position in the recent range."""

    period: int = 9
    smoothing: int = 3
    williams: int = 14

    @property
    def reach(self) -> int:
        return max(self.period + self.smoothing - 2, self.williams - 1)

    def steps(self, lookback: Lookback) -> Steps:
        raw_k = F.expr("100 * try_divide(close - _kdj_low, _kdj_high - _kdj_low)")
        return [
            {
                "_kdj_high": lookback.rolling(F.max, "high", self.period),
                "_kdj_low": lookback.rolling(F.min, "low", self.period),
            },
            {
                "kdj_k": raw_k,
                "kdj_d": lookback.rolling(F.avg, raw_k, self.smoothing),
                "_top": lookback.rolling(F.max, "high", self.williams),
                "_bottom": lookback.rolling(F.min, "low", self.williams),
            },
            {
                "kdj_j": F.expr("3 * kdj_k - 2 * kdj_d"),
                f"williams_r_{self.williams}": F.expr(
                    "-100 * try_divide(_top - close, _top - _bottom)"
                ),
            },
        ]


@dataclass(frozen=True)
class Ranges(Indicator):
    """Average true range (ATR), high-low spread and the close's position within the bar."""

    period: int = 14

    @property
    def reach(self) -> int:
        return self.period

    def steps(self, lookback: Lookback) -> Steps:
        return [
            {"_close_1": lookback.lag("close")},
            {
                f"atr_{self.period}": lookback.rolling(
                    F.avg, F.expr(_TRUE_RANGE), self.period
                ),
                "hl_spread_pct": F.expr("try_divide(high - low, close)"),
                "close_position_in_range": F.expr(
                    "try_divide(close - low, high - low)"
                ),
            },
        ]


@dataclass(frozen=True)
class Bollinger(Indicator):
    """Bollinger Bands, band width and the close's z-score, using the sample standard deviation."""

    period: int = 20
    deviations: float = 2.0

    @property
    def reach(self) -> int:
        return self.period - 1

    def steps(self, lookback: Lookback) -> Steps:
        n = self.period
        mean = F.col(f"_close_mean_{n}")
        stddev = F.col(f"_deviation_{n}")
        half_width = self.deviations * stddev
        bands_step = {
            f"boll_mid_{n}": mean,
            f"boll_upper_{n}": mean + half_width,
            f"boll_lower_{n}": mean - half_width,
            f"boll_width_{n}": F.try_divide(2 * half_width, mean),
            f"zscore_{n}": F.try_divide(F.col("close") - mean, stddev),
        }
        stddev_step = {f"_deviation_{n}": lookback.trailing(F.stddev_samp("close"), n)}
        return merge_steps(lookback.means("close", n), [{}, stddev_step, bands_step])


@dataclass(frozen=True)
class RelativeVolume(Indicator):
    """Moving average of volume, and each bar's volume relative to it."""

    period: int = 20

    @property
    def reach(self) -> int:
        return self.period - 1

    def steps(self, lookback: Lookback) -> Steps:
        n = self.period
        mean = F.col(f"_volume_mean_{n}")
        output_columns = {
            f"volume_sma_{n}": mean,
            f"volume_ratio_{n}": F.try_divide("volume", mean),
        }
        return [*lookback.means("volume", n), output_columns]


@dataclass(frozen=True)
class OnBalanceVolume(Indicator):
    """On-balance volume (OBV): cumulative volume, signed by the change in the close."""

    reach = 1
    recurrence = RunningTotal(("_signed_volume",), ("obv",))

    def steps(self, lookback: Lookback) -> Steps:
        signed_volume = F.expr("coalesce(signum(close - _close_1), 0) * volume")
        return [{"_close_1": lookback.lag("close")}, {"_signed_volume": signed_volume}]


@dataclass(frozen=True)
class CommodityChannel(Indicator):
    """Commodity channel index (CCI): (typical price - mean) / scaled mean absolute deviation.

    Null for a window of constant prices, where any deviation is only floating-point error.
    """

    period: int = 20
    scale: float = 0.015

    @property
    def reach(self) -> int:
        return self.period - 1

    def steps(self, lookback: Lookback) -> Steps:
        n = self.period
        prices = f"_typicals_{n}"
        mean = f"_typical_mean_{n}"
        # Unroll the sum because higher-order functions do not support codegen.
        abs_deviation_sum = " + ".join(f"abs({prices}[{i}] - {mean})" for i in range(n))
        is_defined = (
            f"size({prices}) = {n} AND array_min({prices}) < array_max({prices})"
        )
        cci = f"try_divide(_typical - {mean}, {self.scale}D * (({abs_deviation_sum}) / {n}))"
        return [
            {"_typical": F.expr(_TYPICAL_PRICE)},
            {
                prices: lookback.trailing(F.collect_list("_typical"), n),
                mean: lookback.trailing(F.avg("_typical"), n),
            },
            {f"cci_{n}": F.expr(f"IF({is_defined}, {cci}, NULL)")},
        ]


@dataclass(frozen=True)
class BarMeasures(Indicator):
    """True range and typical price, for use as formula inputs."""

    reach = 1

    def steps(self, lookback: Lookback) -> Steps:
        measures = {
            "true_range": F.expr(_TRUE_RANGE),
            "typical_price": F.expr(_TYPICAL_PRICE),
        }
        return [{"_close_1": lookback.lag("close")}, measures]


@dataclass(frozen=True)
class CustomFactor(Indicator):
    """A user-defined factor.

    Attributes:
        name: Factor name in the catalog and the factor table.
        description: Formula text shown in the catalog.
        calculation: Builds the factor expression from bar columns and a :class:`Lookback`. Other
            bars must be accessed through the lookback so that ``reach`` can be inferred.
    """

    name: str
    description: str
    calculation: Callable[[Lookback], Column]

    @property
    def reach(self) -> int:
        lookback = Lookback(Window.orderBy("ts"))
        self.calculation(lookback)
        return lookback.looked_back

    def steps(self, lookback: Lookback) -> Steps:
        return [{self.name: self.calculation(lookback).cast("double")}]
