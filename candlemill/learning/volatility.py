"""Forecast a ticker's volatility over its next five daily bars.

The model is the heterogeneous autoregression (HAR) of Corsi (2009) in log space. Its features are
volatility over several lookback windows and the mean daily range, a less noisy volatility measure.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.factors.compute import compute_wide_factors
from candlemill.factors.indicators import CustomFactor, Volatility
from candlemill.functions.numbers import is_finite
from candlemill.functions.times import before_date
from candlemill.learning.linear import LinearModel
from candlemill.operators.blocks import with_neighbours
from candlemill.research.performance import IS_DAILY
from candlemill.schemas import SERIES_KEY

HORIZON = 5
REG_PARAM = 1e-3
# Trading halts and stock splits produce outlier volatilities with no predictive value.
_VOLATILITY_BOUNDS = (0.002, 0.1)
_RELATIVE_RANGE = "abs(try_divide(high - low, close))"


def _mean_range_factor(period: int) -> CustomFactor:
    return CustomFactor(
        name=f"range_{period}",
        description=f"Mean range relative to the close over up to {period} bars",
        calculation=lambda history: history.trailing(
            F.expr(f"avg({_RELATIVE_RANGE})"), period
        ),
    )


_RANGE_FACTORS = [_mean_range_factor(5), _mean_range_factor(20)]
_FEATURES = [
    "volatility_5",
    "volatility_10",
    "volatility_20",
    *(factor.name for factor in _RANGE_FACTORS),
]


def build_volatility_examples(bars: DataFrame) -> DataFrame:
    """Return features, ``realized`` and ``realized_ts`` for daily bars with a 20-bar volatility.

    The last two are null until all of the next five bars are available.
    """
    factors = compute_wide_factors(
        bars.where(IS_DAILY), [Volatility(), *_RANGE_FACTORS]
    )
    lead_columns = {
        "realized": ("volatility_5", HORIZON),
        "realized_ts": ("ts", HORIZON),
    }
    return with_neighbours(factors, SERIES_KEY, ["ts"], **lead_columns).where(
        is_finite("volatility_20")
    )


def train(examples: DataFrame, cutoff: date) -> LinearModel | None:
    """Fit on the examples whose label was known before the cutoff; None if there are none."""
    train_df = examples.where("realized IS NOT NULL").where(
        before_date("realized_ts", cutoff)
    )
    features = [
        _clamped_log_sql(f"coalesce({name}, volatility_20)") for name in _FEATURES
    ]
    return LinearModel.fit(train_df, features, _clamped_log_sql("realized"), REG_PARAM)


def forecast(model: LinearModel | None) -> Column:
    """Return the forecast column, falling back to the 20-bar volatility if there is no model."""
    return F.exp(model.prediction()) if model else F.col("volatility_20")


def _clamped_log_sql(volatility: str) -> str:
    return f"ln(least(greatest({volatility}, {_VOLATILITY_BOUNDS[0]}D), {_VOLATILITY_BOUNDS[1]}D))"
