"""Forecast the next daily return from factors, using one model pooled across all tickers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from candlemill.factors import indicators
from candlemill.factors.compute import compute_wide_factors
from candlemill.functions.times import before_date
from candlemill.learning.linear import LinearModel
from candlemill.research.performance import IS_DAILY, build_factor_matrix
from candlemill.schemas import BAR_KEY

# Stock splits and bad ticks would dominate the squared error, so clamp returns to this magnitude.
RETURN_LIMIT = 0.1
REG_PARAM = 2e-4

_INDICATORS = [
    indicators.Returns(periods=(5,)),
    indicators.Volatility(periods=(20,)),
    indicators.Bollinger(),
    indicators.RelativeVolume(),
]
# Built-in factors used as features: name -> (centre, maximum absolute deviation from it).
_BUILTINS = {
    "return_1": (0, RETURN_LIMIT),
    "rolling_return_5": (0, 2 * RETURN_LIMIT),
    "volatility_20": (0.02, RETURN_LIMIT),
    "zscore_20": (0, 4),
    "volume_ratio_20": (1, 3),
}


def build_return_examples(
    factor_values: DataFrame, bars: DataFrame, custom_factors: Sequence[str]
) -> DataFrame:
    """Return the features, ``next_ts`` and ``next_return`` of daily bars with any custom factor.

    A series' latest bar has no next return yet; it is the one to score with a saved model.
    """
    builtin = compute_wide_factors(bars.where(IS_DAILY), _INDICATORS).select(
        *BAR_KEY, *_BUILTINS
    )
    return build_factor_matrix(factor_values, bars, custom_factors).join(
        builtin, BAR_KEY
    )


def train(
    examples: DataFrame, custom_factors: Sequence[str], cutoff: date
) -> LinearModel:
    """Fit on the examples whose label was known before the cutoff. If there are none, predict 0.

    Custom factors have arbitrary scales. The inverse hyperbolic sine compresses their tails without
    a pass over the data, and a null indicator per factor captures the effect of missing values.
    """
    features = [
        *(f"coalesce(asinh(`{name}`), 0)" for name in custom_factors),
        *(f"double(`{name}` IS NULL)" for name in custom_factors),
        *(
            _clamp_sql(f"coalesce({name} - {centre}, 0)", limit)
            for name, (centre, limit) in _BUILTINS.items()
        ),
    ]
    train_df = examples.where("next_return IS NOT NULL").where(
        before_date("next_ts", cutoff)
    )
    model = LinearModel.fit(
        train_df, features, _clamp_sql("next_return", RETURN_LIMIT), REG_PARAM
    )
    return model or LinearModel(0.0, {})


def _clamp_sql(value: str, limit: float) -> str:
    return f"least(greatest({value}, -{limit}D), {limit}D)"
