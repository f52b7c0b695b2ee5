"""The 36 built-in factors that the store maintains for every series."""

from candlemill.factors import indicators

BUILTIN_INDICATORS = (
    indicators.Returns(),
    indicators.Volatility(),
    indicators.MovingAverages(),
    indicators.RelativeStrength(),
    indicators.Stochastic(),
    indicators.Ranges(),
    indicators.Bollinger(),
    indicators.RelativeVolume(),
    indicators.CommodityChannel(),
    indicators.OnBalanceVolume(),
    indicators.Macd(),
)

# Maps each built-in factor name to its catalog description.
BUILTIN_DESCRIPTIONS = {
    "return_1": "Simple return over one bar",
    "log_return_1": "Logarithmic return over one bar",
    **{f"rolling_return_{n}": f"Simple return over {n} bars" for n in (5, 10, 20)},
    "momentum_10": "Change of the close over 10 bars",
    "roc_10": "Return over 10 bars, in percent",
    **{
        f"volatility_{n}": f"Sample deviation of {n} one-bar returns"
        for n in (5, 10, 20)
    },
    **{f"sma_{n}": f"Mean of the last {n} closes" for n in (5, 10, 20, 50)},
    "rsi_14": "Gains as a percentage of all movement over 14 bars",
    "kdj_k": "Position of the close in the 9-bar range, in percent",
    "kdj_d": "Mean of the last three kdj_k",
    "kdj_j": "Three times kdj_k less twice kdj_d",
    "williams_r_14": "Shortfall of the close from the 14-bar high, in percent of the range",
    "atr_14": "Mean true range of the last 14 bars",
    "hl_spread_pct": "The bar's range as a fraction of its close",
    "close_position_in_range": "Position of the close between the bar's low and high",
    "boll_mid_20": "Middle Bollinger band: the mean of 20 closes",
    "boll_upper_20": "Two sample deviations of 20 closes above boll_mid_20",
    "boll_lower_20": "Two sample deviations of 20 closes below boll_mid_20",
    "boll_width_20": "Distance between the Bollinger bands relative to boll_mid_20",
    "zscore_20": "Distance of the close from the mean of 20 closes, in sample deviations",
    "volume_sma_20": "Mean volume of the last 20 bars",
    "volume_ratio_20": "Volume relative to volume_sma_20",
    "cci_20": "Commodity channel index of the typical price over 20 bars",
    "obv": "Running total of volume, signed by the direction of the close",
    **{f"ema_{n}": f"Exponential mean of the close with span {n}" for n in (12, 26)},
    "macd": "Excess of ema_12 over ema_26",
    "macd_signal": "Exponential mean of macd with span 9",
    "macd_hist": "Excess of macd over macd_signal",
}

BUILTIN_NAMES = list(BUILTIN_DESCRIPTIONS)

# SQL predicate matching the factor table rows managed by a refresh.
IS_BUILTIN = f"factor_name IN {tuple(BUILTIN_NAMES)}"
