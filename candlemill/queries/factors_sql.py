"""DuckDB SQL versions of the factor queries, computed from per-bar lists of trailing values."""

from candlemill.queries import fragments_sql as sql

_KEY = "ticker, bar_interval, ts"
_SERIES = "WINDOW w AS (PARTITION BY ticker, bar_interval ORDER BY ts)"


def _trailing_values(value: str, bars: int) -> str:
    """Build SQL that collects the last ``bars`` values, or null if any is missing."""
    frame = f"OVER (w ROWS {bars - 1} PRECEDING)"
    return f"CASE WHEN count({value}) {frame} = {bars} THEN list({value}) {frame} END"


def _ema(value: str, span: int) -> str:
    """Build SQL for the EMA of the series' non-null values up to the current bar."""
    alpha = f"(2 / {span + 1})"
    weight = f"pow(1 - {alpha}, new.n - mean.n)"
    return f"""list_reduce(
        list({{'n': bar_no, 'x': {value}}}) FILTER ({value} IS NOT NULL) OVER w,
        lambda mean, new: {{'n': new.n,
                            'x': ({weight} * mean.x + {alpha} * new.x) / ({weight} + {alpha})}}).x"""


def _pct_change(bars: int) -> str:
    return f"(close / nullif(lag(close, {bars}) OVER w, 0) - 1)"


def _factor_family_sql(bars: str, *projections: dict[str, str]) -> str:
    """Build a query that chains the projections and selects the key and the last one's columns."""
    query = f"SELECT *, row_number() OVER w AS bar_no FROM ({sql.finite_bars(bars)}) {_SERIES}"
    for projection in projections:
        columns = ", ".join(f"{expr} AS {name}" for name, expr in projection.items())
        query = f"SELECT {_KEY if projection is projections[-1] else '*'}, {columns} FROM ({query}) {_SERIES}"
    return query


_RETURNS = (
    {"ratio": "close / nullif(lag(close) OVER w, 0)"},
    {
        "return_1": "ratio - 1",
        "log_return_1": "CASE WHEN ratio > 0 THEN ln(ratio) END",
        **{f"rolling_return_{n}": _pct_change(n) for n in (5, 10, 20)},
        "momentum_10": "close - lag(close, 10) OVER w",
        "roc_10": f"100 * {_pct_change(10)}",
    },
)
_VOLATILITY = (
    {"growth": _pct_change(1)},
    {
        f"volatility_{n}": f"list_stddev_samp({_trailing_values('growth', n)})"
        for n in (5, 10, 20)
    },
)
_MOVING_AVERAGES = (
    {f"sma_{n}": f"list_avg({_trailing_values('close', n)})" for n in (5, 10, 20, 50)},
)
_MACD = (
    {"fast": _ema("close", 12), "slow": _ema("close", 26)},
    {"signal": _ema("fast - slow", 9)},
    {
        "ema_12": "fast",
        "ema_26": "slow",
        "macd": "fast - slow",
        "macd_signal": "signal",
        "macd_hist": "fast - slow - signal",
    },
)
_RSI = (
    {"change": "close - lag(close) OVER w"},
    {"changes": _trailing_values("change", 14)},
    {
        "rsi_14": "100 - 100 / (1 + list_sum([greatest(x, 0) FOR x IN changes])"
        " / nullif(list_sum([greatest(-x, 0) FOR x IN changes]), 0))"
    },
)
_STOCHASTIC = (
    {
        **{f"high_{n}": f"list_max({_trailing_values('high', n)})" for n in (9, 14)},
        **{f"low_{n}": f"list_min({_trailing_values('low', n)})" for n in (9, 14)},
    },
    {"k": "100 * (close - low_9) / nullif(high_9 - low_9, 0)"},
    {"d": f"list_avg({_trailing_values('k', 3)})"},
    {
        "kdj_k": "k",
        "kdj_d": "d",
        "kdj_j": "3 * k - 2 * d",
        "williams_r_14": "-100 * (high_14 - close) / nullif(high_14 - low_14, 0)",
    },
)
_RANGES = (
    {"previous": "lag(close) OVER w"},
    {"true_range": "greatest(high - low, abs(high - previous), abs(low - previous))"},
    {
        "atr_14": f"list_avg({_trailing_values('true_range', 14)})",
        "hl_spread_pct": "(high - low) / nullif(close, 0)",
        "close_position_in_range": "(close - low) / nullif(high - low, 0)",
    },
)
_BOLLINGER = (
    {
        "m": f"list_avg({_trailing_values('close', 20)})",
        "s": f"list_stddev_samp({_trailing_values('close', 20)})",
    },
    {
        "boll_mid_20": "m",
        "boll_upper_20": "m + 2 * s",
        "boll_lower_20": "m - 2 * s",
        "boll_width_20": "4 * s / nullif(m, 0)",
        "zscore_20": "(close - m) / nullif(s, 0)",
    },
)
_VOLUME = (
    {"m": f"list_avg({_trailing_values('coalesce(volume, 0)', 20)})"},
    {"volume_sma_20": "m", "volume_ratio_20": "coalesce(volume, 0) / nullif(m, 0)"},
)
_OBV = (
    {"signed": "coalesce(sign(close - lag(close) OVER w) * volume, 0)"},
    {"obv": "(sum(signed) OVER w)::double"},
)
_CCI = (
    {"typicals": _trailing_values("(high + low + close) / 3", 20)},
    {"m": "list_avg(typicals)"},
    {
        "cci_20": "CASE WHEN list_unique(typicals) > 1"
        " THEN (typicals[-1] - m) / (0.015 * list_avg([abs(x - m) FOR x IN typicals])) END"
    },
)
_FAMILIES = (
    *(_RETURNS, _VOLATILITY, _MOVING_AVERAGES, _MACD, _RSI, _STOCHASTIC),
    *(_RANGES, _BOLLINGER, _VOLUME, _OBV, _CCI),
)
BUILTIN_NAMES = tuple(name for projections in _FAMILIES for name in projections[-1])


def long_form_sql(bars: str) -> str:
    """Build a long-format query of all built-in factors for ``bars``, keeping finite values."""
    union_sql = " UNION ALL ".join(
        f"""FROM ({_factor_family_sql("FROM given_bars", *projections)})
            UNPIVOT (factor_value FOR factor_name IN ({", ".join(projections[-1])}))"""
        for projections in _FAMILIES
    )
    return f"WITH given_bars AS MATERIALIZED ({bars}) FROM ({union_sql}) WHERE isfinite(factor_value)"


def macd_sql(bars: str) -> str:
    """Build a query that computes the MACD factors over the ``bars`` subquery."""
    return _factor_family_sql(bars, *_MACD)


def candidate_columns(bars: str) -> str:
    """Build a query that computes the default candidate formulas over the ``bars`` subquery."""
    intermediate_columns = {
        "traded": "coalesce(volume, 0)::double",
        "typical": "(high + low + close) / 3",
        "growth": _pct_change(1),
        "back": "previous / nullif(close, 0)",
    }
    formulas = {
        "trend_gap": f"{_ema('close', 20)} / close - 1",
        "cost_ratio": "sum(coalesce(typical * traded, 0)) OVER w / sum(traded) OVER w / close",
        "range_heat": f"{_ema('true_range', 14)} / close",
        "snap_back": f"ln(if(back > 0, back, NULL)) / list_stddev_samp({_trailing_values('growth', 20)})",
        "volume_surge": f"traded / list_avg({_trailing_values('traded', 1440)})",
        "obv": "sum(coalesce(sign(close - previous) * traded, 0)) OVER w",
    }
    return _factor_family_sql(bars, *_RANGES[:2], intermediate_columns, formulas)


_STORED = "FROM price_volume"

RETURN_FACTORS = _factor_family_sql(_STORED, *_RETURNS)
VOLATILITY_FACTORS = _factor_family_sql(_STORED, *_VOLATILITY)
MOVING_AVERAGE_FACTORS = _factor_family_sql(_STORED, *_MOVING_AVERAGES)
MACD_FACTORS = macd_sql(_STORED)
RSI_FACTOR = _factor_family_sql(_STORED, *_RSI)
STOCHASTIC_FACTORS = _factor_family_sql(_STORED, *_STOCHASTIC)
RANGE_FACTORS = _factor_family_sql(_STORED, *_RANGES)
BOLLINGER_FACTORS = _factor_family_sql(_STORED, *_BOLLINGER)
VOLUME_FACTORS = _factor_family_sql(_STORED, *_VOLUME)
OBV_FACTOR = _factor_family_sql(_STORED, *_OBV)
CCI_FACTOR = _factor_family_sql(_STORED, *_CCI)
FACTORS_LONG = long_form_sql(_STORED)

REFRESH_FACTORS = f"""
WITH requested AS (
    FROM price_volume b
    WHERE EXISTS (FROM requests r WHERE r.kind = 'price'
                  AND upper(r.ticker) = b.ticker AND r.bar_interval = b.bar_interval)
)
({long_form_sql("FROM requested")})
UNION ALL BY NAME
FROM factor_values v
WHERE NOT EXISTS (FROM (SELECT DISTINCT ticker, bar_interval FROM requested) s
                  WHERE s.ticker = v.ticker AND s.bar_interval = v.bar_interval
                    AND v.factor_name IN {BUILTIN_NAMES})
"""

PUBLISH_CUSTOM_FACTOR = f"""
SELECT {_KEY}, 'opening_gap' AS factor_name, factor_value
FROM ({_factor_family_sql(_STORED, {"factor_value": "open / lag(close) OVER w - 1"})})
WHERE isfinite(factor_value) AND 'opening_gap' NOT IN (SELECT factor_name FROM factor_master)
"""

LATEST_FACTOR_SNAPSHOT = f"""
SELECT *, (SELECT count(*) FROM price_volume b
           WHERE b.ticker = v.ticker AND b.bar_interval = v.bar_interval AND b.ts > v.ts
          ) AS bars_behind
FROM (
    FROM (({FACTORS_LONG}) UNION ALL
          FROM ({sql.USABLE_VALUES}) WHERE factor_name NOT IN {BUILTIN_NAMES})
    QUALIFY ts = max(ts) OVER (PARTITION BY ticker, bar_interval, factor_name)
) v
"""

MACD_CROSSOVERS = f"""
SELECT {_KEY}, if(macd_hist > 0, 'bullish', 'bearish') AS direction, rsi_14, volume_ratio_20
FROM (
    SELECT * FROM ({MACD_FACTORS}) WHERE abs(macd_hist) > 1e-7
    {_SERIES} QUALIFY sign(macd_hist) != sign(lag(macd_hist) OVER w)
) JOIN ({RSI_FACTOR}) USING ({_KEY}) JOIN ({VOLUME_FACTORS}) USING ({_KEY})
"""

ALIGN_DAILY_TREND = f"""
SELECT b.ticker, b.bar_interval, b.ts, d.ts AS daily_ts, d.sma_20 AS daily_sma_20,
       b.close / nullif(d.sma_20, 0) AS close_to_trend
FROM (FROM ({sql.finite_bars()}) WHERE list_contains({sql.INTRADAY}, bar_interval)) b
ASOF LEFT JOIN (FROM ({MOVING_AVERAGE_FACTORS}) WHERE bar_interval = '1day') d
    ON d.ticker = b.ticker AND d.ts < date_trunc('day', b.ts)
"""
