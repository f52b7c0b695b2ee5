"""Tests that compare formula evaluation with a pandas reference implementation."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from candlemill.queries.factors import evaluate_factor_formulas
from candlemill.schemas import REJECTED_ROWS
from tests.helpers import daily_bars, write_tables

FORMULAS = {
    "gap": "Open / Close[-1] - 1",
    "chained": "-delta(gap, 2) × 平滑(Volume, 3)",
    "decayed": "decay(chained, 4) / (1 + abs(stored))",
    "linked": "corr(Close, sma_5, 5)",
    "spread (v2)": "rank(decayed) - rank(sign(gap))",
    "ranked_twice": "rank(sum(rank(Close), 2) + Close / 1000)",
    "extremes": "max(High, 3) - min(Low, 3) + std(log(Close), 3) + sqrt(Close - 20)",
    "constant": "2 ÷ 4",
    "gathered": "ema(rank(cumsum(Close + factor('spread (v2)'))), 5)[-1]",
    "never": "1 / (Close - Close) + unknown",
    "sma_5": "built in",
    "stored": None,
}


def evaluate_with_pandas(close, volume, stored):
    """Compute expected factor values. Each input has one row per day and one column per ticker."""

    def rank(values):
        return values.rank(axis=1, pct=True)

    def rolling_std(values, window_size):
        return values.rolling(window_size).apply(
            lambda w: np.std(w - w[0], ddof=1), raw=True
        )

    gap = close / close.shift() - 1
    mean = close.rolling(5).mean()
    chained = -gap.diff(2) * volume.rolling(3).mean()
    weighted = chained.rolling(4).apply(lambda w: w @ [1, 2, 3, 4] / 10, raw=True)
    decayed = weighted / (1 + stored.abs())
    price_range = close.rolling(3).max() - close.rolling(3).min() + 2
    spread = rank(decayed) - rank(np.sign(gap))
    cumsum_rank = rank((close + spread).fillna(0).cumsum())
    return {
        "gap": gap,
        "chained": chained,
        "decayed": decayed,
        "linked": close.rolling(5).corr(mean).where(rolling_std(close, 5) > 0),
        "spread (v2)": spread,
        "gathered": cumsum_rank.ewm(span=5, adjust=False).mean().shift(),
        "ranked_twice": rank(rank(close) + rank(close).shift() + close / 1000),
        "extremes": price_range + rolling_std(np.log(close), 3) + (close - 20) ** 0.5,
        "constant": volume * 0 + 0.5,
        "sma_5": mean,
    }


def test_formulas_match_pandas(spark, tmp_path, either_path):
    rng, bars = random.Random(4), []
    for ticker in range(15):
        closes = [
            None if rng.random() < 0.02 else rng.uniform(10, 50) for _ in range(45)
        ]
        closes[20:26] = [closes[20]] * 6 if ticker == 0 else closes[20:26]
        bars += daily_bars(f"T{ticker}", closes)
    values = [
        {**bar, "factor_name": "stored", "factor_value": rng.gauss()}
        for bar in bars[9:]
    ]
    invalid_values = [
        {**values[0], "factor_value": math.inf},
        {**values[1], "ts": None},
    ]
    catalog = [(name, formula, None, None) for name, formula in FORMULAS.items()]
    folder = write_tables(
        tmp_path,
        price_volume=bars,
        factor_values=values + invalid_values,
        factor_master=catalog,
    )

    def pivot(rows, column):
        return pd.DataFrame(rows).pivot(index="ts", columns="ticker", values=column)

    frames = evaluate_with_pandas(
        pivot(bars, "close"), pivot(bars, "volume"), pivot(values, "factor_value")
    )
    stacked = {name: frame.stack() for name, frame in frames.items()}
    expected = pd.concat(stacked).dropna().sort_index()
    actual = evaluate_factor_formulas(spark, folder).toPandas()
    actual = actual.set_index(["factor_name", "ts", "ticker"]).factor_value.sort_index()
    assert actual.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual, expected, atol=1e-8)
