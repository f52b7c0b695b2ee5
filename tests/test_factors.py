"""Tests for built-in factors: known values, missing data, and long series split into blocks."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.factors import indicators
from candlemill.factors.builtin import BUILTIN_INDICATORS, BUILTIN_NAMES
from candlemill.factors.compute import compute_long_factors, compute_wide_factors
from candlemill.factors.macd import MacdMeans
from candlemill.operators.skew import BLOCK_ROWS_SETTING
from candlemill.queries import factors, factors_sql
from candlemill.schemas import BAR_KEY, PRICE_VOLUME, PRICE_COLUMNS
from tests.helpers import (
    assert_rows_equal,
    at,
    daily_bars,
    make_df,
    run_sql,
    settings,
    collect_sorted,
    write_tables,
)

closes_with_gaps = st.lists(
    st.just(math.nan) | st.floats(-1e3, 1e3), min_size=1, max_size=60
)


def collect_factor_values(spark, bars):
    """Return the defined values for each ticker and factor, ordered by timestamp."""
    rows = (
        compute_long_factors(make_df(spark, PRICE_VOLUME, bars))
        .toPandas()
        .sort_values("ts")
    )
    return rows.groupby(["ticker", "factor_name"]).factor_value.agg(list)


def make_edge_case_bars():
    """Build two series that cover edge cases.

    LONG has flat, null, zero, negative and non-finite closes. SHORT has null volume.
    """
    rng = random.Random(5)
    closes = [round(50 + 5 * math.sin(i / 9) + rng.random(), 2) for i in range(420)]
    closes[:2], closes[100:160], closes[200:230] = [None] * 2, [None] * 60, [48.25] * 30
    closes[260], closes[290], closes[291], closes[330] = 0.0, math.nan, math.inf, -3.0
    return [*daily_bars("LONG", closes), *daily_bars("SHORT", closes[2:9], volume=None)]


def test_smooth_series_matches_known_values(spark):
    def make_bar(i):
        price = 100 + 0.05 * i + math.sin(i / 8)
        ts = at("2026-01-02 09:30") + timedelta(minutes=i)
        return (
            ts,
            "WAVE",
            "1min",
            price,
            price + 0.8,
            price - 0.7,
            price + 0.2,
            1000 + i,
        )

    values = collect_factor_values(spark, map(make_bar, range(180)))["WAVE"]
    assert sorted(values.index) == sorted(BUILTIN_NAMES)
    assert values.map(len).sum() == 6028
    latest = {
        "sma_50": 107.927373,
        "ema_26": 108.809594,
        "macd_hist": -0.158291,
        "rsi_14": 2.785803,
        "kdj_j": 42.708358,
        "obv": 46352.0,
        "williams_r_14": -58.580892,
        "cci_20": -171.283837,
        "zscore_20": -2.114433,
    }
    assert {name: values[name][-1] for name in latest} == pytest.approx(
        latest, abs=1e-6
    )


def test_undefined_values_produce_no_rows(spark):
    values = collect_factor_values(
        spark,
        [
            *daily_bars("LONE", [10.0]),
            *daily_bars("ZERO", [1.0, 0.0, 2.0]),
            *daily_bars("UP", map(float, range(1, 16))),
            *daily_bars("DOWN", map(float, range(16, 1, -1))),
            *daily_bars("FLAT", [0.1] * 25, **dict.fromkeys(PRICE_COLUMNS, 0.1)),
        ],
    )
    assert len(values["LONE"]) == 8
    assert values["ZERO", "return_1"] == [-1.0]
    assert "log_return_1" not in values["ZERO"]
    assert "rsi_14" not in values["UP"]
    assert values["DOWN", "rsi_14"] == [0.0]
    assert not {"cci_20", "zscore_20", "kdj_k", "williams_r_14"} & set(
        values["FLAT"].index
    )
    assert set(values["FLAT", "boll_width_20"]) == {0.0}


@pytest.mark.parametrize(
    "name", ["factors_long", "macd_crossovers", "latest_factor_snapshot"]
)
def test_edge_case_series_match_sql_with_and_without_blocks(
    spark, tmp_path, either_path, name
):
    folder = write_tables(tmp_path, price_volume=make_edge_case_bars())
    expected = run_sql(folder, getattr(factors_sql, name.upper()))
    assert_rows_equal(getattr(factors, name)(spark, folder), expected)


@pytest.mark.parametrize(
    "indicator", BUILTIN_INDICATORS, ids=lambda i: type(i).__name__
)
def test_each_indicator_declares_sufficient_lookback(spark, indicator):
    bars = make_df(spark, PRICE_VOLUME, make_edge_case_bars())
    expected = compute_wide_factors(bars, [indicator]).toArrow()
    with settings(spark, {BLOCK_ROWS_SETTING: 1}):
        assert_rows_equal(compute_wide_factors(bars, [indicator]), expected)


def test_custom_factor_lookback_is_inferred(spark, strained):
    def compute_lagged_mean(history):
        return history.rolling(F.avg, history.lag("close", 30), 200)

    factor = indicators.CustomFactor(
        "slow", "mean(Close[-30], 200)", compute_lagged_mean
    )
    assert factor.reach >= 229
    bars = make_df(spark, PRICE_VOLUME, daily_bars("A", range(4000)))
    actual = compute_long_factors(bars, [factor])
    assert collect_sorted(actual, "factor_value") == [
        (day - 129.5,) for day in range(229, 4000)
    ]
    with pytest.raises(ValueError, match="ahead"):
        compute_long_factors(
            bars,
            [indicators.CustomFactor("", "", lambda history: history.lag("close", -1))],
        )


def test_indicator_periods_are_configurable(spark):
    bars = make_df(spark, PRICE_VOLUME, daily_bars("A", [10.0, 14.0, 12.0]))
    custom_indicators = [
        indicators.MovingAverages((2,)),
        indicators.Macd(fast=1, slow=3, signal=3),
    ]
    computed = compute_wide_factors(bars, custom_indicators)
    assert computed.columns[:6] == [*BAR_KEY, "sma_2", "ema_1", "ema_3"]
    sorted_rows = collect_sorted(
        computed, "ts", "sma_2", "ema_1", "ema_3", "macd_signal"
    )
    assert [row[1:] for row in sorted_rows] == [
        (None, 10.0, 10.0, 0.0),
        (12.0, 14.0, 12.0, 1.0),
        (13.0, 12.0, 12.0, 0.5),
    ]


def test_filtering_result_does_not_truncate_history(spark):
    computed = compute_wide_factors(
        make_df(spark, PRICE_VOLUME, make_edge_case_bars()), [indicators.Macd()]
    )
    recent = computed.where("ts >= TIMESTAMP_NTZ '2026-02-01'").repartition(3)
    assert collect_sorted(recent) == [
        row for row in collect_sorted(computed) if row[2] >= at("2026-02-01")
    ]


def advance(segments):
    start_mask = np.concatenate([np.arange(len(segment)) == 0 for segment in segments])
    return MacdMeans().advance(
        start_mask, np.full((len(segments), 4), np.nan), np.concatenate(segments)
    )


@given(st.lists(closes_with_gaps, min_size=1, max_size=4))
def test_exponential_moving_averages_match_pandas(segments):
    def compute_with_pandas(closes):
        fast, slow = (
            pd.Series(closes).ewm(span=n, adjust=False).mean() for n in (12, 26)
        )
        return np.column_stack(
            [fast, slow, (fast - slow).ewm(span=9, adjust=False).mean()]
        )

    np.testing.assert_allclose(
        advance(segments)[:, :3],
        np.vstack([*map(compute_with_pandas, segments)]),
        atol=1e-9,
    )


@given(st.lists(closes_with_gaps, min_size=1, max_size=5))
def test_chained_block_summaries_match_single_pass(blocks):
    means, state = MacdMeans(), np.full(4, np.nan)
    for block in blocks:
        state = means.skip(state, means.summarize(np.array(block)))
    np.testing.assert_allclose(state, advance([np.concatenate(blocks)])[-1], atol=1e-9)
