"""Check approximate queries and factor mining against exact results and synthetic signals."""

import numpy as np
import pytest
from candlemill.plans.mining import mine_into_catalog
from candlemill.queries import factors_sql, research, research_sql
from candlemill.research.mining import Search
from candlemill.research.peers import find_correlated_peers
from candlemill.schemas import PRICE_VOLUME
from candlemill.sources.tables import read_table
from candlemill.store import Store
from tests.helpers import (
    assert_rows_equal,
    daily_bars,
    parametrize_datasets,
    run_sql,
    collect_sorted,
    write_tables,
)


def bars_with_returns(returns):
    """Build each ticker's daily bars from a returns matrix with one row per ticker."""
    closes = 100 * np.cumprod(1 + returns, axis=1)
    return [daily_bars(f"T{n:03d}", row.tolist()) for n, row in enumerate(closes)]


@parametrize_datasets("sf0.01")
def test_approx_quantiles_are_within_rank_error_tolerance(spark, tables):
    exact_pdf = run_sql(tables, factors_sql.FACTORS_LONG).to_pandas()
    groups = dict(iter(exact_pdf.groupby(["bar_interval", "factor_name"]).factor_value))
    estimates = research.approx_factor_quantiles(spark, tables).collect()
    assert len(estimates) == len(groups)
    for interval, name, n_values, *percentiles in estimates:
        values = np.sort(groups[interval, name])
        assert n_values == len(values)
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), percentiles, strict=True
        ):
            rank_bounds = np.floor((quantile - 0.001) * n_values) - 1, np.ceil(
                (quantile + 0.001) * n_values
            )
            low, high = values[np.clip(rank_bounds, 0, n_values - 1).astype(int)]
            assert low - 1e-6 <= estimate <= high + 1e-6


@parametrize_datasets("sf0.1")
def test_approx_coverage_is_within_tolerance(spark, tables):
    exact_counts = run_sql(tables, research_sql.EXACT_STORE_COVERAGE)
    expected = sorted(tuple(row.values()) for row in exact_counts.to_pylist())
    actual = collect_sorted(research.approx_store_coverage(spark, tables))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=0.02
    )


def assert_peers_near_optimal(peers, folder, tolerance):
    peers = peers.toPandas()
    exact_pdf = run_sql(folder, research_sql.EXACT_RETURN_CORRELATIONS).to_pandas()
    matched_pdf = peers.merge(
        exact_pdf, on=["ticker", "peer", "n_shared"], validate="1:1"
    )
    np.testing.assert_allclose(
        matched_pdf.correlation_x, matched_pdf.correlation_y, atol=1e-9
    )
    top_peers_pdf = exact_pdf.sort_values("correlation").groupby("ticker").tail(5)
    assert (
        0.98 * len(top_peers_pdf)
        <= len(matched_pdf)
        == len(peers)
        <= len(top_peers_pdf)
    )
    assert peers.correlation.mean() >= top_peers_pdf.correlation.mean() - tolerance


def test_peers_are_near_optimal_on_sample_tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    assert_peers_near_optimal(
        research.approx_correlated_peers(spark, folder), folder, 1e-9
    )
    small_tile_peers_df = find_correlated_peers(
        read_table(spark, folder, PRICE_VOLUME), tile=12
    )
    assert_peers_near_optimal(small_tile_peers_df, folder, 0.05)


def test_peers_are_found_in_small_sectors_and_among_delisted_tickers(spark, tmp_path):
    rng = np.random.default_rng(1)
    sector_returns = rng.normal(0, 0.02, (50, 120))
    returns = sector_returns[np.arange(400) % 50] + rng.normal(0, 0.01, (400, 120))
    returns[7] = 0
    series = bars_with_returns(returns)
    truncated_series = [
        rows[:40] if n % 37 == 0 else rows[40:] for n, rows in enumerate(series)
    ]
    bars = [bar for rows in truncated_series for bar in rows]
    folder = write_tables(tmp_path, price_volume=bars)
    peers_df = find_correlated_peers(read_table(spark, folder, PRICE_VOLUME), tile=32)
    assert_peers_near_optimal(peers_df, folder, 0.05)


def test_weakly_correlated_peers_are_found_among_many_tiles(spark, tmp_path):
    rng = np.random.default_rng(4)
    sector_returns = rng.normal(0, 0.01, (200, 250))
    series = bars_with_returns(
        sector_returns[np.arange(1200) % 200] + rng.normal(0, 0.01, (1200, 250))
    )
    folder = write_tables(
        tmp_path, price_volume=[bar for rows in series for bar in rows]
    )
    peers_pdf = find_correlated_peers(
        read_table(spark, folder, PRICE_VOLUME), tile=25
    ).toPandas()
    assert len(peers_pdf) == 6000
    assert peers_pdf.correlation.mean() == pytest.approx(0.5, abs=0.02)


def test_correlations_are_stable_with_large_offsets_and_constant_values(
    spark, tmp_path, either_path
):
    rng, rows = np.random.default_rng(2), []
    for n, bar in enumerate(daily_bars("A", [1.0] * 400)):
        signal = float(rng.integers(100))
        values = {
            "wave": signal,
            "offset": 1e6 + signal + n % 7,
            "step": 0.1 if n < 300 else signal,
        }
        values |= {"early": -signal} if n < 250 else {"rare": signal} if n < 269 else {}
        rows += [
            {**bar, "factor_name": name, "factor_value": x}
            for name, x in values.items()
        ]
    folder = write_tables(tmp_path, factor_values=rows)
    actual_df = research.factor_redundancy(spark, folder)
    assert_rows_equal(actual_df, run_sql(folder, research_sql.FACTOR_REDUNDANCY))
    assert ("early", "step", 250, None) in collect_sorted(actual_df)


def test_mining_combines_builtin_and_arbitrarily_named_factors(spark, tmp_path):
    rng = np.random.default_rng(5)
    signal = rng.normal(size=(40, 120))
    closes = np.full((40, 120), 100.0)
    for day in range(119):
        window = closes[:, max(day - 19, 0) : day + 1]
        deviations = window - window.mean(axis=1, keepdims=True)
        unscaled_cci = (
            deviations[:, -1] / np.abs(deviations).mean(axis=1) if day >= 19 else 0
        )
        return_pct = 0.7 * signal[:, day] - unscaled_cci + 0.3 * rng.normal(size=40)
        closes[:, day + 1] = closes[:, day] * (1 + 0.01 * return_pct)
    series = [daily_bars(f"T{n}", row.tolist()) for n, row in enumerate(closes)]
    factor_values = [
        {**bar, "factor_name": "Desk Vote (old)", "factor_value": signal[ticker, day]}
        for ticker, rows in enumerate(series)
        for day, bar in enumerate(rows)
    ]
    bars = [bar for rows in series for bar in rows]
    folder = write_tables(tmp_path, price_volume=bars, factor_values=factor_values)
    store = Store.scratch_copy(spark, folder)
    mined_factors = mine_into_catalog(
        store, 3, Search(generations=1, beam=12, ingredients=12)
    ).collect()
    assert "rank(factor('Desk Vote (old)')) - rank(cci_20)" in [
        row.factor_formula for row in mined_factors
    ]


def test_mining_skips_redundant_and_short_history_factors(spark, tmp_path, caplog):
    rng = np.random.default_rng(7)
    base_signal = rng.normal(size=(20, 101))
    series = bars_with_returns(
        0.01 * (np.roll(base_signal, 1, axis=1) + rng.normal(size=base_signal.shape))
    )
    signals = {
        "vote": (base_signal, 0),
        "vote_cubed": (base_signal**3, 0),
        "young": (-base_signal, 85),
    }
    factor_values = [
        {**bar, "factor_name": name, "factor_value": signal[ticker, day]}
        for name, (signal, first_day) in signals.items()
        for ticker, rows in enumerate(series)
        for day, bar in enumerate(rows[first_day:], first_day)
    ]
    bars = [bar for rows in series for bar in rows]
    folder = write_tables(tmp_path, price_volume=bars, factor_values=factor_values)
    with caplog.at_level("INFO", "candlemill"):
        mined_factors = mine_into_catalog(
            Store.scratch_copy(spark, folder), 10, Search(1)
        ).collect()
    assert len({row.evidence for row in mined_factors}) == 10
    assert not [row for row in mined_factors if "vote_cubed" in row.factor_formula]
    assert "young is too young" in caplog.text
    holdout_sizes = {
        row.n_periods - round((row.evidence / row.search_sharpe) ** 2)
        for row in mined_factors
    }
    assert holdout_sizes == {30}
