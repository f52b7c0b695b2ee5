"""Test equity curves and candidate factor vetting against hand-computed results."""

import math
from datetime import timedelta

import pytest

from candlemill.plans.vetting import vet_candidates
from candlemill.research.equity import equity_curves
from candlemill.schemas import FACTOR_MASTER, FACTOR_VALUES
from candlemill.store import Store
from tests.helpers import (
    at,
    daily_bars,
    make_df,
    stopping_before,
    collect_sorted,
    write_tables,
)


def test_equity_curve_metrics_for_gains_losses_and_total_loss(spark, either_path):
    spreads = [-0.5, 3.0, 1e-13, -0.25, *[0.0] * 60, -2.25, 1.0]
    rows = [
        ("f", at("2025-01-01") + timedelta(day), spread, 0.01)
        for day, spread in enumerate(spreads)
    ]
    schema = "factor_name string, ts timestamp_ntz, spread double, market_return double"
    curve_pdf = equity_curves(make_df(spark, schema, rows)).toPandas().sort_values("ts")
    assert list(curve_pdf.market_equity) == pytest.approx(
        [1.01**n for n in range(1, 67)]
    )
    nonzero_pdf = curve_pdf[curve_pdf.spread != 0]
    assert list(nonzero_pdf.equity) == pytest.approx([0.5, 2, 2, 1.5, 0, 0])
    assert list(nonzero_pdf.drawdown) == pytest.approx([0.5, 0, 0, 0.25, 1, 1])
    assert list(nonzero_pdf.max_drawdown) == pytest.approx([0.5, 0.5, 0.5, 0.5, 1, 1])
    assert list(nonzero_pdf.win_rate) == pytest.approx(
        [0, 1 / 2, 1 / 3, 1 / 4, 1 / 65, 2 / 66]
    )
    assert list(nonzero_pdf.profit_loss_ratio) == pytest.approx(
        [math.nan, 6, 6, 8, 3, 2], nan_ok=True
    )


@pytest.fixture
def desk(spark, tmp_path):
    """Return a store with six tickers: three high-priced gain 10% then 30%, and three stay flat."""
    closes = [[low_price] * 3 for low_price in (1.0, 2.0, 3.0)]
    closes += [
        [high_price, high_price * 1.1, high_price * 1.43]
        for high_price in (100.0, 200.0, 300.0)
    ]
    bars = [
        bar for n, series in enumerate(closes) for bar in daily_bars(f"T{n}", series)
    ]
    catalog = [("price", "twice / 2", None, 9.0), ("twice", "2 * Close", None, None)]
    factor_rows = [{**bars[0], "factor_name": "old", "factor_value": 7.0}]
    seed_path = write_tables(
        tmp_path, price_volume=bars, factor_master=catalog, factor_values=factor_rows
    )
    return Store.scratch_copy(spark, seed_path)


def count_rows_by_factor(store):
    return collect_sorted(store.read(FACTOR_VALUES).groupBy("factor_name").count())


def test_vetting_reports_each_outcome_and_stores_only_admitted_factors(desk):
    formulas = {
        "price": "-Close",
        "dear": "price",
        "cheap": "-Close",
        "flat": "1",
        "note": "a b",
    }
    report = {row[0]: row[1:] for row in vet_candidates(desk, formulas, 0.5).collect()}
    sharpe = math.sqrt(2 * 252)
    mean = (18 + 600 * 3.53) / 18
    assert report == {
        "price": pytest.approx((18, -mean, 2, -sharpe, "taken")),
        "dear": pytest.approx((18, mean, 2, sharpe, "admitted")),
        "cheap": pytest.approx((18, -mean, 2, -sharpe, "weak")),
        "flat": (18, 1.0, 0, None, "unscored"),
        "note": (0, None, 0, None, "unscored"),
    }
    assert collect_sorted(desk.read(FACTOR_MASTER).drop("generation_time")) == [
        ("dear", "price", pytest.approx(sharpe)),
        ("price", "twice / 2", 9.0),
        ("twice", "2 * Close", None),
    ]
    assert count_rows_by_factor(desk) == [("dear", 18), ("old", 1)]


def test_vetting_writes_are_idempotent_across_restart_and_rerun(desk):
    with stopping_before("factor_master"):
        vet_candidates(desk, {"dear": "Close"}, 0.5)
    for outcome in ("admitted", "taken"):
        assert vet_candidates(desk, {"dear": "Close"}, 0.5).first().outcome == outcome
    assert desk.read(FACTOR_MASTER).count() == 3
    assert count_rows_by_factor(desk) == [("dear", 18), ("old", 1)]
