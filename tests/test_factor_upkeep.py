"""Tests for publishing news as a factor and retiring weak factors. All articles are synthetic."""

import math
from datetime import timedelta

import pytest

from candlemill.news.pressure import news_pressure
from candlemill.plans.retirement import retire_weak_factors
from candlemill.schemas import FACTOR_MASTER, FACTOR_VALUES, PRICE_VOLUME
from candlemill.store import Store
from tests.helpers import (
    at,
    daily_bars,
    make_df,
    stopping_before,
    collect_sorted,
    write_tables,
)


def make_article(news_id, ts, url):
    return (
        news_id,
        at(ts),
        "",
        f"Provider: P\nTitle: {news_id}\nSource: S\nURL: {url}\n\nBody",
    )


def test_news_pressure_carries_across_blocks_for_hot_ticker(spark, strained):
    events = [
        ("A", at("2025-01-01") + timedelta(hours=n**1.3), n % 3 - 1.0)
        for n in range(300)
    ]
    actual = news_pressure(
        make_df(spark, "ticker string, ts timestamp_ntz, worth double", events),
        make_df(spark, PRICE_VOLUME, daily_bars("A", [1.0] * 90)),
        half_life := timedelta(days=9),
    ).collect()
    assert len(actual) == 89
    for bar in actual:
        decayed = [
            score * 0.5 ** ((bar.ts - ts) / half_life)
            for _, ts, score in events
            if ts < bar.ts
        ]
        assert (bar.factor_value, bar.n_stories) == (
            pytest.approx(sum(decayed)),
            len(decayed),
        )


@pytest.mark.parametrize("stopped", ["retirements", "factor_values"])
def test_retires_weak_factors_unless_retained_factor_depends_on_them(
    spark, tmp_path, stopped
):
    catalog = [
        ("good", "2 * link", None, 0.5),
        ("unscored", "base + good", None, math.nan),
        ("link", "base", None, 0.1),
        ("base", "link - base", None, -1.0),
        ("idle", "Base + loop", None, 0.4),
        ("loop", "idle", None, 0.0),
    ]
    names = ["idle", "idle", "IDLE", "base", None]
    values = [(None, None, None, name, None) for name in names]
    folder = write_tables(tmp_path, factor_master=catalog, factor_values=values)
    store = Store.scratch_copy(spark, folder)
    with stopping_before(stopped):
        retire_weak_factors(store, 0.5, "first")
    for _ in range(2):
        assert collect_sorted(
            retire_weak_factors(store, 0.5, "first").drop("historical_sharpe")
        ) == [
            ("base", 2, "needed", 0, 1),
            ("good", 1, "kept", 0, 0),
            ("idle", 0, "retired", 2, 0),
            ("link", 2, "needed", 0, 0),
            ("loop", 0, "retired", 0, 0),
            ("unscored", 0, "kept", 0, 0),
        ]
    assert collect_sorted(store.read(FACTOR_VALUES), "factor_name") == [
        (None,),
        ("IDLE",),
        ("base",),
    ]
    assert store.read(FACTOR_MASTER).count() == 4
