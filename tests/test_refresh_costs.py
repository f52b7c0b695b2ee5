"""Refresh cost tests: one read and shuffle per bar, and one compressed write per factor value."""

import math

import pyarrow.parquet as pq
import pytest
from candlemill.operators.keys import KeySet
from candlemill.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_ROWS_SETTING
from candlemill.schemas import FACTOR_COLUMNS, FACTOR_VALUES, PRICE_VOLUME
from tests.helpers import (
    assert_rows_equal,
    daily_bars,
    make_df,
    settings,
)


@pytest.fixture
def bars(spark, store):
    rows = [bar for ticker in "ABCD" for bar in daily_bars(ticker, [10.0, 11.0, 13.0])]
    store.table(PRICE_VOLUME).append(make_df(spark, PRICE_VOLUME, rows))
    return store.read(PRICE_VOLUME)


@pytest.mark.parametrize("broadcast_rows", [15, 200])
def test_matching_drops_bloom_filter_false_positives(spark, broadcast_rows):
    df = spark.range(60_000).selectExpr("id", "nullif(id % 20000, 0) AS key")
    keys = KeySet.of(
        spark.range(0, 20_000, 10).selectExpr("nullif(id, 0) AS key"), ["key"]
    )
    expected_df = df.where("key % 10 = 0")
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert keys.narrow(df).dropna().count() > expected_df.count()
        assert_rows_equal(keys.matching(df), expected_df)
