"""Check that a micro-batch scans stored bars once to insert and once to compute (synthetic data)."""

import math

from candlemill.factors.compute import compute_long_factors
from candlemill.operators.skew import BLOCK_ROWS_SETTING
from candlemill.schemas import FACTOR_COLUMNS, FACTOR_VALUES, PRICE_VOLUME, RAW_BARS
from candlemill.sources.tables import read_stream, table_path
from candlemill.store import Store
from candlemill.streaming.ingest import follow_bar_batches
from tests.helpers import (
    assert_rows_equal,
    daily_bars,
    count_file_scans,
    settings,
    make_raw_bar,
    write_tables,
)


def test_splitting_long_series_adds_no_extra_bar_scan(spark, tmp_path):
    stored_bars = [
        *daily_bars("LONG", [10.0 + day % 7 for day in range(300)]),
        *daily_bars("HOLES", [None, 4.0, math.nan, math.inf, 0.0]),
        *daily_bars("TWICE", [3.0]) * 2,
        *daily_bars("UNTOUCHED", [2.0]),
        *daily_bars(None, [1.0]),
    ]
    tickers = ["long", "holes", "twice", "new", "new", None]
    incoming_bars = [
        make_raw_bar(seq, 1, "2026-01-02", ticker=ticker)
        for seq, ticker in enumerate(tickers)
    ]
    folder = write_tables(tmp_path, price_volume=stored_bars, raw_bars=incoming_bars)
    store = Store(spark, folder)

    def run_stream():
        stream_df = read_stream(spark, table_path(folder, RAW_BARS), RAW_BARS)
        follow_bar_batches(store, stream_df).awaitTermination()

    with settings(spark, {BLOCK_ROWS_SETTING: 100}):
        assert (
            count_file_scans(spark, table_path(folder, PRICE_VOLUME), run_stream) == 2
        )
    affected_bars_df = store.read(PRICE_VOLUME).where("ticker != 'UNTOUCHED'")
    assert_rows_equal(
        store.read(FACTOR_VALUES).select(FACTOR_COLUMNS),
        compute_long_factors(affected_bars_df),
    )
