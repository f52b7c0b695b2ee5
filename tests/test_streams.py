"""Check that streaming output is independent of input batching, restarts and replays."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from candlemill import schemas
from candlemill.factors.builtin import IS_BUILTIN
from candlemill.factors.compute import compute_long_factors
from candlemill.queries import streams_sql
from candlemill.sources.tables import read_stream, table_path
from candlemill.store import Store, layout
from candlemill.streaming.daily_bars import follow_daily_bars
from candlemill.streaming.ingest import follow_bar_batches, follow_news
from candlemill.streaming.live_macd import follow_macd
from candlemill.streaming.vendor_health import follow_vendor_health
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    at,
    daily_bars,
    make_df,
    live_folder_counts,
    make_payload,
    run_sql,
    stopping_before,
    make_raw_bar,
    collect_sorted,
    make_twelve_data_body,
    write_tables,
)

STREAMS = {
    "STREAM_INGEST_REFRESH": (
        follow_bar_batches,
        schemas.RAW_BARS,
        schemas.FACTOR_VALUES,
    ),
    "STREAM_INGEST_NEWS": (follow_news, schemas.PAYLOADS, schemas.NEWS_MASTER),
    "STREAM_DAILY_BARS": (follow_daily_bars, schemas.PAYLOADS, schemas.LIVE_DAILY_BARS),
    "STREAM_LIVE_MACD": (follow_macd, schemas.RAW_BARS, schemas.LIVE_MACD),
    "STREAM_VENDOR_HEALTH": (
        follow_vendor_health,
        schemas.PAYLOADS,
        schemas.VENDOR_HEALTH,
    ),
}


def split_into_input_files(folder, source):
    """Split the source into three Arrow tables in arrival order, keeping batches or payloads whole."""
    table = pq.read_table(table_path(folder, source))
    arrival_ids = table["batch_id" if source is schemas.RAW_BARS else "payload_seq"]
    ids = arrival_ids.unique().sort()
    id_chunks = (ids[len(ids) * n // 3 : len(ids) * (n + 1) // 3] for n in range(3))
    return [table.filter(pc.is_in(arrival_ids, chunk)) for chunk in id_chunks]


def assert_stream_recovers(spark, folder, work_dir, name):
    """Process one file, add two more, fail just before the commit, then restart and check output."""
    start_stream, source, target = STREAMS[name]
    landing_dir = work_dir / "landing"
    landing_dir.mkdir()

    def run_stream():
        store = Store(spark, str(work_dir / "store"), seed=folder)
        stream_df = read_stream(spark, str(landing_dir), source, files_per_batch=1)
        start_stream(store, stream_df).awaitTermination()
        return store

    for index, chunk in enumerate(split_into_input_files(folder, source)):
        file = landing_dir / f"{index}.parquet"
        pq.write_table(chunk, file)
        os.utime(file, (1e9 + index, 1e9 + index))
        if index == 0:
            run_stream()
    with stopping_before(target.name):
        run_stream()
    store = run_stream()
    actual_df = store.table(target).read(provenance=True)
    if target is schemas.NEWS_MASTER:
        actual_df = actual_df.where("payload_seq IS NOT NULL")
    if target is schemas.FACTOR_VALUES:
        states_df = store.read(schemas.FACTOR_STATES)
        actual_df = actual_df.where(IS_BUILTIN).join(
            states_df, schemas.SERIES_KEY, "left_semi"
        )
    expected = run_sql(folder, getattr(streams_sql, name))
    assert expected.num_rows
    assert_rows_equal(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    spark, data_root, tmp_path, name
):
    scale = "sf0.001" if name == "STREAM_INGEST_REFRESH" else "sf0.01"
    assert_stream_recovers(spark, f"{data_root}/{scale}", tmp_path, name)


def test_live_macd_splits_skewed_series(spark, tmp_path, strained):
    def make_bar(seq):
        minute = seq - 70 if seq % 7 == 0 and seq > 70 else seq
        ts = f"2026-01-02 {minute // 60:02d}:{minute % 60:02d}"
        return make_raw_bar(seq, seq // 20, ts, close=seq % 13)

    out_of_order_bars = [
        make_raw_bar(900 + n, 7 * n, f"2026-01-0{5 - n}", ticker="LATE")
        for n in range(3)
    ]
    folder = write_tables(
        tmp_path / "in", raw_bars=[*map(make_bar, range(300)), *out_of_order_bars]
    )
    assert_stream_recovers(spark, folder, tmp_path, "STREAM_LIVE_MACD")


def write_bar_and_run_stream(store, start_stream, landing_dir, ts, close):
    landing_dir.mkdir(exist_ok=True)
    seq = len(list(landing_dir.iterdir()))
    bar = make_raw_bar(seq, seq, ts, close, high=str(close + 1), volume="500")
    pq.write_table(
        make_arrow_table(schemas.RAW_BARS.columns, [bar]),
        landing_dir / f"{seq}.parquet",
    )
    start_stream(
        store, read_stream(store.spark, str(landing_dir), schemas.RAW_BARS)
    ).awaitTermination()


@pytest.fixture
def followed(spark, tmp_path):
    """Return a store with streamed factors for ABC's 201 daily bars and a snapshot every 64 bars."""
    historical_bars = daily_bars(
        "ABC", [None if day == 127 else 10.0 + day % 7 for day in range(200)]
    )
    custom_factors = [(at("2025-09-01"), "ABC", "1day", "own", 1.0)]
    folder = write_tables(
        tmp_path / "in", price_volume=historical_bars, factor_values=custom_factors
    )
    store = Store.scratch_copy(spark, folder)
    write_bar_and_run_stream(
        store, follow_bar_batches, tmp_path / "landing", "2025-09-01", 12
    )
    return store


def ingest_and_count_recomputed_bars(store, landing_dir, ts):
    """Ingest a bar, validate the full factor table, and return the number of bars recomputed."""
    write_bar_and_run_stream(store, follow_bar_batches, landing_dir, ts, 15)
    table = store.table(schemas.FACTOR_VALUES)
    bars_df = store.read(schemas.PRICE_VOLUME)
    assert_rows_equal(
        table.read().where(IS_BUILTIN).select(schemas.FACTOR_COLUMNS),
        compute_long_factors(bars_df),
    )
    assert table.read().where(f"NOT {IS_BUILTIN}").count() == 1
    return table.written_by(table.history()[-1]).select("ts").distinct().count()


def test_external_writes_invalidate_state_only_in_affected_partitions(
    spark, followed, tmp_path
):
    bars_table, factors_table = map(
        followed.table, (schemas.PRICE_VOLUME, schemas.FACTOR_VALUES)
    )
    bars_table.compact()
    minute_bar_key = (at("2025-01-02 10:00"), "ABC", "1min")
    bars_table.append(
        make_df(spark, schemas.PRICE_VOLUME, [(*minute_bar_key, 1.0, 1.0, 1.0, 1.0, 5)])
    )
    factors_table.append(
        make_df(spark, schemas.FACTOR_VALUES, [(*minute_bar_key, "obv", 1.0)])
    )
    minute_series_df = make_df(
        spark, "ticker string, bar_interval string", [minute_bar_key[1:]]
    )
    for table in (bars_table, factors_table):
        table.delete(minute_series_df)
    assert (
        ingest_and_count_recomputed_bars(followed, tmp_path / "landing", "2025-09-03")
        == 1
    )
    factors_table.delete(make_df(spark, "factor_name string", [("obv",)]))
    assert (
        ingest_and_count_recomputed_bars(followed, tmp_path / "landing", "2025-09-04")
        == 203
    )


def test_late_bar_triggers_recompute_from_preceding_snapshot(followed, tmp_path):
    landing_dir = tmp_path / "landing"
    assert (
        ingest_and_count_recomputed_bars(followed, landing_dir, "2025-06-01 12:00")
        == 202 - 128
    )
    assert (
        ingest_and_count_recomputed_bars(followed, landing_dir, "2025-08-01")
        == 203 - 192
    )
    assert (
        ingest_and_count_recomputed_bars(followed, landing_dir, "2025-01-09 12:00")
        == 204
    )
    timestamps = collect_sorted(followed.read(schemas.PRICE_VOLUME), "ts")
    assert (
        collect_sorted(followed.read(schemas.FACTOR_SNAPSHOTS), "last_ts")
        == timestamps[63::64]
    )


def test_interrupted_recompute_of_split_series_completes_on_restart(
    followed, tmp_path, strained
):
    landing_dir = tmp_path / "landing"
    with stopping_before("factor_states"):
        write_bar_and_run_stream(
            followed, follow_bar_batches, landing_dir, "2025-03-15 12:00", 9
        )
    assert (
        ingest_and_count_recomputed_bars(followed, landing_dir, "2025-08-01")
        == 203 - 192
    )


@pytest.mark.parametrize("name", list(STREAMS)[:3])
def test_live_folder_count_stays_bounded(spark, store, tmp_path, monkeypatch, name):
    monkeypatch.setattr(layout, "CROWD", 2)
    start_stream, source, target = STREAMS[name]
    timestamps = [f"2026-01-02 09:0{minute}:00" for minute in range(7)]
    for seq, ts in enumerate(timestamps):
        news_payload = make_payload(
            seq, "finnhub", [{"id": seq, "datetime": 9}], kind="news"
        )
        bar_payload = make_payload(
            seq + 100, "twelve_data", make_twelve_data_body({ts: 1})
        )
        rows = (
            [make_raw_bar(seq, seq, ts)]
            if source is schemas.RAW_BARS
            else [news_payload, bar_payload]
        )
        pq.write_table(
            make_arrow_table(source.columns, rows), file := tmp_path / f"{seq}.parquet"
        )
        os.utime(file, (1e9 + seq, 1e9 + seq))
    stream_df = read_stream(spark, f"{tmp_path}/*.parquet", source, files_per_batch=1)
    start_stream(store, stream_df).awaitTermination()

    for spec in (*schemas.STORE_TABLES, *schemas.JOB_TABLES):
        assert max(live_folder_counts(store.table(spec))) <= 2 * layout.CROWD
    table = store.table(target)
    if target is schemas.FACTOR_VALUES:
        expected = compute_long_factors(store.read(schemas.PRICE_VOLUME)).toArrow()
        assert_rows_equal(table.read().select(schemas.FACTOR_COLUMNS), expected)
        assert sum(commit.rows for commit in table.history()) == expected.num_rows
    elif target is schemas.NEWS_MASTER:
        assert table.read().count() == len(timestamps)
    else:
        assert collect_sorted(table.read(), "n_bars") == [(len(timestamps),)]


def test_stream_skips_no_batches_after_checkpoint_loss(spark, store, tmp_path):
    write_bar_and_run_stream(store, follow_macd, tmp_path / "first", "2026-01-02", 10)
    shutil.copytree(
        store.path, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    restored_store = Store(spark, str(tmp_path / "copy"))
    write_bar_and_run_stream(
        restored_store, follow_macd, tmp_path / "second", "2026-01-05", 11
    )
    assert collect_sorted(
        restored_store.read(schemas.LIVE_MACD), "n_accepted", "n_late"
    ) == [(2, 0)]
