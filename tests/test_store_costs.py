"""Check that read and write costs scale with the affected rows rather than the table size."""

import re

import pytest
from pyspark.sql import functions as F
from candlemill.operators.bloom import apply_bloom_filter
from candlemill.operators.keys import KeySet
from candlemill.operators.skew import BROADCAST_ROWS_SETTING, MOST_FILTER_VALUES
from candlemill.queries import requests
from candlemill.schemas import (
    FACTOR_COLUMNS,
    FACTOR_VALUES,
    NEWS_IMPACT,
    NEWS_MASTER,
    PRICE_VOLUME,
    PRICE_COLUMNS,
    SERIES_KEY,
)
from candlemill.store import Store, layout
from tests.helpers import (
    assert_rows_equal,
    make_df,
    count_spark_jobs,
    live_folder_counts,
    get_physical_plan,
    recorded_reads,
    settings,
    collect_sorted,
)


@pytest.fixture
def small_buckets(spark):
    overrides = {
        layout.BUCKET_BYTES_SETTING: 40_000,
        "spark.sql.maxMetadataStringLength": 10_000,
    }
    with settings(spark, overrides):
        yield


def make_ticker_days(spark, tickers: range, n_days: int, *extra_exprs: str):
    return spark.range(tickers.start * n_days, tickers.stop * n_days).selectExpr(
        f"timestamp_ntz'2025-01-01' + make_dt_interval(id % {n_days}) AS ts",
        f"concat('T', id DIV {n_days}) AS ticker",
        *extra_exprs,
    )


def make_bars(spark, tickers: range, interval="1day", n_days=3):
    ohlcv_exprs = [
        *(f"10.0D + id % 7 AS {name}" for name in PRICE_COLUMNS),
        "id AS volume",
    ]
    return make_ticker_days(
        spark, tickers, n_days, f"'{interval}' AS bar_interval", *ohlcv_exprs
    )


def make_factor_values(spark, tickers: range):
    columns = "'1day' AS bar_interval", "'f' AS factor_name", "sin(id) AS factor_value"
    return make_ticker_days(spark, tickers, 50, *columns)


def articles(spark, ids: range, text: str):
    return spark.range(ids.start, ids.stop).selectExpr(
        "concat('n', id) AS news_id",
        "NULL AS ts",
        "'' AS summary",
        f"'{text}' AS full_text",
    )


def get_scanned_folders(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_large_key_set_pushes_range_filters_to_preexisting_files(
    spark, tmp_path, small_buckets
):
    bars_df = make_bars(spark, range(3000)).union(
        make_bars(spark, range(3000), "1week")
    )
    bars_df.write.parquet(f"{tmp_path}/{PRICE_VOLUME.name}.parquet")
    expected_df = make_bars(spark, range(2000, 2000 + 3 * MOST_FILTER_VALUES))
    series_keys = KeySet.of(expected_df.select(SERIES_KEY).distinct(), SERIES_KEY)
    stored_df = Store(spark, str(tmp_path)).read(PRICE_VOLUME, near=series_keys)
    actual_df = series_keys.join(stored_df, "left_semi")
    pushed_filters = re.search(r"PushedFilters: \[(.*)", get_physical_plan(actual_df))[
        1
    ]
    assert (
        "GreaterThanOrEqual(ticker,T2000)" in pushed_filters
        and "LessThanOrEqual(ticker,T2" in pushed_filters
    )
    assert re.search(r"Equal\w+\(bar_interval,1day\)", pushed_filters)
    assert_rows_equal(actual_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize(
    "wanted",
    [
        [],
        [(None, "1day")],
        [("A", None), ("", "1min")],
        [("B", "unknown")],
        # The two non-ASCII tickers sort in opposite orders in UTF-8 and UTF-16.
        [("\uff21", "unknown"), ("\U0001f4c8", "1day"), ("A", "1day")],
    ],
)
def test_scan_filters_preserve_all_matching_rows(spark, monkeypatch, wanted):
    monkeypatch.setattr("candlemill.operators.keys.MOST_FILTER_VALUES", 2)
    tickers = [None, "", "A", "B", "\uff21", "\U0001f4c8"]
    all_keys = [
        (ticker, interval)
        for ticker in tickers
        for interval in (None, "unknown", "1day", "1min")
    ]
    schema = "ticker string, bar_interval string"
    keys = KeySet.of(make_df(spark, schema, wanted), SERIES_KEY)
    actual = collect_sorted(keys.join(make_df(spark, schema, all_keys)), *SERIES_KEY)
    assert set(actual) == {key for key in wanted if None not in key}


def test_price_flow_computes_key_stats_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert (
        count_spark_jobs(
            spark, lambda: requests.run_price_flow(spark, folder).collect()
        )
        <= 60
    )


def test_write_amplification_stays_bounded_as_table_grows(spark, store, small_buckets):
    table = store.table(FACTOR_VALUES)
    series_df = make_factor_values(spark, range(1))

    def replace_and_count_copied_rows():
        copied_folders = table.replace(
            series_df, series_df.select(SERIES_KEY).distinct()
        ).carried
        return sum(
            spark.read.parquet(f"{table.path}/rows/{name}").count()
            for name in copied_folders
        )

    small_commit = table.append(make_factor_values(spark, range(150)))
    baseline_count = replace_and_count_copied_rows()
    large_commit = table.append(make_factor_values(spark, range(150, 1500)))
    assert (small_commit.buckets, large_commit.buckets, large_commit.swapped) == (
        2,
        32,
        [],
    )
    # The first replace also rebuckets the series' folder, written when the table had fewer buckets.
    assert replace_and_count_copied_rows() < 2 * baseline_count
    assert replace_and_count_copied_rows() < baseline_count
    assert_rows_equal(table.read(), make_factor_values(spark, range(1500)))

    assert table.overwrite(series_df).buckets == 1


def test_commit_affects_only_its_bucket_at_any_table_size(spark, store, small_buckets):
    table = store.table(PRICE_VOLUME)
    series_df = make_bars(spark, range(3000), n_days=1)

    def get_tickers_last_modified_by(commit):
        is_latest_commit = table.last_touched(table.history()) == commit.version
        return set(collect_sorted(series_df.where(is_latest_commit), "ticker"))

    def get_tickers_in_t0_bucket(n_buckets):
        bucket_by_ticker = dict(
            series_df.select(
                "ticker", F.pmod(F.hash(*SERIES_KEY), F.lit(n_buckets))
            ).collect()
        )
        return {
            (ticker,)
            for ticker, bucket in bucket_by_ticker.items()
            if bucket == bucket_by_ticker["T0"]
        }

    table.append(make_bars(spark, range(1, 700)))
    coarse_commit = table.append(make_bars(spark, range(1)))
    table.append(make_bars(spark, range(3000), "1week"))
    assert get_tickers_last_modified_by(coarse_commit) == get_tickers_in_t0_bucket(
        coarse_commit.buckets
    )
    fine_commit = table.append(make_bars(spark, range(1)))
    assert 1 < coarse_commit.buckets < fine_commit.buckets
    assert get_tickers_last_modified_by(fine_commit) == get_tickers_in_t0_bucket(
        fine_commit.buckets
    )
    assert get_tickers_last_modified_by(coarse_commit) == get_tickers_in_t0_bucket(
        coarse_commit.buckets
    ) - get_tickers_last_modified_by(fine_commit)
    assert (
        len(
            get_tickers_last_modified_by(
                table.overwrite(make_bars(spark, range(1), "1week"))
            )
        )
        == 3000
    )


def test_small_article_batch_reads_only_matching_partitions(
    spark, store, small_buckets
):
    table = store.table(NEWS_MASTER)
    assert len(table.insert_new(articles(spark, range(1000), "stored")).added) == 16
    with recorded_reads(NEWS_MASTER) as reads:
        assert table.insert_new(articles(spark, range(998, 1001), "new")).rows == 1
    assert 1 <= sum(len(get_scanned_folders(df)) for df in reads) <= 3
    assert collect_sorted(table.read().groupBy("full_text").count()) == [
        ("new", 1),
        ("stored", 1000),
    ]


def test_ids_above_broadcast_limit_prefilter_stored_keys(spark, store):
    table = store.table(NEWS_MASTER)
    table.append(articles(spark, range(50_000), "stored"))
    with settings(spark, {BROADCAST_ROWS_SETTING: 200}):
        incoming = table.measured(articles(spark, range(49_000, 54_000), "new"))
        candidate_keys_df = table.keys_near(incoming)
        assert 1000 <= candidate_keys_df.count() < 1200
        assert "hashpartitioning(news_id" not in get_physical_plan(candidate_keys_df)
        assert table.insert_new(incoming).rows == 4000
    assert collect_sorted(table.read().groupBy("full_text").count()) == [
        ("new", 4000),
        ("stored", 50_000),
    ]


def test_bars_above_broadcast_limit_are_inserted_without_duplicates(
    spark, store, small_buckets
):
    table = store.table(PRICE_VOLUME)
    with settings(spark, {BROADCAST_ROWS_SETTING: 100}):
        assert table.insert_new(make_bars(spark, range(500))).rows == 1500
        assert (
            table.insert_new(make_bars(spark, range(300, 800), n_days=4)).rows
            == 200 + 1200
        )


@pytest.mark.parametrize(
    ("most_blocks", "most_others"), [(1000, 200), (80, 10_000), (9, 90_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, most_blocks, most_others
):
    df = spark.range(90_000).selectExpr(
        "id", "string(id % 3) AS kind", "id % 15 = 0 AS wanted"
    )
    keys_df = df.where("wanted").selectExpr("int(id) AS id", "kind")
    with settings(spark, {BROADCAST_ROWS_SETTING: most_blocks}):
        counts_by_match = dict(
            apply_bloom_filter(df, keys_df, 6000).groupBy("wanted").count().collect()
        )
    assert counts_by_match[True] == 6000
    assert counts_by_match[False] <= most_others


def test_append_writes_and_counts_rows_in_one_job(spark, store):
    table = store.table(NEWS_IMPACT)
    df = make_df(spark, NEWS_IMPACT, [("n", "A", 1)] * 7)
    assert count_spark_jobs(spark, lambda: table.append(df)) == 1
    assert [table.history()[-1].rows, table.append(df.limit(0)).rows] == [7, 0]


def test_small_appends_are_compacted_with_few_full_rewrites(spark, store):
    table = store.table(NEWS_MASTER)
    commits = [
        table.append(articles(spark, range(n, n + 1), ""), n_rows=1) for n in range(30)
    ]
    folder_counts = live_folder_counts(table)
    assert max(folder_counts) <= 2 * layout.CROWD
    assert (
        sum(
            len(commit.swapped) == prior_count > 0
            for commit, prior_count in zip(commits, folder_counts)
        )
        <= 3
    )
    assert {commit.rows for commit in commits} == {1}
    assert collect_sorted(table.read(), "news_id") == sorted(
        (f"n{n}",) for n in range(30)
    )
    assert table.read(as_of=commits[9]).count() == 10


def test_delete_by_factor_name_rewrites_only_matching_partitions(
    spark, store, either_path
):
    table = store.table(FACTOR_VALUES)
    retained_rows = [(None, "A", "1min", "other", 1.0), (None, "B", "1day", None, 1.0)]
    deleted_rows = [
        (None, None, None, "f", 1.0),
        *[(None, "B", "1day", "f", None)] * 30,
    ]
    table.append(make_df(spark, FACTOR_VALUES, retained_rows + deleted_rows))
    commit = table.delete(make_df(spark, "factor_name string", [("f",), ("absent",)]))
    assert collect_sorted(table.read()) == retained_rows
    assert [layout.Partition.of(name).interval for name in commit.swapped] == [
        "1day",
        "other",
    ]


def test_pruning_by_non_bucket_key_raises(spark, store):
    with pytest.raises(ValueError, match="not bucketed"):
        store.read(PRICE_VOLUME, near=KeySet.of(make_bars(spark, range(1)), ["ts"]))
