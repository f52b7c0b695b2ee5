"""Tests that computed factor rows are written without a sort, regardless of session settings."""

import pytest
from pyspark.sql import functions as F

from candlemill.queries import factors, requests, streams
from candlemill.schemas import FACTOR_VALUES, SERIES_KEY
from candlemill.session import OPEN_FILES_SETTING
from candlemill.store import layout
from tests.helpers import (
    at,
    daily_bars,
    get_node_input_columns,
    capture_physical_plans,
    make_request,
    settings,
    make_raw_bar,
    write_tables,
)


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path / "in",
        price_volume=daily_bars("ABC", [10.0, 11.0, 13.0]),
        requests=[make_request(1, "2025-01-01", "2025-01-03", ticker="ABC")],
        raw_bars=[make_raw_bar(1, 1, "2025-01-04")],
        watchlist=[
            (
                1,
                "price",
                "polygon",
                "ABC",
                "1day",
                "2025-01-01",
                None,
                None,
                at("2025-01-03"),
            )
        ],
    )


def assert_only_rewritten_rows_are_sorted(spark, query, folder):
    with settings(spark, {OPEN_FILES_SETTING: 0, "spark.sql.adaptive.enabled": False}):
        plans = capture_physical_plans(spark, lambda: query(spark, folder))
        assert spark.conf.get(OPEN_FILES_SETTING) == "0"
    write_columns = {"factor_value", "_bucket"}
    inputs = (
        get_node_input_columns(node, plans)
        for node in ("WriteFiles", "Exchange", "Sort")
    )
    assert [sum(write_columns <= columns for columns in nodes) for nodes in inputs] == [
        1,
        0,
        1,
    ]


def test_price_flow_does_not_sort_factor_rows(spark, folder):
    assert_only_rewritten_rows_are_sorted(spark, requests.run_price_flow, folder)


@pytest.mark.parametrize("buckets", [2, 32])
def test_each_write_task_receives_series_from_one_bucket(spark, store, buckets):
    with settings(spark, {layout.BUCKET_BYTES_SETTING: 1000 * FACTOR_VALUES.row_bytes}):
        num_tasks = store.table(FACTOR_VALUES).writing_tasks(1000 * buckets, 500)
    series = spark.range(500).selectExpr(
        "string(id) AS ticker", "'1day' AS bar_interval"
    )
    bucket = F.pmod(F.hash(*SERIES_KEY), F.lit(buckets))
    pairs = set(
        series.repartition(num_tasks, *SERIES_KEY)
        .select(F.spark_partition_id(), bucket)
        .collect()
    )
    assert len(pairs) == len(dict(pairs)) >= buckets


def test_watchlist_flow_does_not_sort_factor_rows(spark, folder):
    assert_only_rewritten_rows_are_sorted(spark, requests.run_watchlist_flow, folder)


def test_refresh_does_not_sort_factor_rows(spark, folder):
    assert_only_rewritten_rows_are_sorted(spark, factors.refresh_factors, folder)


def test_bar_stream_does_not_sort_factor_rows(spark, folder):
    assert_only_rewritten_rows_are_sorted(spark, streams.stream_ingest_refresh, folder)
