"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from candlemill.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_ROWS_SETTING
from candlemill.queries import bars, factors, requests, research, tables
from candlemill.schemas import PAYLOADS
from candlemill.sources.news_payloads import delivered_articles
from candlemill.sources.tables import read_table
from tests.helpers import get_physical_plan, settings


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_all_factors_use_single_scan_shuffle_and_sort(spark, folder):
    plan = get_physical_plan(factors.factors_long(spark, folder))
    counts = [
        plan.count(node) for node in ("FileScan", "Exchange ", "Sort [", "EvalPython")
    ]
    assert counts == [1, 1, 1, 1]


def test_factor_codegen_stays_below_jit_method_size_limit(spark, folder, either_path):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        code = get_physical_plan(factors.factors_long(spark, folder), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_series_split_adds_no_scan_or_shuffle_to_lookback_factor(spark, folder):
    with settings(
        spark, {BLOCK_ROWS_SETTING: 300, "spark.sql.shuffle.partitions": 100}
    ):
        plan = get_physical_plan(factors.rsi_factor(spark, folder))
    assert "_block" in plan
    assert [plan.count(node) for node in ("FileScan", "Exchange hash", "Python")] == [
        1,
        1,
        0,
    ]
    assert (
        "struct<ts:timestamp_ntz,ticker:string,bar_interval:string,close:double>"
        in plan
    )


def test_split_series_uses_one_summary_pass_for_all_recurrences(spark, folder):
    with settings(
        spark, {BLOCK_ROWS_SETTING: 300, "spark.sql.shuffle.partitions": 100}
    ):
        plan = get_physical_plan(factors.factors_long(spark, folder))
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hash") <= 3


def test_skewed_cross_sections_use_single_scan_and_bounded_shuffles(
    spark, folder, strained
):
    plan = get_physical_plan(research.cross_section_scores(spark, folder))
    assert "_band" in plan
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hash") <= 3


@pytest.mark.parametrize("decode", [delivered_articles])
def test_all_vendors_are_decoded_in_one_scan_without_shuffle(spark, folder, decode):
    plan = get_physical_plan(decode(read_table(spark, folder, PAYLOADS)))
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Python")] == [
        1,
        0,
        0,
    ]
    assert not [
        line for line in plan.splitlines() if "Filter " in line and "from_json" in line
    ]


@pytest.mark.parametrize("query", [requests.coverage_stats, requests.scan_series])
def test_ranges_above_broadcast_limit_avoid_join(spark, folder, query):
    with settings(spark, {BROADCAST_ROWS_SETTING: 0}):
        assert "Join" not in get_physical_plan(query(spark, folder))


def test_resampling_uses_filter_pushdown_and_partial_aggregation(spark, folder):
    plan = get_physical_plan(bars.resample_daily(spark, folder))
    assert "PushedFilters: [In(bar_interval" in plan
    assert plan.count("HashAggregate") == 2


def test_previews_avoid_global_sort(spark, folder):
    plan = get_physical_plan(tables.top_factor_values(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_small_request_set_pushes_down_ticker_and_time_filters(spark, folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(requests.coverage_stats(spark, folder))
    assert "In(ticker, [" in plan
    assert "GreaterThanOrEqual(ts," in plan
