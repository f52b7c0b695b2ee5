"""Query tests on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date

import pytest

from candlemill.queries import all_queries
from tests.helpers import at, daily_bars, make_request, collect_sorted, write_tables


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return collect_sorted(
            all_queries()[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def make_bar(ts, interval="1day", prices=(1.0, 1.0, 1.0, 1.0), volume=1, ticker="ABC"):
    return (at(ts), ticker, interval, *prices, volume)


def value(ticker, number, ts="2025-01-01", name="f"):
    return (at(ts), ticker, "1day", name, number)


def make_article(news_id, ts, text=""):
    return (news_id, ts and at(ts), "", text)


def test_weekly_resample_starts_on_monday_across_year_boundary(run):
    bars = [
        make_bar("2025-12-30", prices=(None, 12.0, 9.0, 11.0), volume=5),
        make_bar("2026-01-02", prices=(10.0, math.inf, 8.0, 13.0), volume=None),
        make_bar("2026-01-04 23:00", prices=(14.0, 15.0, 10.0, math.nan), volume=2),
        make_bar("2026-01-05"),
        make_bar("2026-01-05", "1week"),
    ]
    assert run("resample_weekly", price_volume=bars) == [
        ("ABC", "1day", at("2025-12-29"), 10, 15, 8, 13, 7),
        ("ABC", "1day", at("2026-01-05"), 1, 1, 1, 1, 1),
    ]


def test_selects_finest_interval_in_padded_range_regardless_of_bar_count(run):
    bars = [
        make_bar("2025-01-03", "5min"),
        make_bar("2025-01-02 23:59", "1min"),
        make_bar("2025-03-01"),
    ]
    bars += [make_bar(f"2025-01-1{day}", "60min") for day in range(3)]
    requests = [
        make_request(1, "2025-01-10", "2025-01-12"),
        make_request(2, "2025-01-11", "2025-01-12"),
        make_request(3, "2025-03-01", "2025-03-02"),
        make_request(4, "2025-03-01", "2025-03-02", bar_interval="1week"),
        make_request(5, "2025-01-10", "2025-01-12", bar_interval="60min"),
    ]
    actual = run("pick_finest_source", price_volume=bars, requests=requests)
    assert actual == [(1, "5min", 1), (2, "60min", 3), (3, None, 0), (4, "1day", 1)]


NEWS_WATCHLIST_ENTRIES = [
    {
        "entry_id": entry_id,
        "kind": "news",
        "entered_at": at("2026-01-20 08:00:00.9"),
        **fields,
    }
    for entry_id, fields in enumerate(
        [
            {"end_text": "2026/01/15", "ticker": " abc ", "limit_text": "+5"},
            {"end_text": "2026-01-01", "provider": "newsapi", "limit_text": "500"},
            {"start_text": "2026-02-30", "limit_text": "0"},
            {"limit_text": "1001"},
            {"provider": "polygon"},
        ]
    )
]


def test_news_requests_default_to_one_week_lookback(run):
    week_ago = at("2026-01-13 08:00")
    assert run("resolve_news_requests", watchlist=NEWS_WATCHLIST_ENTRIES) == [
        (0, "alpha_vantage", "ABC", week_ago, at("2026-01-15 23:59:59"), 5, "ok"),
        (1, "newsapi", "AAPL", week_ago, at("2026-01-20 08:00"), 500, "ok"),
        (2, "alpha_vantage", "AAPL", None, None, None, "bad_time"),
        (3, "alpha_vantage", "AAPL", None, None, None, "bad_limit"),
        (4, "polygon", "AAPL", None, None, None, "bad_provider"),
    ]


def test_plans_api_calls_for_valid_news_watchlist_entries(run):
    columns = "entry_id", "search_text", "from_text", "to_text", "item_limit"
    assert run("plan_watchlist_news", *columns, watchlist=NEWS_WATCHLIST_ENTRIES) == [
        (0, "ABC", "20260113T0800", "20260115T2359", 5),
        (
            1,
            "AAPL stock OR AAPL earnings OR AAPL market",
            "2026-01-13",
            "2026-01-20",
            100,
        ),
    ]


def test_news_manifest_uses_provider_specific_formats(run):
    limits = {"alpha_vantage": 0, "finnhub": 7, "marketaux": 99, "polygon": 1}
    bounds = "2026-01-02 03:04:05.5", "2026-01-01"
    requests = [
        make_request(n, *bounds, kind="news", provider=provider, max_items=limit)
        for n, (provider, limit) in enumerate(limits.items())
    ]
    iso_bounds = "2026-01-02T03:04:05.500000+00:00", "2026-01-01T00:00:00+00:00"
    assert run("build_news_manifest", requests=requests) == [
        (
            0,
            "alpha_vantage",
            "ABC",
            "20260102T0304",
            "20260101T0000",
            1,
            "function=NEWS_SENTIMENT",
        ),
        (1, "finnhub", "ABC", "2026-01-02", "2026-01-01", None, None),
        (2, "marketaux", "ABC", *iso_bounds, 50, "filter_entities=true&language=en"),
    ]


def test_previews_sort_by_code_point_with_nulls_last(run):
    def collect_column(name, column, **tables):
        return [row[1] for row in run(name, "row_no", column, **tables)]

    bars = daily_bars("a", range(30)) + daily_bars("Z", [50, 51])
    assert collect_column("top_bars", "close", price_volume=bars) == [
        51,
        50,
        *range(29, 11, -1),
    ]
    values = [
        value(None, 0),
        value("A", None),
        *[value("A", 2)] * 2,
        value("A", 9, "2025-02-01"),
    ]
    assert collect_column(
        "top_factor_values", "factor_value", factor_values=values
    ) == [9, 2, 2, None, 0]
    catalog = [(name, None, None, None) for name in "é_aB"]
    assert collect_column(
        "top_factor_catalog", "factor_name", factor_master=catalog
    ) == list("B_aé")
    times = {"a": None, "b": "2025-01-01", "C": "2025-01-01", "d": "2026-01-01"}
    articles = [make_article(*item) for item in times.items()]
    assert collect_column("latest_news", "news_id", news_master=articles) == list(
        "dCba"
    )
    impacts = [(None, "A", 0), ("n", None, 1), ("n", "A", None), ("n", "A", -1)]
    assert collect_column("top_news_impact", "impact", news_impact=impacts) == [
        -1,
        None,
        1,
        0,
    ]


def test_gap_detection_ignores_nights_and_weekends(run):
    times = {
        "1day": ["2026-01-02", "2026-01-05", "2026-01-13"],
        "5min": ["2026-01-02 09:30", "2026-01-02 09:49", "2026-01-05 09:30"],
        "1week": ["2026-01-02", "2026-01-05", "2026-01-23"],
        "unknown": ["2020-01-01", "2026-01-01"],
    }
    bars = [make_bar(ts, interval) for interval in times for ts in times[interval]]
    actual = run(
        "find_interior_gaps",
        "bar_interval",
        "after_ts",
        "missing_bars",
        price_volume=bars,
    )
    assert actual == [
        ("1day", at("2026-01-05"), 5),
        ("1week", at("2026-01-05"), 1),
        ("5min", at("2026-01-02 09:30"), 2),
    ]


def test_backfill_merges_gaps_with_identical_api_calls(run):
    times = [f"2026-01-02 09:{minute}" for minute in (30, 33, 35)]
    bars = [
        make_bar(ts, "1min", ticker=ticker)
        for ts in times
        for ticker in ("ABC", "UNASKED")
    ]
    requests = [
        make_request(
            n, "2020-01-01", "2020-01-02", provider=provider, bar_interval="1min"
        )
        for n, provider in enumerate(["polygon", "twelve_data", "unknown"])
    ]
    columns = "ticker", "provider", "from_text", "n_gaps", "missing_bars"
    assert run("plan_gap_backfill", *columns, price_volume=bars, requests=requests) == [
        ("ABC", "twelve_data", "2026-01-02 09:30:00", 1, 2),
        ("ABC", "twelve_data", "2026-01-02 09:33:00", 1, 1),
        ("UNASKED", "alpha_vantage", None, 2, 3),
    ]


def test_split_adjustment_rescales_earlier_bars_and_ignores_spikes(run):
    bars = daily_bars("ABC", [80, None, 21, 20, 40, 80, 40], volume=10)
    bars[5] |= {"open": 40}
    actual = run(
        "adjust_for_splits", "ts", "close", "volume", "split_ratio", price_volume=bars
    )
    assert [row[1:] for row in actual] == [
        (40, 20, None),
        (None, 20, None),
        (42, 5, 4),
        (40, 5, None),
        (40, 10, 0.5),
        (80, 10, None),
        (40, 10, None),
    ]


def test_bar_quality_audit_counts_anomalies(run):
    bars = daily_bars("ABC", [10, 15, 23, 23, 23, None, 23, 1])
    bars[0] |= {"high": 2, "volume": -1}
    assert run("audit_bar_quality", price_volume=bars) == [
        ("ABC", "1day", 8, 1, 1, 1, 1, 2, 3)
    ]


def test_factor_audit_counts_invalid_and_orphaned_values(run):
    values = [
        value("ABC", 1),
        value("ABC", math.inf),
        value(None, None),
        value(None, 2),
    ]
    values += [value("abc", 1), value("ABC", 1, name=None)]
    tables = {
        "factor_master": [("F", None, None, None)],
        "price_volume": [make_bar("2025-01-01")],
    }
    actual = run("audit_stored_factors", factor_values=values, **tables)
    assert actual == [("F", True, 0, 0, 0, 0), ("f", False, 5, 2, 3, 2)]


def test_reconciles_daily_bars_against_finest_source_interval(run):
    bars = [
        make_bar("2026-01-02 09:30", "5min", (1.0, 4.0, 1.0, 2.0), 3),
        make_bar("2026-01-02 09:35", "5min", (2.0, 3.0, 0.5, 3.0), 4),
        make_bar("2026-01-02 09:00", "60min"),
        make_bar("2026-01-02", prices=(1.0, 4.0, 0.5, 3.0), volume=10),
        make_bar("2026-01-02 05:00", prices=(1.0, 4.0, 0.5, math.nan), volume=None),
        make_bar("2026-01-05"),
    ]
    assert run("reconcile_daily_rollups", price_volume=bars) == [
        ("ABC", at("2026-01-02"), "5min", 3, 3, 10, 7, True, 3),
        ("ABC", at("2026-01-02 05:00"), "5min", None, 3, 0, 7, False, -7),
    ]


def test_clean_news_keeps_latest_article_version_per_batch(run):
    base_row = {
        "provider": "newsapi",
        "url": "u",
        "published": "2026-01-02T09:30+08:00",
        "title": "T",
    }
    rows = [
        {**base_row, "seq": 1, "batch_id": 1, "body": "draft"},
        {**base_row, "seq": 2, "batch_id": 1, "body": "final \n"},
        {**base_row, "seq": 3, "batch_id": 2},
        {**base_row, "seq": 4, "batch_id": 2, "published": "never"},
    ]
    header = "Provider: NewsAPI\nTitle: T\nSource: \nURL: u"
    ts = at("2026-01-02 09:30")
    actual = run("clean_news", "batch_id", "ts", "full_text", raw_articles=rows)
    assert actual == [(1, ts, f"{header}\n\nfinal"), (2, ts, header)]


def test_ticker_mentions_match_whole_tokens_only(run):
    bars = [make_bar("2026-01-02", ticker=ticker) for ticker in ("BRK.B", "BRK", "007")]
    articles = [
        make_article("n", None, "BRK.B, (BRK.B.) brk BRKS x/BRK 007é"),
        make_article("m", None, None),
    ]
    actual = run("link_news_to_tickers", price_volume=bars, news_master=articles)
    assert actual == [("n", "007", 1), ("n", "BRK.B", 2)]


def test_rolling_sentiment_uses_seven_calendar_day_window(run):
    articles = [make_article(f"n{day}", f"2026-01-0{day} 12:00") for day in (1, 7, 8)]
    impacts = [
        ("n1", "a", 1),
        ("n1", "A", 1),
        ("n1", "A", 0),
        ("n7", "A", 1),
        ("n8", "A", -1),
    ]
    assert run("daily_news_sentiment", news_master=articles, news_impact=impacts) == [
        ("A", date(2026, 1, 1), 1, 1, 0, 0.5, 0.5),
        ("A", date(2026, 1, 7), 1, 0, 0, 1, 2 / 3),
        ("A", date(2026, 1, 8), 0, 0, 1, -1, 0),
    ]


def test_event_returns_use_baseline_before_publication_date(run):
    articles = [make_article(f"n{day}", f"2025-01-0{day} 12:00") for day in (1, 2, 4)]
    tables = {
        "news_master": articles,
        "news_impact": [(article[0], "abc", 1) for article in articles],
    }
    bars = daily_bars("ABC", [8, 10, 0, 5, 6, 7, 16])
    assert [
        row[3:] for row in run("news_event_returns", price_volume=bars, **tables)
    ] == [
        (None, None, None),
        (at("2025-01-01"), 0.25, 1),
        (at("2025-01-02"), -0.5, None),
    ]


def test_ties_share_their_rank_and_quintile(run):
    values = [
        *map(value, "AABCDEF", [-9, 0, 0, 2, 4, 4, math.nan]),
        value("A", 7, name="alone"),
    ]
    columns = "ticker", "n_tickers", "value_rank", "quintile", "zscore"
    actual = run("cross_section_scores", *columns, factor_values=values)
    assert actual == [
        ("A", 1, 1, 1, None),
        *((ticker, 5, 1.5, 1, pytest.approx(-1)) for ticker in "AB"),
        ("C", 5, 3, 3, pytest.approx(0)),
        *((ticker, 5, 4.5, 4, pytest.approx(1)) for ticker in "DE"),
    ]


# Five tickers return 0%, 10%, ..., 40% in each of two periods. Factor ranks match return ranks in
# the first period; in the second, the ranks of the second and fourth tickers are swapped.
TWO_PERIOD_TABLES = {
    "price_volume": [
        bar
        for n in range(5)
        for bar in daily_bars(f"T{n}", [(1 + n / 10) ** k for k in range(3)])
    ],
    "factor_values": [
        value(f"T{n}", factor_value, ts)
        for ts, factor_values in (
            ("2025-01-01", [1, 2, 3, 4, 5]),
            ("2025-01-02", [1, 4, 3, 2, 5]),
        )
        for n, factor_value in enumerate(factor_values)
    ],
    "factor_master": [("f", None, None, None), ("idle", None, None, 0.5)],
}


def test_computes_information_coefficient_mean_and_stddev(run):
    (actual,) = run("factor_information_coefficient", **TWO_PERIOD_TABLES)
    assert actual[2:] == pytest.approx((2, 0.8, math.sqrt(0.08)))


def test_computes_annualized_sharpe_ratio_from_long_short_spreads(run):
    expected_sharpe = pytest.approx(0.2 / math.sqrt(0.02) * math.sqrt(252))
    actual = run("score_factor_sharpe", **TWO_PERIOD_TABLES)
    assert actual == [("f", 2, True, expected_sharpe), ("idle", 0, False, 0.5)]
