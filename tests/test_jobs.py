"""Tests for batch jobs: precedence, reruns and restarts. All rows and responses are synthetic."""

import pytest

from candlemill import schemas
from candlemill.factors.indicators import CustomFactor
from candlemill.plans import news
from candlemill.schemas import FACTOR_VALUES, NEWS_MASTER, PRICE_VOLUME
from tests.helpers import (
    at,
    daily_bars,
    make_df,
    make_payload,
    make_request,
    stopping_before,
    collect_sorted,
    make_twelve_data_body,
    write_tables,
)


@pytest.fixture(scope="module")
def price_inputs(tmp_path_factory):
    """Write the input tables for the price flow.

    ABC has a daily bar on Jan 6 and minute bars on Jan 8. Vendor responses span Jan 3 to 10.
    """
    (daily_bar,) = daily_bars("ABC", [1.0], ts=at("2025-01-06"))
    minute_bars = [
        {
            **daily_bar,
            "bar_interval": "1min",
            "ts": at(f"2025-01-08 09:3{n}"),
            "close": 2.0 + n,
        }
        for n in range(2)
    ]
    days = [f"2025-01-{day:02d}" for day in (3, 6, 7, 8, 10)]
    responses = [
        make_payload(
            seq, "twelve_data", make_twelve_data_body(dict.fromkeys(days, close))
        )
        | {"request_id": 1, "bar_interval": "1day"}
        for seq, close in ((2, 9.0), (1, 8.0))
    ]
    new_series = {"ticker": "NEW", "bar_interval": "1day"}
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        price_volume=[daily_bar, *minute_bars, {**daily_bar, "ticker": "DOWN"}],
        requests=[
            make_request(1, "2025-01-01", "2025-01-10"),
            make_request(2, "2025-01-01", "2025-01-10", ticker="down"),
            make_request(3, "2025-01-01", "2025-01-10", **new_series),
            make_request(
                4, "2025-01-01", "2025-01-10", ticker="NEW", bar_interval="1week"
            ),
        ],
        payloads=[
            *responses,
            make_payload(
                3, "twelve_data", None, request_id=2, ticker="down", http_status=500
            ),
            make_payload(
                4,
                "twelve_data",
                make_twelve_data_body({"2025-01-07": 5.0}),
                request_id=3,
                **new_series,
            ),
        ],
    )


def test_news_flow_keeps_first_duplicate_after_restart(spark, store, tmp_path):
    def make_news_payload(seq, text):
        return make_payload(
            seq, "finnhub", [{"id": 1, "datetime": 9, "summary": text}], kind="news"
        )

    rows = [
        make_news_payload(2, "corrected"),
        make_news_payload(1, "first"),
        make_payload(3, "newsapi", "{", kind="news"),
    ]
    path = f"{write_tables(tmp_path / 'in', payloads=rows)}/payloads.parquet"
    with stopping_before("news_master"):
        news.run_news_flow(spark, path, store.path)
    assert [news.run_news_flow(spark, path, store.path).rows for _ in range(2)] == [
        1,
        0,
    ]
    assert store.read(NEWS_MASTER).first().full_text.endswith("first")
    assert collect_sorted(
        store.read(schemas.REJECTED_PAYLOADS), "verdict", "detail"
    ) == [("json", "{")]


def test_rejects_entire_batch_with_invalid_impact(spark, store, either_path):
    rows = [(1, "n", "a", 1), (2, "n", "B", 0)] * 30 + [
        (1, None, None, None),
        (2, "n", "C", 2),
    ]
    batches = make_df(spark, schemas.IMPACT_BATCHES, rows)
    for _ in range(2):
        news.append_impact_batches(store, batches, tag="delivery")
    counts = store.read(schemas.NEWS_IMPACT).groupBy("ticker").count()
    assert collect_sorted(counts) == [(None, 1), ("a", 30)]
    (rejected_row,) = store.read(schemas.REJECTED_ROWS).collect()
    assert rejected_row.reason == "bad_impact"
    assert '"ticker":"C"' in rejected_row.row_json
