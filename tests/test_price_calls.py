"""Tests for pagination and consolidation of vendor API calls."""

import random
from datetime import timedelta
from candlemill.queries import requests, requests_sql
from candlemill.schemas import PRICE_VOLUME, REJECTED_ROWS, REQUESTS
from candlemill.sources.vendors import PRICE_VENDORS
from tests.helpers import (
    assert_rows_equal,
    at,
    daily_bars,
    make_request,
    run_sql,
    write_tables,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def test_requests_for_skewed_series_are_merged_across_blocks(spark, tmp_path, strained):
    rng = random.Random(0)

    def make_random_request(request_id):
        start = at("2024-01-01") + timedelta(hours=rng.randrange(20_000))
        end = start + timedelta(hours=rng.expovariate(1 / 250))
        vendor = rng.choice(PRICE_VENDORS[1:2] * 3 + PRICE_VENDORS)
        return make_request(
            request_id, str(start), str(end), provider=vendor, bar_interval="1min"
        )

    stored_bars = daily_bars("ABC", [1.0] * 200, bar_interval="1min")[::20]
    folder = write_tables(
        tmp_path,
        requests=map(make_random_request, range(400)),
        price_volume=stored_bars,
    )
    expected = run_sql(folder, requests_sql.CONSOLIDATE_PRICE_CALLS)
    assert_rows_equal(requests.consolidate_price_calls(spark, folder), expected)
