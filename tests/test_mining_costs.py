"""Tests for scoring many factors without exploding the per-bar value array."""

import math
import random
from candlemill.research.mining import Search, search_factors
from candlemill.research.performance import compute_daily_spreads
from candlemill.schemas import FACTOR_VALUES, PRICE_VOLUME
from tests.helpers import (
    daily_bars,
    make_df,
    get_node_input_columns,
    capture_physical_plans,
)


def random_bars(lengths):
    rng = random.Random(2)
    series = (
        daily_bars(f"T{ticker}", [rng.uniform(10, 20) for _ in range(days)])
        for ticker, days in enumerate(lengths)
    )
    opens = [None, math.inf, math.nan, *[1.0, 2.0, 3.0] * 3]
    return [{**bar, "open": rng.choice(opens)} for bars in series for bar in bars]


def test_search_shuffles_computed_factors_only_as_arrays(spark):
    bars = make_df(spark, PRICE_VOLUME, random_bars([30] * 6))
    stored_values = make_df(spark, FACTOR_VALUES, []).limit(0)
    results = []
    plans = capture_physical_plans(
        spark,
        lambda: results.extend(search_factors(bars, stored_values, search=Search(1))),
    )
    shuffled_columns = set().union(*get_node_input_columns("Exchange", plans))
    assert (
        results
        and "values" in shuffled_columns
        and "factor_value" not in shuffled_columns
    )
