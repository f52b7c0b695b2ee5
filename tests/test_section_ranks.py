"""Tests for cross-sectional ranking of factors packed into one array per bar."""

import random

import pyarrow as pa
import pytest
from candlemill.operators.skew import estimate_sort_tasks
from candlemill.schemas import FACTOR_VALUES, PRICE_VOLUME


def test_rows_per_sort_task_stay_bounded_as_input_grows(spark):
    for n_rows in (10**6, 10**8, 10**10):
        assert n_rows / estimate_sort_tasks(spark, n_rows, 100 * n_rows) < 80_000
