"""Merge overlapping requests into fewer vendor API calls, fetching shared ranges only once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import duration
from candlemill.operators.blocks import Blocks, running_max
from candlemill.schemas import SERIES_KEY
from candlemill.sources import calls

_GROUP_KEY = ["provider", *SERIES_KEY]
_MERGED_RANGE_KEY = [*_GROUP_KEY, "merged_start"]


def merge_and_paginate_ranges(ranges: DataFrame) -> DataFrame:
    """Merge missing ranges per vendor and series, and split the result into pages.

    Overlapping or adjacent ranges are merged transitively. If a vendor accepts no time bounds,
    all its ranges for a series are merged. Returns each page's bounds and the number of requests
    that overlap it (``n_requests``). This is computed as a running count of open ranges, which
    avoids joining each range to all its pages.
    """
    first_page, last_page = (
        calls.page_number(bound, "merged_start")
        for bound in ("range_start", "range_end")
    )
    # Count a request only once when its head and tail ranges fall on the same page.
    request_window = Window.partitionBy("request_id", "merged_start").orderBy(
        "range_start"
    )
    count_deltas = (
        _with_merged_start(calls.widened(ranges))
        .withColumns(
            {
                "first": F.greatest(
                    first_page, F.lag(last_page).over(request_window) + 1
                ),
                "last": last_page,
            }
        )
        .selectExpr(
            *_MERGED_RANGE_KEY,
            "range_end",
            "stack(2, first, 1, last + 1, -1) AS (number, change)",
        )
        .groupBy(*_MERGED_RANGE_KEY, "number")
        .agg(F.sum("change").alias("change"), F.max("range_end").alias("range_end"))
    )
    # Each window partition has at most one row per page, regardless of the number of requests.
    range_window = Window.partitionBy(*_MERGED_RANGE_KEY)
    page_spans = count_deltas.select(
        *_GROUP_KEY,
        F.col("merged_start").alias("range_start"),
        F.max("range_end").over(range_window).alias("range_end"),
        F.sum("change").over(range_window.orderBy("number")).alias("n_requests"),
        F.sequence(
            "number", F.lead("number").over(range_window.orderBy("number")) - 1
        ).alias("numbers"),
    )
    return calls.pages_of(page_spans, F.col("numbers")).drop("numbers")


def _with_merged_start(ranges: DataFrame) -> DataFrame:
    """Add ``merged_start``, the start of the merged range that contains each range."""
    blocks = Blocks.plan(ranges, _GROUP_KEY, ["range_start", "request_id", "side"])
    start = F.col("range_start")
    exclusive_end = F.col("range_end") + duration("1 microsecond")
    with_max_end = blocks.accumulate(
        blocks.assign(ranges), reach=running_max(exclusive_end, inclusive=False)
    )
    is_new_range = F.isnull("reach") | (calls.takes_bounds() & (start > F.col("reach")))
    return blocks.release(
        blocks.accumulate(
            with_max_end, merged_start=running_max(F.when(is_new_range, start))
        )
    )
