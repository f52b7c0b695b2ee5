"""Detect stock splits in stored prices and back-adjust earlier bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.numbers import finite_or_null, is_tradable
from candlemill.functions.times import duration
from candlemill.operators.blocks import Blocks, later_product, running_max
from candlemill.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, SERIES_KEY
from candlemill.session import materialize

# Over a longer gap, an ordinary price move could be mistaken for a split.
MAX_SPLIT_GAP = "14 days"


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust each series for splits, adding ``split_ratio`` and ``adjustment``.

    A split is detected when both the open and the close fall from the last tradable bar by an
    integer factor, within 10%; a reverse split is the equivalent rise. A spike in only one price
    is ignored. Prices are divided by the product of all later ratios, and volumes multiplied by it.
    """
    blocks = Blocks.plan(bars, SERIES_KEY, ["ts"])
    tradable = is_tradable(F.col("open")) & is_tradable(F.col("close"))
    last_tradable = running_max(
        F.when(tradable, F.struct("ts", "open", "close")), inclusive=False
    )
    with_previous = blocks.accumulate(
        blocks.assign(bars.select(BAR_COLUMNS)), previous=last_tradable
    )
    with_ratios = with_previous.withColumn(
        "split_ratio", F.when(tradable, _split_ratio())
    ).drop("previous")
    if blocks.is_split:
        with_ratios = materialize(with_ratios)
    adjustment = F.coalesce("later", F.lit(1.0))
    return blocks.accumulate(
        with_ratios, later=later_product(F.col("split_ratio"))
    ).select(
        *BAR_KEY,
        *(
            finite_or_null(F.try_divide(name, adjustment)).alias(name)
            for name in PRICE_COLUMNS
        ),
        finite_or_null(F.col("volume") * adjustment).alias("volume"),
        "split_ratio",
        adjustment.alias("adjustment"),
    )


def _split_ratio() -> Column:
    def round_half_up(value: Column) -> Column:
        return value + 0.5 - (value + 0.5) % 1

    open_ratio, close_ratio = (
        F.try_divide(f"previous.{name}", name) for name in ("open", "close")
    )
    reverse_ratio = F.try_divide(
        F.lit(1), round_half_up(F.try_divide(F.lit(1), close_ratio))
    )
    ratio = F.when(close_ratio >= 1, round_half_up(close_ratio)).otherwise(
        reverse_ratio
    )
    in_tolerance = open_ratio.between(0.9 * ratio, 1.1 * ratio) & close_ratio.between(
        0.9 * ratio, 1.1 * ratio
    )
    within_max_gap = F.col("ts") <= F.col("previous.ts") + duration(MAX_SPLIT_GAP)
    return F.when((ratio != 1) & in_tolerance & within_max_gap, ratio)
